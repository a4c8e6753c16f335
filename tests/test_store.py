"""Versioned tables: complete versions only, and no lost updates between writers."""

from __future__ import annotations

import os

from marquee.sources.store import VersionedTable, upsert_by_key


def test_versions_and_incomplete_writes(spark, scratch):
    path = f"{scratch}/versioned-basic"
    table = VersionedTable(spark, path)
    assert table.latest() is None
    table.write(spark.range(3))
    table.write(spark.range(5))
    assert table.committed_versions() == [1, 2]
    # A version folder without its commit marker, as a writer that died would leave it.
    os.makedirs(f"{path}/version=00000003")
    assert table.latest() == 2 and table.read().count() == 5
    assert table.write(spark.range(7)) == 4
    assert table.read().count() == 7


def test_interleaved_upserts_both_survive(spark, scratch):
    schema = "k int, v string"
    table = VersionedTable(spark, f"{scratch}/store-interleaved")
    table.write(spark.createDataFrame([(1, "old"), (2, "old")], schema))
    rows = spark.createDataFrame([(1, "first")], schema)
    tries = []

    def change(current):
        # Another writer commits while this one is at work, once.
        if not tries:
            upsert_by_key(table, spark.createDataFrame([(2, "second")], schema), ["k"], rows.schema)
        tries.append(1)
        return current.join(rows, "k", "left_anti").unionByName(rows)

    table.update(change, rows.schema)
    assert len(tries) == 2
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "first"), (2, "second")]


def test_upsert_by_key_is_idempotent(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = VersionedTable(spark, f"{scratch}/versioned-upsert")
    upsert_by_key(table, spark.createDataFrame([(1, "a"), (2, "b")], schema), ["k"], schema)
    rows = spark.createDataFrame([(2, "c"), (3, "d")], schema)
    upsert_by_key(table, rows, ["k"], schema)
    once = sorted(map(tuple, table.read(schema).collect()))
    upsert_by_key(table, rows, ["k"], schema)
    assert once == sorted(map(tuple, table.read(schema).collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_key_filter_fits_a_small_file(spark, scratch):
    import glob

    table = VersionedTable(spark, f"{scratch}/small-filter")
    version = table.write(spark.range(50).selectExpr("concat('nm', id) as nconst").coalesce(1), sort_by="nconst")
    files = glob.glob(f"{table.version_path(version)}/*.parquet")
    assert len(files) == 1 and os.path.getsize(files[0]) < 200_000
