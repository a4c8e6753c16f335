"""Whole catalogue run and rating feed merge."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from marquee.plans import catalogue, feed
from marquee.plans.profiles import ACTOR_PAGES_SQL
from marquee.sources.delivered import DATASET_FIELDS
from marquee.tables import TABLE_OF_DATASET
from tests.conftest import assert_same_rows, normalize
from tests.test_ingest import load_lines, py_row

ARROW_TYPES = {
    "string": pa.string(), "smallint": pa.int16(), "int": pa.int32(), "boolean": pa.bool_(),
    "decimal(10,1)": pa.decimal128(10, 1), "array<string>": pa.list_(pa.string()),
}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_catalogue_run_matches_sql_over_plain_python_ingest(spark, data_root, where):
    from marquee.tables import TYPED_SCHEMAS

    sf001 = f"{data_root}/{where}"
    lines = load_lines(sf001)
    con = duckdb.connect()
    for ds in DATASET_FIELDS:
        schema = TYPED_SCHEMAS[ds]
        rows = [py_row(ds, r["line"]) for r in lines if r["dataset"] == ds and r["line_no"] != 1]
        cols = {
            f.name: pa.array([list(r[i]) if isinstance(r[i], tuple) else r[i] for r in rows],
                             type=ARROW_TYPES[f.dataType.simpleString()])
            for i, f in enumerate(schema.fields)
        }
        con.register(TABLE_OF_DATASET[ds], pa.table(cols))
    want = Counter(tuple(normalize(v) for v in r) for r in con.execute(ACTOR_PAGES_SQL).fetchall())
    got = Counter(tuple(normalize(v) for v in r) for r in catalogue.run_catalogue_run(spark, sf001).collect())
    assert got == want and len(got) > 0
    again = Counter(tuple(normalize(v) for v in r) for r in catalogue.run_catalogue_run(spark, sf001).collect())
    assert again == got


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_merge_rating_feed_matches_sql(spark, data_root, where):
    folder = f"{data_root}/{where}"
    assert_same_rows(feed.run_merge_rating_feed(spark, folder), feed.MERGE_RATING_FEED_SQL, folder)


def test_merge_is_idempotent(spark, sf001):
    from marquee.tables import Tables

    t = Tables(spark, sf001)
    once = feed.merge_rating_feed(t.title_ratings, t.rating_feed)
    twice = feed.merge_rating_feed(once, t.rating_feed)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


def test_catalogue_from_text_files_matches_catalogue_from_lines(spark, scratch, sf0001):
    import gzip
    import os

    from tests.test_ingest import load_lines

    lines = load_lines(sf0001)
    root = f"{scratch}/delivery-files"
    by_path = {}
    for r in sorted(lines, key=lambda r: (r["file_path"], r["line_no"])):
        by_path.setdefault(r["file_path"], []).append(r["line"])
    for path, content in by_path.items():
        target = f"{root}/{path}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        text = "\n".join(content) + "\n"
        if path.endswith(".gz"):
            with gzip.open(target, "wt", encoding="utf-8") as fh:
                fh.write(text)
        else:
            with open(target, "w", encoding="utf-8") as fh:
                fh.write(text)
    from_text = catalogue.run_catalogue_from_text(spark, root, f"{scratch}/catalogue-from-text", 2021)
    from_lines = catalogue.run_catalogue(spark.read.parquet(f"{sf0001}/tsv_lines.parquet"), f"{scratch}/catalogue-from-lines", 2021)
    got = Counter(tuple(normalize(v) for v in r) for r in from_text.collect())
    want = Counter(tuple(normalize(v) for v in r) for r in from_lines.collect())
    assert got == want and len(got) > 0
