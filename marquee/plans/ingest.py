"""Ingest jobs: delivered lines to typed Parquet tables, plus format reports.

The ratings, credits and people tables are replaced whole, by a new version. The titles
table is laid out by titleType, and a new version holds the delivered types alone: readers take each type
from the newest version that has it, so the files of the others are neither read nor
written. Running an ingest twice on the same lines leaves the same table content.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import store_root
from marquee.sources.delivered import (
    DATASET_FIELDS,
    file_audit,
    lines_from_text_folder,
    parse_dataset,
    quarantine_lines,
)
from marquee.sources.store import VersionedTable, stable_name
from marquee.tables import TABLE_OF_DATASET, TYPED_SCHEMAS, Tables

# The titles table as stored: titleType, the partition column, comes last.
STORED_TITLE_BASICS = T.StructType(
    [f for f in TYPED_SCHEMAS["title.basics"].fields if f.name != "titleType"]
    + [T.StructField("titleType", T.StringType())]
)


def stored_schema(dataset: str) -> T.StructType:
    return STORED_TITLE_BASICS if dataset == "title.basics" else TYPED_SCHEMAS[dataset]


def write_typed(rows: DataFrame, dataset: str, path: str) -> int:
    """Write one dataset's typed rows as the next version of its table at ``path``.

    Titles go to one folder per type, and only the types present in ``rows`` are replaced.
    """
    columns = stored_schema(dataset).fieldNames()
    by_type = ["titleType"] if dataset == "title.basics" else None
    return VersionedTable(rows.sparkSession, path).write(rows.select(*columns), partition_by=by_type)


def ingest_text_folder(spark: SparkSession, text_folder: str, dataset: str, path: str) -> DataFrame:
    """Load one dataset from delivered text files, plain or ``.gz``, into its table at ``path``."""
    return ingest(lines_from_text_folder(spark, text_folder), dataset, path)


def ingest_all(
    spark: SparkSession, text_folder: str, path: str, datasets: Iterable[str] = tuple(DATASET_FIELDS)
) -> dict[str, DataFrame]:
    """Load all four datasets, or those named, from delivered text files into the tables under ``path``."""
    return {ds: ingest_text_folder(spark, text_folder, ds, f"{path}/{TABLE_OF_DATASET[ds]}") for ds in datasets}


def in_one_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the typed tables under each other, named by ``dataset``; columns a table lacks are null."""
    columns: dict[str, T.DataType] = {}
    for schema in TYPED_SCHEMAS.values():
        columns |= {f.name: f.dataType for f in schema.fields if f.name not in columns}
    parts = [
        rows.select(
            F.lit(dataset).alias("dataset"),
            *[(F.col(c) if c in rows.columns else F.lit(None).cast(kind)).alias(c) for c, kind in columns.items()],
        )
        for dataset, rows in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_typed(spark: SparkSession, dataset: str, path: str) -> DataFrame:
    """The current rows of a typed table, with its declared schema (type values stay text)."""
    table, schema = VersionedTable(spark, path), stored_schema(dataset)
    if dataset != "title.basics":
        return table.read(schema)
    newest = {name: f"{table.version_path(v)}/{name}" for v in table.committed_versions() for name in table.folders(v)}
    if not newest:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", table.path).parquet(*newest.values())
    return rows.select(*schema.fieldNames())


def ingest(lines: DataFrame, dataset: str, path: str) -> DataFrame:
    """Parse one dataset from delivered lines, write its table and return it as read back."""
    write_typed(parse_dataset(lines, dataset), dataset, path)
    return read_typed(lines.sparkSession, dataset, path)


def catalogue_folder(spark: SparkSession, folder: str) -> str:
    """Where the typed tables ingested from ``folder`` are kept."""
    return f"{store_root(spark)}/catalogue/{stable_name(folder)}"


def _ingest_from_folder(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    lines = Tables(spark, folder).tsv_lines
    path = f"{catalogue_folder(spark, folder)}/{TABLE_OF_DATASET[dataset]}"
    return ingest(lines, dataset, path)


def run_ingest_title_basics(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_from_folder(spark, folder, "title.basics")


def run_ingest_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_from_folder(spark, folder, "title.ratings")


def run_ingest_title_principals(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_from_folder(spark, folder, "title.principals")


def run_ingest_name_basics(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_from_folder(spark, folder, "name.basics")


def run_quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report the delivered lines that break the format, writing them to their own table."""
    report = quarantine_lines(Tables(spark, folder).tsv_lines)
    table = VersionedTable(spark, f"{store_root(spark)}/quarantine/{stable_name(folder)}")
    table.write(report)
    return table.read()


def run_ingest_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return file_audit(Tables(spark, folder).tsv_lines)
