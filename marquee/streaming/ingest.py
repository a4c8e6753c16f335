"""Streaming ingest: delivered lines are parsed and appended to the four typed tables.

Each dataset has its own stream over the delivered lines, parsed exactly as the
batch ingest parses them and written by Spark's file sink, whose commit log makes
every micro-batch's files visible exactly once: a batch that runs again after a
restart neither loses nor repeats rows. Titles are laid out by titleType.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.ingest import stored_schema
from marquee.sources.delivered import DATASET_FIELDS, parse_dataset
from marquee.sources.store import path_exists
from marquee.streaming.source import job_folder, run_until_caught_up, table_stream
from marquee.tables import TABLE_OF_DATASET


def stream_ingest_lines(lines: DataFrame, out: str) -> None:
    """Append the typed rows of streamed delivered lines to the tables under ``out``."""
    for dataset in DATASET_FIELDS:
        name = TABLE_OF_DATASET[dataset]
        cols = [f.name for f in stored_schema(dataset).fields]
        writer = (
            parse_dataset(lines, dataset)
            .select(*cols)
            .writeStream.format("parquet")
            .option("path", f"{out}/tables/{name}")
            .outputMode("append")
        )
        if dataset == "title.basics":
            writer = writer.partitionBy("titleType")
        run_until_caught_up(writer, f"{out}/checkpoints/{name}")


def read_streamed_table(spark: SparkSession, out: str, dataset: str) -> DataFrame:
    """All rows committed so far to one dataset's table."""
    schema = stored_schema(dataset)
    path = f"{out}/tables/{TABLE_OF_DATASET[dataset]}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def run_stream_ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the folder's delivered lines as streams; count the rows now in each table."""
    out = job_folder(spark, "ingest_lines", folder)
    stream_ingest_lines(table_stream(spark, folder, "tsv_lines"), out)
    counts = [
        read_streamed_table(spark, out, ds).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(ds).alias("dataset"), "rows"
        )
        for ds in DATASET_FIELDS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.where(F.col("rows") > 0)
