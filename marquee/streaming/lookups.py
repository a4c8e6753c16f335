"""Streaming page lookups: answer requests as they arrive against the stored pages.

A stream-static join of the request stream with the page table, written by Spark's
file sink, whose commit log makes every request answered exactly once across
restarts. Requests are matched on the exact id, so a trimmed or upper-cased id
finds nothing and a null id matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.streaming.source import job_folder, run_until_caught_up, table_stream
from marquee.tables import Tables

ANSWER_COLUMNS = ["request_id", "requested_at", "nconst", "name", "age", "titles", "avg_ratings", "hits"]


def answer_lookups(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Requests joined to the page with exactly their id."""
    page_cols = [c for c in ANSWER_COLUMNS if c not in ("request_id", "requested_at")]
    return requests.select("request_id", "requested_at", "nconst").join(pages.select(*page_cols), "nconst").select(
        *ANSWER_COLUMNS
    )


def stream_page_lookups(requests: DataFrame, pages: DataFrame, out: str) -> None:
    """Append the answers of every request that has arrived to the table at ``out``."""
    answers = answer_lookups(requests, pages)
    writer = answers.writeStream.format("parquet").option("path", f"{out}/answers").outputMode("append")
    run_until_caught_up(writer, f"{out}/checkpoint")


def run_stream_page_lookups(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "page_lookups", folder)
    stream_page_lookups(table_stream(spark, folder, "page_lookups"), Tables(spark, folder).page_store, out)
    return spark.read.parquet(f"{out}/answers").select(*ANSWER_COLUMNS)
