"""Streaming jobs over the rating feed: newest rating per title, hourly counts, daily leader.

Each micro-batch appends its own results and touches nothing written before, so a small
batch writes little, however large the tables have grown.

* Latest ratings: the newest observation per title of every batch. Readers take the
  newest of all; late arrivals and batches that run again change nothing.
* Hourly counts: events are de-duplicated and counted within a 5-day watermark on
  observation time. A window is written once, when no more rows can reach it. Windows
  still open are counted from the recent part of the feed when somebody reads.
* Daily leader: events are de-duplicated by id with no lateness limit (every
  event counts) and counted per (day, title). Counts only grow, so readers take the largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.ranking import top_k_per_group
from marquee.plans.feed import latest_observations
from marquee.sources.store import path_exists
from marquee.streaming.source import job_folder, run_until_caught_up, table_so_far, table_stream
from marquee.tables import Tables

LATEST = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("averageRating", T.DecimalType(10, 1)),
        T.StructField("numVotes", T.IntegerType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("event_id", T.LongType()),
    ]
)

WINDOWS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("events", T.LongType()),
        T.StructField("titles", T.LongType()),
    ]
)

DAILY = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("tconst", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)


def read_changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything appended at ``path`` so far; nothing before the first batch."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def append_latest(batch: DataFrame, out: str) -> None:
    """Add the newest observation per title of ``batch`` to those under ``out``."""
    latest_observations(batch).write.mode("append").parquet(f"{out}/latest")


def stream_latest_ratings(feed: DataFrame, out: str) -> None:
    """Keep the latest ratings under ``out`` current with the streaming ``feed``."""
    run_until_caught_up(feed.writeStream.foreachBatch(lambda batch, _id: append_latest(batch, out)), f"{out}/checkpoint")


def latest_ratings(spark: SparkSession, out: str) -> DataFrame:
    """The newest observation per title of all that was streamed to ``out``."""
    return latest_observations(read_changes(spark, f"{out}/latest", LATEST))


def finished_windows(feed: DataFrame, lateness: str = "5 days") -> DataFrame:
    """Distinct events and titles per hour of a streaming ``feed``, once the hour is final.

    An event counts unless it is observed over ``lateness`` before the newest one so far.
    Events are counted per title first, so a window's rows are one per title, not per event.
    """
    events = feed.withWatermark("observed_at", lateness).dropDuplicatesWithinWatermark(["event_id"])
    per_title = events.groupBy(F.window("observed_at", "1 hour").alias("hour"), "tconst").agg(F.count("*").alias("events"))
    windows = per_title.groupBy(F.window(F.window_time("hour"), "1 hour").alias("hour")).agg(
        F.sum("events").alias("events"), F.count("*").alias("titles")
    )
    return windows.select(F.col("hour.start").alias("window_start"), "events", "titles")


def stream_window_counts(feed: DataFrame, out: str, lateness: str = "5 days") -> None:
    """Append the finished windows of ``feed`` to the table under ``out``, each exactly once."""
    writer = finished_windows(feed, lateness).writeStream.format("parquet").option("path", f"{out}/windows")
    run_until_caught_up(writer.outputMode("append"), f"{out}/checkpoint")


def window_counts(finished: DataFrame, feed: DataFrame) -> DataFrame:
    """Finished windows, and those after them as the rows of ``feed`` have them by now."""
    last = finished.agg(F.max("window_start").alias("last")).first().last
    recent = feed if last is None else feed.where(F.col("observed_at") >= F.lit(last) + F.expr("interval 1 hour"))
    still_open = (
        recent.groupBy(F.window("observed_at", "1 hour").alias("hour"), "tconst", "event_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("hour", "tconst")
        .agg(F.count("*").alias("events"))
        .groupBy("hour")
        .agg(F.sum("events").alias("events"), F.count("*").alias("titles"))
    )
    return finished.unionByName(still_open.select(F.col("hour.start").alias("window_start"), "events", "titles"))


def utc_date(ts: str):
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def stream_daily_counts(feed: DataFrame, out: str) -> None:
    """Append the counts per day and title that each batch of ``feed`` changes under ``out``."""
    counts = (
        feed.dropDuplicates(["event_id"])
        .groupBy(utc_date("observed_at").alias("day"), "tconst")
        .agg(F.count(F.lit(1)).alias("events"))
    )

    def apply(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out}/daily")

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(apply), f"{out}/checkpoint")


def daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Distinct events per day and title of all that was streamed to ``out``."""
    return read_changes(spark, f"{out}/daily", DAILY).groupBy("day", "tconst").agg(F.max("events").alias("events"))


def daily_leaders(counts: DataFrame, titles: DataFrame) -> DataFrame:
    """Per day, the title with the most events (ties to the smallest tconst), with its name."""
    best = top_k_per_group(counts, ["day"], [F.desc("events"), F.asc("tconst")], 1)
    names = titles.groupBy("tconst").agg(F.first("primaryTitle").alias("title"))
    return best.join(names, "tconst", "left").select("day", "tconst", "title", "events")


# Entry points over a folder of tables: each runs its stream until caught up and
# returns the resulting table.


def run_stream_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "latest_ratings", folder)
    stream_latest_ratings(table_stream(spark, folder, "rating_feed"), out)
    return latest_ratings(spark, out)


def run_stream_rating_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "rating_window_counts", folder)
    stream_window_counts(table_stream(spark, folder, "rating_feed"), out)
    return window_counts(read_changes(spark, f"{out}/windows", WINDOWS), table_so_far(spark, folder, "rating_feed"))


def run_stream_trending_titles(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "trending_titles", folder)
    stream_daily_counts(table_stream(spark, folder, "rating_feed"), out)
    return daily_leaders(daily_counts(spark, out), Tables(spark, folder).title_basics)
