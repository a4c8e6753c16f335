"""Rating feed: merge delivered rating observations into the ratings table.

The newest observation of a title wins: greatest observed_at, then greatest
event_id. Taking a maximum is idempotent and order-free, so a repeated delivery,
a late arrival or a second merge of the same feed changes nothing. The maximum
is a partial aggregate, so a title holding a large share of the feed collapses
to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import store_root
from marquee.sources.store import VersionedTable, stable_name
from marquee.tables import Tables


def usable_feed(feed: DataFrame) -> DataFrame:
    """Feed rows that carry both a rating and a vote count."""
    return feed.where(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull())


def latest_observations(feed: DataFrame) -> DataFrame:
    """Per title, the usable observation with the greatest (observed_at, event_id).

    Columns: tconst, averageRating, numVotes, observed_at, event_id.
    """
    best = usable_feed(feed).groupBy("tconst").agg(
        F.max(F.struct("observed_at", "event_id", "averageRating", "numVotes")).alias("_b")
    )
    return best.select(
        "tconst",
        F.col("_b.averageRating").alias("averageRating"),
        F.col("_b.numVotes").alias("numVotes"),
        F.col("_b.observed_at").alias("observed_at"),
        F.col("_b.event_id").alias("event_id"),
    )


def merge_rating_feed(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Ratings with every title's newest usable feed observation applied; new titles added."""
    latest = latest_observations(feed).select(
        "tconst", F.col("averageRating").alias("_r"), F.col("numVotes").alias("_v"), F.lit(True).alias("_new")
    )
    both = ratings.select("tconst", "averageRating", "numVotes").join(latest, "tconst", "full_outer")
    return both.select(
        "tconst",
        F.when(F.col("_new"), F.col("_r")).otherwise(F.col("averageRating")).alias("averageRating"),
        F.when(F.col("_new"), F.col("_v")).otherwise(F.col("numVotes")).alias("numVotes"),
    )


def run_merge_rating_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's rating feed into its ratings, writing the result as a new version."""
    t = Tables(spark, folder)
    table = VersionedTable(spark, f"{store_root(spark)}/ratings_merged/{stable_name(folder)}")
    table.write(merge_rating_feed(t.title_ratings, t.rating_feed), sort_by="tconst")
    return table.read()


def rating_history(feed: DataFrame) -> DataFrame:
    """Periods of equal rating per title: ``tconst``, ``valid_from``, ``valid_to``, ``rating``.

    A period begins with a title's first usable observation and whenever the rating
    changes; it ends where the next one begins, and the last has no end. Of a title's
    observations at the same time, the one with the greatest event_id counts, which also
    leaves one of an event delivered twice.

    Observations are compared with their neighbours day by day, so a title that holds a
    large share of the feed is spread over many tasks; between days, only the last
    rating and the first change of each are looked at.
    """
    day = F.floor(F.unix_seconds("observed_at") / 86400).alias("day")
    seen = (
        usable_feed(feed)
        .groupBy("tconst", day, "observed_at")
        .agg(F.max_by("averageRating", "event_id").alias("rating"))
    )
    within = Window.partitionBy("tconst", "day").orderBy("observed_at")
    across = Window.partitionBy("tconst").orderBy("day")
    last = seen.groupBy("tconst", "day").agg(F.max_by("rating", "observed_at").alias("last"))
    last = last.select("tconst", "day", F.lag("last").over(across).alias("day_before"))
    changes = (
        seen.withColumn("before", F.lag("rating").over(within))
        .join(last, ["tconst", "day"])
        .where(~F.col("rating").eqNullSafe(F.coalesce("before", "day_before")))
        .select("tconst", "day", F.col("observed_at").alias("valid_from"), "rating")
    )
    first = changes.groupBy("tconst", "day").agg(F.min("valid_from").alias("first"))
    first = first.select("tconst", "day", F.lead("first").over(across).alias("day_after"))
    within = Window.partitionBy("tconst", "day").orderBy("valid_from")
    return (
        changes.withColumn("next", F.lead("valid_from").over(within))
        .join(first, ["tconst", "day"])
        .select("tconst", "valid_from", F.coalesce("next", "day_after").alias("valid_to"), "rating")
    )


def ratings_as_of(history: DataFrame, moment) -> DataFrame:
    """Each title's rating as it stood at ``moment``: ``tconst``, ``rating``."""
    at = F.lit(moment).cast("timestamp")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).select("tconst", "rating")


def run_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    return rating_history(Tables(spark, folder).rating_feed)


RATING_HISTORY_SQL = """
WITH seen AS (
  SELECT tconst, observed_at, arg_max(averageRating, event_id) AS rating
  FROM rating_feed WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT *, lag(rating) OVER (PARTITION BY tconst ORDER BY observed_at) AS before FROM seen
)
SELECT tconst, observed_at AS valid_from, lead(observed_at) OVER (PARTITION BY tconst ORDER BY observed_at) AS valid_to, rating
FROM changes WHERE before IS DISTINCT FROM rating
"""

MERGE_RATING_FEED_SQL = """
WITH f AS (
  SELECT tconst, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, event_id DESC) AS rn
    FROM rating_feed WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
  ) WHERE rn = 1
)
SELECT coalesce(f.tconst, r.tconst) AS tconst,
       CASE WHEN f.tconst IS NOT NULL THEN f.averageRating ELSE r.averageRating END AS averageRating,
       CASE WHEN f.tconst IS NOT NULL THEN f.numVotes ELSE r.numVotes END AS numVotes
FROM f FULL OUTER JOIN title_ratings r ON r.tconst = f.tconst
"""

LATEST_RATINGS_SQL = """
SELECT tconst, averageRating, numVotes, observed_at, event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, event_id DESC) AS rn
  FROM rating_feed WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
) WHERE rn = 1
"""
