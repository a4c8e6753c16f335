"""Approximate and sampled answers for very large inputs.

* Distinct co-stars use mergeable HyperLogLog sketches: one sketch per title,
  unioned per actor, so no list of co-star pairs is ever built.
* Rating quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary).
* Heavy actors use Spark's ``approx_top_k``: each task keeps a bounded number of counters
  while it reads its rows, and these small summaries are merged afterwards.
* The stratified sample decides per title from a seeded hash of its id, so the
  same seed picks the same titles however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import release_decade
from marquee.operators.credits import acting_credits, owner_titles
from marquee.tables import Tables


def approx_distinct_costars(people: DataFrame, principals: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per eligible actor, an estimate of the number of distinct co-stars.

    Each title carries a sketch of the people acting on it; an actor's estimate is
    the union of the sketches of every title they hold any credit on, minus one
    when they act themselves (they are in their own union). Sketches of small
    sets hold the exact members, so small counts are exact.
    """
    acting = acting_credits(principals).select("tconst", "nconst")
    sketches = acting.groupBy("tconst").agg(F.hll_sketch_agg("nconst", lg_k).alias("_sk"))
    owners = owner_titles(people, principals)
    unions = owners.join(sketches, "tconst").groupBy("nconst").agg(F.hll_union_agg("_sk").alias("_u"))
    actors = acting.select("nconst").distinct().withColumn("_self", F.lit(1))
    est = unions.join(actors, "nconst", "left").select(
        "nconst", (F.hll_sketch_estimate("_u") - F.coalesce("_self", F.lit(0))).cast("bigint").alias("costars")
    )
    return est.where(F.col("costars") >= 1)


def approx_rating_quantiles(titles: DataFrame, ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile rating per title type."""
    rows = titles.select("tconst", "titleType").join(
        ratings.where(F.col("averageRating").isNotNull()).select("tconst", "averageRating"), "tconst"
    )
    q = rows.groupBy("titleType").agg(
        F.percentile_approx(F.col("averageRating").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return q.select("titleType", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_heavy_actors(principals: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """People holding at least ``share`` of all acting credits, from one bounded-memory pass.

    The sketch follows at most ``tracked`` people, far more than can hold such a
    share. Its counts can be off by a few credits in ``tracked``, which the threshold
    allows for, so nobody at or above ``share`` is missed.
    """
    acting = acting_credits(principals).select("nconst").where(F.col("nconst").isNotNull())
    most = int(1 / share) * 2
    sketch = acting.agg(F.expr(f"approx_top_k(nconst, {most}, {tracked})").alias("top"), F.count("*").alias("total"))
    rows = sketch.select("total", F.explode("top").alias("top"))
    return rows.where(F.col("top.count") >= (share - 4 / tracked) * F.col("total")).select(
        F.col("top.item").alias("nconst"), F.col("top.count").cast("bigint").alias("approx_credits")
    )


def stratified_title_sample(
    titles: DataFrame, fraction: float = 0.01, min_stratum: int = 100, seed: int = 42
) -> DataFrame:
    """About ``fraction`` of dated titles per release decade; small decades kept whole.

    A title is kept when a seeded 64-bit hash of its id, mapped to [0, 1), falls
    below ``fraction``. Decade sizes are one row per decade (a few thousand at
    most in the smallint year range), so they are broadcast.
    """
    dated = titles.where(F.col("startYear").isNotNull()).select(
        "tconst", release_decade("startYear").alias("decade"), "titleType"
    )
    sizes = dated.groupBy("decade").agg(F.count(F.lit(1)).alias("_n"))
    modulus = 1_000_000_007
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("tconst")), F.lit(modulus)) / F.lit(float(modulus))
    kept = dated.join(F.broadcast(sizes), "decade").where((F.col("_n") < min_stratum) | (u < fraction))
    return kept.select("tconst", "decade", "titleType")


# Entry points over a folder of tables.


def run_approx_distinct_costars(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_distinct_costars(t.name_basics, t.title_principals)


def run_approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_rating_quantiles(t.title_basics, t.title_ratings)


def run_approx_heavy_actors(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_actors(Tables(spark, folder).title_principals)


def run_stratified_title_sample(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_title_sample(Tables(spark, folder).title_basics)
