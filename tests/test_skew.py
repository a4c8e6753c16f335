"""Results stay exact when one person and one title hold a large share of all credits.

The test builds a skewed copy of the sf0.01 tables: a third of all credits moved to
one person and a few hundred acting credits added to one title. Adaptive
execution is set to treat every partition above a few kilobytes as skewed, so
skewed joins are split across tasks; the answers must still equal the SQL ones.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import analytics as A
from marquee.plans import profiles as P
from marquee.plans import rankings as R
from marquee.plans import quality as Q
from tests.conftest import assert_same_rows

HOT_PERSON = "nm0000007"
HOT_TITLE = "tt0000042"


@pytest.fixture(scope="module")
def skewed(spark, scratch, sf001):
    out = f"{scratch}/skewed"
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in
         ("title_basics", "title_ratings", "title_principals", "name_basics")}
    credits = t["title_principals"]
    moved = credits.withColumn(
        "nconst", F.when(F.xxhash64("tconst", "ordering") % 3 == 0, F.lit(HOT_PERSON)).otherwise(F.col("nconst"))
    )
    cast = (
        t["name_basics"].select("nconst").limit(300)
        .select(F.lit(HOT_TITLE).alias("tconst"), F.lit(1).cast("smallint").alias("ordering"), "nconst",
                F.lit("actor").alias("category"), F.lit(None).cast("string").alias("job"),
                F.lit(None).cast("array<string>").alias("characters"))
    )
    # Several files, so the scan has several map tasks and a hot reduce partition can
    # be split along map-output boundaries.
    moved.unionByName(cast).repartition(8).write.mode("overwrite").parquet(f"{out}/title_principals.parquet")
    for n in ("title_basics", "title_ratings", "name_basics"):
        t[n].write.mode("overwrite").parquet(f"{out}/{n}.parquet")
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield out
    for k, v in old.items():
        spark.conf.set(k, v)


CASES = [
    (R.run_top_actors, R.TOP_ACTORS_SQL),
    (R.run_actor_ranking, R.ACTOR_RANKING_SQL),
    (R.run_top_actors_per_decade, R.TOP_ACTORS_PER_DECADE_SQL),
    (P.run_actor_base, P.ACTOR_BASE_SQL),
    (P.run_actor_friends, P.ACTOR_FRIENDS_SQL),
    (P.run_actor_hits, P.ACTOR_HITS_SQL),
    (P.run_generation_top, P.GENERATION_TOP_SQL),
    (P.run_actor_pages, P.ACTOR_PAGES_SQL),
    (Q.run_orphan_credits, Q.ORPHAN_CREDITS_SQL),
    (A.run_top_collaborators, A.TOP_COLLABORATORS_SQL),
    (A.run_cast_size_per_title, A.CAST_SIZE_PER_TITLE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_skewed_results_match_sql(spark, skewed, run, sql):
    assert_same_rows(run(spark, skewed), sql, skewed)


def test_hot_person_join_is_split(spark, skewed):
    df = P.run_actor_base(spark, skewed)
    df.collect()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
