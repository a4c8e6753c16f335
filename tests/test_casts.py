"""Pairs of a large cast equal the plain join's and go to many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F
from marquee.operators.casts import measure_casts, pair_by_title, partners_by_title
from marquee.plans import profiles
from tests.conftest import assert_same_rows


def test_large_cast_is_spread(spark):
    large = spark.range(3000).select(F.lit("tt1").alias("tconst"), F.concat(F.lit("nm"), "id").alias("nconst"))
    small = spark.createDataFrame([("tt2", "nm1"), ("tt2", "nm2"), ("tt2", None), (None, "nm3")], "tconst string, nconst string")
    credits = large.unionByName(small)
    a = credits.withColumnRenamed("nconst", "a")
    b = credits.withColumnRenamed("nconst", "b")
    digest = [F.count("*"), F.sum(F.xxhash64("tconst", "a", "b").cast("decimal(38,0)"))]
    pairs = pair_by_title(a, b, "a", "b", credits)
    assert sorted(pairs.columns) == ["a", "b", "tconst"]
    assert pairs.agg(*digest).first() == a.join(b, "tconst").agg(*digest).first()
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 2 and max(per_task) < 0.5 * sum(per_task)


def test_small_casts_take_the_plain_join(spark):
    credits = spark.createDataFrame([("tt2", "nm1"), ("tt2", "nm2")], "tconst string, nconst string")
    other = credits.withColumnRenamed("nconst", "costar")
    pairs = pair_by_title(credits, other, "nconst", "costar", credits)
    assert pairs.count() == 4


def test_partners_come_as_one_list_per_title(spark):
    large = spark.range(1200).selectExpr("'tt1' as tconst", "concat('nm', id) as a")
    credits = large.unionByName(spark.createDataFrame([("tt2", "nm1"), ("tt2", "nm2")], "tconst string, a string"))
    others = credits.withColumnRenamed("a", "b")
    casts_found = measure_casts(credits)
    lists = partners_by_title(credits, others, "a", "b", credits, casts_found)
    assert lists.count() == 1200 * 3 + 2
    pairs = lists.select("tconst", "a", F.explode("partners.b").alias("b"))
    digest = [F.count("*"), F.sum(F.xxhash64("tconst", "a", "b").cast("decimal(38,0)"))]
    assert pairs.agg(*digest).first() == credits.join(others, "tconst").agg(*digest).first()


def test_costar_names_of_busy_people(spark, sf001, monkeypatch):
    monkeypatch.setattr(profiles, "BUSY_CREDITS", 20)
    assert_same_rows(profiles.run_actor_friends(spark, sf001), profiles.ACTOR_FRIENDS_SQL, sf001)


def test_both_sides_of_a_cast_in_one_table(spark):
    large = spark.range(1200).selectExpr("'tt1' as tconst", "if(id % 3 = 0, null, id) as a", "if(id % 2 = 0, null, id) as b")
    small = spark.createDataFrame([("tt2", 1, 1), ("tt2", 1, None), ("tt2", None, 2), (None, 1, 2), ("tt3", 1, None)], "tconst string, a long, b long")
    credits = large.unionByName(small)
    lists = partners_by_title(credits, None, "a", "b", credits, measure_casts(credits))
    pairs = lists.select("tconst", "a", F.explode("partners").alias("b"))
    plain = credits.select("tconst", "a").dropna().distinct().join(credits.select("tconst", "b").dropna(), "tconst")
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, plain.collect()))


def test_credits_are_moved_once_by_person_and_once_by_title(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = profiles.run_actor_friends(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One join brings people to their credits; no other join needs the credits again.
    assert plan.count("Join Inner") == 1
