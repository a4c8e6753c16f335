"""The clean copy of the catalogue, and the reasons why lookups found no page."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.plans import cleaning
from marquee.plans.cleaning import CLEAN_CATALOGUE_SQL, clean_catalogue, credits_with_missing, run_clean_catalogue
from marquee.plans.quality import known_for_orphans, orphan_credits, orphan_ratings
from marquee.tables import NAME_BASICS, TITLE_BASICS, TITLE_PRINCIPALS, TITLE_RATINGS, Tables
from tests.conftest import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_clean_catalogue(spark, data_root, where):
    folder = f"{data_root}/{where}"
    assert_same_rows(run_clean_catalogue(spark, folder), CLEAN_CATALOGUE_SQL, folder)


def test_cleaning_again_changes_nothing(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    clean, removed = clean_catalogue(t.title_basics, t.title_ratings, t.title_principals, t.name_basics)
    titles, ratings, credits, people = clean.values()
    assert orphan_credits(credits, titles, people).isEmpty()
    assert orphan_ratings(ratings, titles).isEmpty()
    assert known_for_orphans(people, titles).isEmpty()
    again, nothing = clean_catalogue(*clean.values())
    assert nothing.isEmpty() and not removed.isEmpty()
    for dataset, rows in clean.items():
        assert rows_of_spark(again[dataset].select(*rows.columns)) == rows_of_spark(rows)


def test_whole_credits_are_not_shuffled_to_find_unknown_ids(spark, sf001):
    t = Tables(spark, sf001)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = credits_with_missing(t.title_principals, t.title_basics, t.name_basics)
        assert "hashpartitioning" not in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("most", [0, 500_000])
def test_unknown_ids_by_shuffle_or_broadcast(spark, monkeypatch, most):
    monkeypatch.setattr(cleaning, "BROADCAST_IDS", most)
    credits = spark.createDataFrame(
        [("tt1", "nm1"), ("tt1", "nm9"), ("tt9", "nm1"), ("tt9", "nm9"), (None, "nm1"), ("tt1", None)], "tconst string, nconst string"
    )
    titles, people = credits.limit(1).select("tconst"), credits.limit(1).select("nconst")
    flagged = credits_with_missing(credits, titles, people).collect()
    assert {(r.tconst, r.nconst): r.missing for r in flagged} == {
        ("tt1", "nm1"): None, ("tt1", "nm9"): "person", ("tt9", "nm1"): "title", ("tt9", "nm9"): "both",
        (None, "nm1"): "title", ("tt1", None): "person",
    }


def test_made_up_faults(spark):
    titles = [
        ("tt1", "movie", "\u00a0A \t\u3000title ", " \u2003", None, 2000, 1999, 0, None),
        ("tt2", "movie", None, "x", True, None, 1999, 5, []),
    ]
    people = [
        ("nm1", " ", 1900, 1899, None, ["tt2", None, "tt9", "tt1", "tt2"]),
        ("nm2", "B  C", None, 1899, [], ["tt9"]),
        ("nm3", None, 1900, 1900, [None], None),
        ("nm4", "D", 1900, None, None, [None]),
    ]
    credits = [("tt1", 1, "nm1", "actor", None, ["a"])] * 2 + [
        ("tt9", 1, "nm1", None, None, None),
        ("tt1", 2, None, None, None, None),
        ("TT1", 3, "nm1 ", None, None, None),
    ]
    clean, removed = clean_catalogue(
        spark.createDataFrame(titles, TITLE_BASICS),
        spark.createDataFrame([("tt1", None, 5), ("tt9", None, 6), (None, None, 7)], TITLE_RATINGS),
        spark.createDataFrame(credits, TITLE_PRINCIPALS),
        spark.createDataFrame(people, NAME_BASICS),
    )
    got = {name: sorted(map(tuple, rows.collect())) for name, rows in clean.items()}
    assert got["title.basics"] == [("tt1", "movie", "A title", None, None, 2000, None, None, None), titles[1]]
    assert got["title.ratings"] == [("tt1", None, 5)]
    assert got["title.principals"] == credits[:1]
    assert got["name.basics"] == [
        ("nm1", None, 1900, None, None, ["tt2", "tt1", "tt2"]),
        ("nm2", "B C", None, 1899, [], []),
        people[2],
        ("nm4", "D", 1900, None, None, []),
    ]
    gone = {(r.tconst, r.ordering, r.numVotes, r.missing) for r in removed.collect()}
    assert gone == {("tt9", None, 6, "title"), (None, None, 7, "title"), ("tt9", 1, None, "title"),
                    ("tt1", 2, None, "person"), ("TT1", 3, None, "both")}
