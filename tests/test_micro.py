"""Hand-worked answers on a tiny catalogue built in the test, covering ties, nulls and rounding."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marquee.operators.credits import rated_credit_rows
from marquee.plans import profiles as P
from marquee.plans import rankings as R
from marquee.tables import NAME_BASICS, TITLE_BASICS, TITLE_PRINCIPALS, TITLE_RATINGS

D = Decimal


@pytest.fixture(scope="module")
def tiny(spark):
    # A made-up catalogue: six titles, eight people and one unknown person (nm99).
    titles = spark.createDataFrame(
        [
            ("tt01", "movie", "Alpha", None, None, 1990, None, None, ["Drama", "Action"]),
            ("tt02", "movie", "Beta", None, None, 1990, None, None, ["Drama"]),
            ("tt03", "movie", "Gamma", None, None, 1999, None, None, ["Comedy"]),
            ("tt04", "movie", "Delta", None, None, 2005, None, None, ["Comedy", "Action"]),
            ("tt05", "movie", "Eps", None, None, None, None, None, ["Drama"]),
            ("tt06", "movie", "Zeta", None, None, 2005, None, None, None),
        ],
        TITLE_BASICS,
    )
    ratings = spark.createDataFrame(
        [("tt01", D("8.0"), 10), ("tt02", D("8.0"), 10), ("tt03", D("6.5"), 10), ("tt05", D("7.0"), 10),
         ("tt06", D("7.5"), 10)],
        TITLE_RATINGS,
    )
    people = spark.createDataFrame(
        [
            ("nm01", "Ana", 1965, None, ["actress", "producer"], None),
            ("nm02", "Bo", 1961, 2001, ["actor"], None),
            ("nm03", "Cy", None, None, ["actor"], None),
            ("nm04", "Di", 1970, None, ["director"], None),
            ("nm05", "Bo", 1961, None, ["actor"], None),
            ("nm06", "Ed", 1968, None, ["actor"], None),
            ("nm07", "Flo", 1980, None, ["actress"], None),
            ("nm08", "Gus", 1985, None, ["actor"], None),
        ],
        NAME_BASICS,
    )
    credits = [
        ("tt01", "nm01", "actress"), ("tt01", "nm02", "actor"), ("tt01", "nm03", "actor"), ("tt01", "nm99", "actor"),
        ("tt02", "nm01", "actress"), ("tt02", "nm04", "actor"), ("tt02", "nm99", "actor"),
        ("tt03", "nm01", "self"), ("tt03", "nm03", "actor"), ("tt03", "nm05", "actor"), ("tt03", "nm99", "actor"),
        ("tt04", "nm01", "actress"), ("tt04", "nm08", "actor"), ("tt04", "nm99", "actor"),
        ("tt05", "nm03", "actor"), ("tt05", "nm07", "actress"), ("tt05", "nm07", "writer"),
        ("tt06", "nm06", "actor"),
    ]
    principals = spark.createDataFrame(
        [(t, i + 1, n, c, None, None) for i, (t, n, c) in enumerate(credits)], TITLE_PRINCIPALS
    )
    return titles, ratings, principals, people


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rankings(tiny):
    titles, ratings, principals, people = tiny
    assert rows(R.top_genres(titles), "decade", "genre", "titles") == [(1990, "Drama", 2), (2000, "Action", 1)]
    assert rows(R.season_hits(titles, ratings), "year", "tconst", "title", "rating") == [
        (1990, "tt01", "Alpha", D("8.0")), (1999, "tt03", "Gamma", D("6.5")), (2005, "tt06", "Zeta", D("7.5"))]
    top = [(r.rank, r.nconst, r.name, r.appearances) for r in R.top_actors(principals, people).orderBy("rank").collect()]
    assert top == [(1, "nm01", "Ana", 3), (2, "nm03", "Cy", 3), (3, "nm02", "Bo", 1), (4, "nm04", "Di", 1),
                   (5, "nm05", "Bo", 1), (6, "nm06", "Ed", 1), (7, "nm07", "Flo", 1), (8, "nm08", "Gus", 1)]
    ranked = [(r.rank, r.nconst) for r in R.actor_ranking(principals, people).orderBy("rank").collect()]
    assert ranked == [(r[0], r[1]) for r in top]


def test_profiles(tiny):
    titles, ratings, principals, people = tiny
    rated = rated_credit_rows(people, principals, titles, ratings)
    assert rows(P.actor_base(rated, 2021), "nconst", "name", "age", "decade", "active_years", "titles", "avg_ratings") == [
        ("nm01", "Ana", 56, 1960, 9, 3, D("7.50")), ("nm02", "Bo", 40, 1960, 0, 1, D("8.00")),
        ("nm05", "Bo", 60, 1960, 0, 1, D("6.50")), ("nm06", "Ed", 53, 1960, 0, 1, D("7.50")),
        ("nm07", "Flo", 41, 1980, None, 2, D("7.00"))]
    friends = {r.nconst: r.friends for r in P.actor_friends(people, principals).collect()}
    assert friends == {"nm01": ["Bo", "Cy", "Di", "Gus"], "nm02": ["Ana", "Cy"], "nm05": ["Cy"], "nm07": ["Cy"],
                       "nm08": ["Ana"]}
    hits = {r.nconst: r.hits for r in P.actor_hits(rated).collect()}
    assert hits == {"nm01": ["Alpha", "Gamma"], "nm02": ["Alpha"], "nm05": ["Gamma"], "nm06": ["Zeta"], "nm07": ["Eps"]}
    keep = {r.nconst: r.hits for r in P.actor_hits(rated, ties="keep").collect()}
    assert keep["nm01"] == ["Alpha", "Beta", "Gamma"]
    gen = {r.decade: r.generation for r in P.generation_top(rated).collect()}
    assert gen == {1960: ["Ana", "Bo"], 1980: ["Flo"]}
    by_id = {r.decade: r.generation for r in P.generation_top(rated, ties="keep", identity="id").collect()}
    assert by_id[1960] == ["Bo", "Ana", "Ed", "Bo"]
    pages = {r.nconst: (r.active_years, r.friends, r.hits, r.generation)
             for r in P.actor_pages(people, principals, titles, ratings, 2021).collect()}
    assert pages == {
        "nm01": (9, ["Bo", "Cy", "Di", "Gus"], ["Alpha", "Gamma"], ["Ana", "Bo"]),
        "nm02": (0, ["Ana", "Cy"], ["Alpha"], ["Ana", "Bo"]),
        "nm05": (0, ["Cy"], ["Gamma"], ["Ana", "Bo"]),
        "nm07": (0, ["Cy"], ["Eps"], ["Flo"]),
    }


def test_mean_rounds_half_up_twice(spark):
    # 50 credits at 6.1 and 951 at 6.0: 6.00500 to five places, then 6.01.
    people = spark.createDataFrame([("nm1", "A", 1970, None, ["actor"], None)], NAME_BASICS)
    titles = spark.createDataFrame(
        [("tt1", "movie", "One", None, None, 2000, None, None, None),
         ("tt2", "movie", "Two", None, None, 2001, None, None, None)], TITLE_BASICS)
    ratings = spark.createDataFrame([("tt1", D("6.1"), 1), ("tt2", D("6.0"), 1)], TITLE_RATINGS)
    credits = [("tt1", i, "nm1", "actor", None, None) for i in range(50)]
    credits += [("tt2", i, "nm1", "actor", None, None) for i in range(951)]
    principals = spark.createDataFrame(credits, TITLE_PRINCIPALS)
    rated = rated_credit_rows(people, principals, titles, ratings)
    base = P.actor_base(rated, 2021).first()
    assert base.avg_ratings == D("6.01") and base.titles == 1001
    peer = P.peer_mean_rating(rated).first()
    assert peer.mean_rating == D("6.00500")


def test_twelve_ratings_keep_ten(spark):
    people = spark.createDataFrame([("nm1", "A", 1970, None, ["actor"], None)], NAME_BASICS)
    titles = spark.createDataFrame(
        [(f"tt{i:02d}", "movie", f"T{i}", None, None, 2000, None, None, None) for i in range(12)], TITLE_BASICS)
    ratings = spark.createDataFrame([(f"tt{i:02d}", D(f"{i / 2 + 1:.1f}"), 1) for i in range(12)], TITLE_RATINGS)
    principals = spark.createDataFrame(
        [(f"tt{i:02d}", 1, "nm1", "actor", None, None) for i in range(12)], TITLE_PRINCIPALS)
    hits = P.actor_hits(rated_credit_rows(people, principals, titles, ratings)).first().hits
    assert hits == [f"T{i}" for i in range(11, 1, -1)]


def test_null_category_counts_for_pages_but_is_not_acting(spark):
    people = spark.createDataFrame([("nm1", "A", 1970, None, ["actor"], None)], NAME_BASICS)
    titles = spark.createDataFrame([("tt1", "movie", "One", None, None, 2000, None, None, None)], TITLE_BASICS)
    ratings = spark.createDataFrame([("tt1", D("5.0"), 1)], TITLE_RATINGS)
    principals = spark.createDataFrame([("tt1", 1, "nm1", None, None, None)], TITLE_PRINCIPALS)
    assert R.appearance_counts(principals).count() == 0
    base = P.actor_base(rated_credit_rows(people, principals, titles, ratings), 2021).first()
    assert base.titles == 1
