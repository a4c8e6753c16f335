"""Data quality and analytics queries checked against SQL statements or plain Python."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from marquee.plans import analytics as A
from marquee.plans import quality as Q
from tests.conftest import assert_same_rows

CASES = [
    (Q.run_orphan_credits, Q.ORPHAN_CREDITS_SQL),
    (Q.run_orphan_ratings, Q.ORPHAN_RATINGS_SQL),
    (Q.run_known_for_orphans, Q.KNOWN_FOR_ORPHANS_SQL),
    (Q.run_profession_mismatch, Q.PROFESSION_MISMATCH_SQL),
    (Q.run_namesake_groups, Q.NAMESAKE_GROUPS_SQL),
    (Q.run_dedup_credits, Q.DEDUP_CREDITS_SQL),
    (Q.run_credit_quality_summary, Q.CREDIT_QUALITY_SUMMARY_SQL),
    (Q.run_actor_debut_age, Q.ACTOR_DEBUT_AGE_SQL),
    (A.run_genre_decade_stats, A.GENRE_DECADE_STATS_SQL),
    (A.run_top_titles_per_genre, A.TOP_TITLES_PER_GENRE_SQL),
    (A.run_title_type_summary, A.TITLE_TYPE_SUMMARY_SQL),
    (A.run_rating_histogram, A.RATING_HISTOGRAM_SQL),
    (A.run_actor_career_timeline, A.ACTOR_CAREER_TIMELINE_SQL),
    (A.run_actor_genre_profile, A.ACTOR_GENRE_PROFILE_SQL),
    (A.run_cast_size_per_title, A.CAST_SIZE_PER_TITLE_SQL),
    (A.run_costar_pair_counts, A.COSTAR_PAIR_COUNTS_SQL),
    (A.run_top_collaborators, A.TOP_COLLABORATORS_SQL),
    (A.run_director_actor_pairs, A.DIRECTOR_ACTOR_PAIRS_SQL),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, where, run, sql):
    folder = f"{data_root}/{where}"
    assert_same_rows(run(spark, folder), sql, folder)


def ws_blank(s):
    return s is None or s.strip() == ""


def ws_untrimmed(s):
    return s is not None and (s != s.strip() or "  " in s) and s.strip() != s or (s is not None and "  " in s)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_validate_titles_matches_plain_python(spark, data_root, where):
    folder = f"{data_root}/{where}"
    want = set()
    for t in pq.read_table(f"{folder}/title_basics.parquet").to_pylist():
        s, e, r, title = t["startYear"], t["endYear"], t["runtimeMinutes"], t["primaryTitle"]
        if s is not None and e is not None and e < s:
            want.add(("title", t["tconst"], "end_before_start"))
        if r == 0:
            want.add(("title", t["tconst"], "zero_runtime"))
        if ws_blank(title):
            want.add(("title", t["tconst"], "missing_title"))
        if ws_untrimmed(title):
            want.add(("title", t["tconst"], "untrimmed_title"))
    for p in pq.read_table(f"{folder}/name_basics.parquet").to_pylist():
        b, d, name = p["birthYear"], p["deathYear"], p["primaryName"]
        if b is not None and d is not None and d < b:
            want.add(("person", p["nconst"], "death_before_birth"))
        if ws_blank(name):
            want.add(("person", p["nconst"], "missing_name"))
        if ws_untrimmed(name):
            want.add(("person", p["nconst"], "untrimmed_name"))
    got = {tuple(r) for r in Q.run_validate_titles(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_duplicate_titles_match_plain_python(spark, data_root, where):
    folder = f"{data_root}/{where}"
    groups = {}
    for t in pq.read_table(f"{folder}/title_basics.parquet").to_pylist():
        if t["primaryTitle"] is None or t["startYear"] is None or t["titleType"] in (None, "tvEpisode"):
            continue
        norm = re.sub(r"\s+", " ", t["primaryTitle"].strip()).lower()
        groups.setdefault((norm, t["startYear"], t["titleType"]), []).append(t["tconst"])
    want = {(k[0], k[1], k[2], len(v), tuple(sorted(v))) for k, v in groups.items() if len(v) >= 2}
    got = {(r.norm, r.startYear, r.titleType, r.titles, tuple(r.tconsts))
           for r in Q.run_duplicate_title_candidates(spark, folder).collect()}
    assert got == want


def test_cast_sizes_read_each_credit_once(spark):
    credits = spark.createDataFrame(
        [("t1", "n1", "actor"), ("t1", "n1", "writer"), ("t1", "n1", None), ("t1", "n2", "writer"), ("t1", None, "actor")],
        "tconst string, nconst string, category string",
    )
    sizes = A.cast_size_per_title(credits, spark.createDataFrame([("t1", "movie")], "tconst string, titleType string"))
    assert [tuple(r) for r in sizes.collect()] == [("t1", "movie", 5, 2, 1)]
    # Expand is the step by which Spark copies rows for distinct counts side by side.
    assert "Expand" not in sizes._jdf.queryExecution().optimizedPlan().toString()
