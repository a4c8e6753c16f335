"""Physical plan checks: pushdown, pruning, bounded per-group top-k and no row-at-a-time Python."""

from __future__ import annotations

import pytest

from marquee.plans import analytics, profiles, quality, rankings
from marquee.tables import Tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [
    rankings.run_top_genres, rankings.run_season_hits, rankings.run_top_actors, rankings.run_top_actors_per_decade,
    profiles.run_actor_base, profiles.run_actor_friends, profiles.run_actor_hits, profiles.run_generation_top,
    profiles.run_costar_pairs, quality.run_credit_quality_summary, quality.run_orphan_credits,
    analytics.run_top_collaborators, analytics.run_director_actor_pairs, analytics.run_cast_size_per_title,
]


@pytest.mark.parametrize("run", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_rows_and_no_nested_loops(spark, sf0001, run):
    plan = plan_of(run(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("run", [profiles.run_actor_hits, profiles.run_generation_top, rankings.run_top_actors_per_decade])
def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf0001, run):
    assert "WindowGroupLimit" in plan_of(run(spark, sf0001))


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = plan_of(rankings.appearance_counts(t.title_principals))
    assert "PushedFilters: [In(category, [actor,actress])" in plan
    assert "ReadSchema: struct<nconst:string,category:string>" in plan
