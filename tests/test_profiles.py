"""Actor profile queries checked against their plain-SQL statements in DuckDB."""

from __future__ import annotations

import pytest

from marquee.plans import profiles as P
from tests.conftest import assert_same_rows

CASES = [
    (P.run_eligible_actors, P.ELIGIBLE_ACTORS_SQL),
    (P.run_rated_credits, P.RATED_CREDITS_SQL),
    (P.run_costar_pairs, P.COSTAR_PAIRS_SQL),
    (P.run_actor_base, P.ACTOR_BASE_SQL),
    (P.run_actor_friends, P.ACTOR_FRIENDS_SQL),
    (P.run_actor_hits, P.ACTOR_HITS_SQL),
    (P.run_actor_hits_keep_ties, P.ACTOR_HITS_KEEP_TIES_SQL),
    (P.run_peer_mean_rating, P.PEER_MEAN_RATING_SQL),
    (P.run_generation_top, P.GENERATION_TOP_SQL),
    (P.run_generation_top_by_id, P.GENERATION_TOP_BY_ID_SQL),
    (P.run_actor_pages, P.ACTOR_PAGES_SQL),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, where, run, sql):
    folder = f"{data_root}/{where}"
    assert_same_rows(run(spark, folder), sql, folder)
