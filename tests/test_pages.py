"""Page table: store, merge, lookup, JSON export, cells and diff."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq
from marquee.plans.profiles import actor_pages
from tests.conftest import normalize

LOOKUP_SQL_COLUMNS = ["request_id", "requested_at", "nconst", "name", "age", "active_years", "titles",
                      "avg_ratings", "friends", "hits", "generation"]


def page(nconst, name="N", hits=("a",), friends=("f",), generation=("g",), titles=1):
    return (nconst, name, 40, 3, titles, Decimal("7.50"), list(friends), list(hits), list(generation))


def test_ranking_report_lines_are_written_in_order(spark, scratch):
    from marquee.plans.rankings import write_ranking_report

    rows = [(s, p, f"{s} {p}") for s in ("top_actors", "season_hits", "top_genres") for p in (3, 1, 2)]
    version = write_ranking_report(spark.createDataFrame(rows, "section string, position int, line string").repartition(5), f"{scratch}/report-order")
    written = [r.value for r in spark.read.text(f"{scratch}/report-order/version={version:08d}").collect()]
    assert written == [f"{s} {p}" for s in ("top_genres", "season_hits", "top_actors") for p in (1, 2, 3)]
