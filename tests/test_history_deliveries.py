"""Rating histories and merged deliveries, against SQL and plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.plans.deliveries import KEYS, current_rows, run_merge_deliveries
from marquee.plans.feed import RATING_HISTORY_SQL, rating_history, ratings_as_of, run_rating_history
from marquee.sources.delivered import DATASET_FIELDS, parse_dataset
from tests.conftest import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_history_matches_sql(spark, data_root, where):
    assert_same_rows(run_rating_history(spark, f"{data_root}/{where}"), RATING_HISTORY_SQL, f"{data_root}/{where}")


def test_a_returning_rating_starts_a_new_period(spark):
    at = lambda day, hour=0: dt.datetime(2021, 3, day, hour)
    rows = [(1, "tt1", 5, at(1)), (2, "tt1", 5, at(1, 9)), (3, "tt1", 5, at(4)), (4, "tt1", 6, at(4, 1)), (5, "tt1", 6, at(9)),
            (6, "tt1", 5, at(20)), (7, "tt1", 9, at(20)), (7, "tt1", 9, at(20)), (8, "tt1", 6, at(20, 2)), (9, "tt1", None, at(25))]
    feed = spark.createDataFrame(
        [(e, t, r, 1, o) for e, t, r, o in rows], "event_id long, tconst string, averageRating int, numVotes int, observed_at timestamp"
    )
    history = rating_history(feed)
    periods = sorted(tuple(r)[1:] for r in history.collect())
    assert periods == [(at(1), at(4, 1), 5), (at(4, 1), at(20), 6), (at(20), at(20, 2), 9), (at(20, 2), None, 6)]
    assert [tuple(r) for r in ratings_as_of(history, at(4, 1)).collect()] == [("tt1", 6)]
    assert ratings_as_of(history, at(1) - dt.timedelta(1)).collect() == []


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("dataset", list(DATASET_FIELDS))
def test_the_last_delivered_version_wins(spark, data_root, where, dataset):
    lines = spark.read.parquet(f"{data_root}/{where}/tsv_lines.parquet")
    newest = {}
    for line in sorted(lines.collect(), key=lambda r: (r.loaded_at, r.line_id)):
        if line.dataset == dataset and line.line_no != 1:
            # The parser itself has its own tests.
            newest[line.line_id] = line
    parsed = parse_dataset(spark.createDataFrame(list(newest.values()), lines.schema).coalesce(1), dataset).collect()
    want = {}
    for row in parsed:
        key = tuple(row[k] for k in KEYS[dataset])
        if None not in key:
            want[key] = row
    got = current_rows(lines, dataset).collect()
    assert len(got) == len(want) and {tuple(r[k] for k in KEYS[dataset]): r for r in got} == want


def test_merging_again_changes_nothing(spark, sf0001):
    first = rows_of_spark(run_merge_deliveries(spark, sf0001))
    assert first and rows_of_spark(run_merge_deliveries(spark, sf0001)) == first
