"""Streaming jobs: final results after all rows, and restarts that neither lose nor repeat."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from marquee.plans.feed import LATEST_RATINGS_SQL, merge_rating_feed
from marquee.plans.profiles import actor_pages
from marquee.sources.delivered import DATASET_FIELDS
from marquee.sources.store import VersionedTable
from marquee.streaming import ingest as SI
from marquee.streaming import lookups as SL
from marquee.streaming import ratings as SR
from marquee.streaming import refresh as SF
from marquee.streaming.source import job_folder, table_stream
from marquee.tables import PAGE_COLUMNS, Tables
from tests.conftest import assert_same_rows, normalize


def utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_latest_ratings(spark, data_root, where):
    folder = f"{data_root}/{where}"
    assert_same_rows(SR.run_stream_latest_ratings(spark, folder), LATEST_RATINGS_SQL, folder)
    # A second run finds nothing new and leaves the same table.
    assert_same_rows(SR.run_stream_latest_ratings(spark, folder), LATEST_RATINGS_SQL, folder)


def test_latest_ratings_survive_a_restart_between_files(spark, scratch, sf001):
    import os

    feed = pq.read_table(f"{sf001}/rating_feed.parquet")
    folder = f"{scratch}/feed-in-two-files"
    os.makedirs(folder, exist_ok=True)
    half = feed.num_rows // 2
    pq.write_table(feed.slice(0, half), f"{folder}/rating_feed.parquet")
    out = f"{scratch}/feed-two-files-out"
    SR.stream_latest_ratings(table_stream(spark, folder, "rating_feed"), out)
    pq.write_table(feed.slice(half), f"{folder}/rating_feed-part2.parquet")
    SR.stream_latest_ratings(table_stream(spark, folder, "rating_feed"), out)
    assert_same_rows(SR.latest_ratings(spark, out), LATEST_RATINGS_SQL, sf001)
    # A small batch adds little and leaves what was written before.
    before = {name: os.path.getmtime(f"{out}/latest/{name}") for name in os.listdir(f"{out}/latest") if name.startswith("part-")}
    one = feed.slice(0, 1).set_column(feed.schema.get_field_index("tconst"), "tconst", [["tt-new"]])
    pq.write_table(one, f"{folder}/rating_feed-part3.parquet")
    SR.stream_latest_ratings(table_stream(spark, folder, "rating_feed"), out)
    after = {name for name in os.listdir(f"{out}/latest") if name.startswith("part-")}
    assert all(os.path.getmtime(f"{out}/latest/{name}") == time for name, time in before.items())
    assert sum(os.path.getsize(f"{out}/latest/{name}") for name in after - set(before)) < 5000


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_window_counts_and_trending(spark, data_root, where):
    folder = f"{data_root}/{where}"
    feed = pq.read_table(f"{folder}/rating_feed.parquet").to_pylist()
    events = {}
    for r in feed:
        events[r["event_id"]] = r
    hours = defaultdict(lambda: [set(), set()])
    days = defaultdict(Counter)
    for e in events.values():
        t = utc(e["observed_at"])
        h = t.replace(minute=0, second=0, microsecond=0)
        hours[h][0].add(e["event_id"])
        hours[h][1].add(e["tconst"])
        days[t.date()][e["tconst"]] += 1
    want = {(h, len(v[0]), len(v[1])) for h, v in hours.items()}
    got = {(utc(r.window_start), r.events, r.titles) for r in SR.run_stream_rating_window_counts(spark, folder).collect()}
    assert got == want
    titles = {r["tconst"]: r["primaryTitle"] for r in pq.read_table(f"{folder}/title_basics.parquet").to_pylist()}
    want_days = set()
    for d, c in days.items():
        best = min(c.items(), key=lambda kv: (-kv[1], kv[0]))
        want_days.add((d, best[0], titles.get(best[0]), best[1]))
    got_days = {tuple(r) for r in SR.run_stream_trending_titles(spark, folder).collect()}
    assert got_days == want_days


def test_page_lookups(spark, sf001):
    got = SL.run_stream_page_lookups(spark, sf001)
    store = {r["nconst"]: r for r in pq.read_table(f"{sf001}/page_store.parquet").to_pylist()}
    want = Counter()
    for r in pq.read_table(f"{sf001}/page_lookups.parquet").to_pylist():
        p = store.get(r["nconst"])
        if p is not None:
            want[normalize((r["request_id"], r["requested_at"], r["nconst"], p["name"], p["age"], p["titles"],
                            p["avg_ratings"], p["hits"]))] += 1
    assert Counter(normalize(tuple(r)) for r in got.collect()) == want
    again = SL.run_stream_page_lookups(spark, sf001)
    assert again.count() == sum(want.values())


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_ingest_lines(spark, data_root, where):
    folder = f"{data_root}/{where}"
    lines = pq.read_table(f"{folder}/tsv_lines.parquet").to_pylist()
    want = Counter(r["dataset"] for r in lines if r["line_no"] != 1 and r["dataset"] in DATASET_FIELDS)
    got = {r.dataset: r.rows for r in SI.run_stream_ingest_lines(spark, folder).collect()}
    assert got == dict(want)
    again = {r.dataset: r.rows for r in SI.run_stream_ingest_lines(spark, folder).collect()}
    assert again == got


def test_page_refresh(spark, sf001):
    t = Tables(spark, sf001)
    ratings = merge_rating_feed(t.title_ratings, t.rating_feed)
    fresh = {r.nconst: normalize(tuple(r)) for r in
             actor_pages(t.name_basics, t.title_principals, t.title_basics, ratings, 2021).collect()}
    stored = {r["nconst"]: r for r in pq.read_table(f"{sf001}/page_store.parquet").to_pylist()}
    got = {r.nconst: r for r in SF.run_stream_page_refresh(spark, sf001).collect()}
    assert set(got) == set(fresh) | set(stored)
    for k, r in got.items():
        values = normalize(tuple(r[c] for c in PAGE_COLUMNS))
        if k in fresh:
            assert values == fresh[k]
        else:
            assert values == normalize(tuple(stored[k][c] for c in PAGE_COLUMNS))


def test_window_counts_and_leaders_across_a_restart(spark, scratch, sf001):
    import datetime as _dt
    import os

    feed = pq.read_table(f"{sf001}/rating_feed.parquet").sort_by([("arrived_at", "ascending"), ("event_id", "ascending")])
    folder = f"{scratch}/feed-restart"
    os.makedirs(folder, exist_ok=True)
    half = feed.num_rows // 2
    pq.write_table(feed.slice(0, half), f"{folder}/rating_feed.parquet")
    for name in ("title_basics",):
        pq.write_table(pq.read_table(f"{sf001}/{name}.parquet"), f"{folder}/{name}.parquet")
    SR.run_stream_rating_window_counts(spark, folder)
    SR.run_stream_trending_titles(spark, folder)
    pq.write_table(feed.slice(half), f"{folder}/rating_feed-part2.parquet")
    again = SR.run_stream_rating_window_counts(spark, folder).collect()
    windows = {utc(r.window_start): (r.events, r.titles) for r in again}
    # Every window is written once, also across the restart, and most are final by now.
    written = SR.read_changes(spark, f"{job_folder(spark, 'rating_window_counts', folder)}/windows", SR.WINDOWS).collect()
    assert len(again) == len(windows) and len(written) == len({r.window_start for r in written}) > len(windows) // 2
    leaders = {tuple(r) for r in SR.run_stream_trending_titles(spark, folder).collect()}

    rows = feed.to_pylist()
    first_seen = {}
    latest = None
    droppable = set()
    for r in rows:
        t = utc(r["observed_at"])
        # An event may be left out only when it is over 5 days older than an earlier arrival.
        if latest is not None and t < latest - _dt.timedelta(days=5):
            droppable.add(r["event_id"])
        latest = t if latest is None or t > latest else latest
        first_seen.setdefault(r["event_id"], r)
    hours_all = defaultdict(lambda: [set(), set()])
    hours_kept = defaultdict(lambda: [set(), set()])
    days = defaultdict(Counter)
    for e, r in first_seen.items():
        t = utc(r["observed_at"])
        h = t.replace(minute=0, second=0, microsecond=0)
        hours_all[h][0].add(e)
        hours_all[h][1].add(r["tconst"])
        if e not in droppable:
            hours_kept[h][0].add(e)
            hours_kept[h][1].add(r["tconst"])
        days[t.date()][r["tconst"]] += 1
    for h, (ev, ti) in hours_all.items():
        lo_e, lo_t = len(hours_kept[h][0]), len(hours_kept[h][1])
        got = windows.get(h, (0, 0))
        assert lo_e <= got[0] <= len(ev) and lo_t <= got[1] <= len(ti)
    assert set(windows) <= set(hours_all)
    titles = {r["tconst"]: r["primaryTitle"] for r in pq.read_table(f"{sf001}/title_basics.parquet").to_pylist()}
    want = set()
    for d, c in days.items():
        best = min(c.items(), key=lambda kv: (-kv[1], kv[0]))
        want.add((d, best[0], titles.get(best[0]), best[1]))
    assert leaders == want


def test_page_refresh_incremental_batches_match_a_full_build(spark, scratch, sf001):
    import os

    feed = pq.read_table(f"{sf001}/rating_feed.parquet").sort_by([("arrived_at", "ascending"), ("event_id", "ascending")])
    folder = f"{scratch}/refresh-restart"
    os.makedirs(folder, exist_ok=True)
    for name in ("title_basics", "title_ratings", "title_principals", "name_basics", "page_store"):
        pq.write_table(pq.read_table(f"{sf001}/{name}.parquet"), f"{folder}/{name}.parquet")
    n = feed.num_rows
    pq.write_table(feed.slice(0, n // 3), f"{folder}/rating_feed.parquet")
    SF.run_stream_page_refresh(spark, folder)
    pq.write_table(feed.slice(n // 3, n // 3), f"{folder}/rating_feed-part2.parquet")
    pq.write_table(feed.slice(2 * (n // 3)), f"{folder}/rating_feed-part3.parquet")
    got = {r.nconst: r for r in SF.run_stream_page_refresh(spark, folder).collect()}

    t = Tables(spark, sf001)
    ratings = merge_rating_feed(t.title_ratings, t.rating_feed)
    fresh = {r.nconst: normalize(tuple(r)) for r in
             actor_pages(t.name_basics, t.title_principals, t.title_basics, ratings, 2021).collect()}
    stored = {r["nconst"]: r for r in pq.read_table(f"{sf001}/page_store.parquet").to_pylist()}
    assert set(got) == set(fresh) | set(stored)
    for k, r in got.items():
        values = normalize(tuple(r[c] for c in PAGE_COLUMNS))
        assert values == (fresh[k] if k in fresh else normalize(tuple(stored[k][c] for c in PAGE_COLUMNS)))


def test_a_table_folder_streams_part_by_part(spark, scratch, sf001):
    import os

    feed = pq.read_table(f"{sf001}/rating_feed.parquet")
    table = f"{scratch}/feed-as-folder/rating_feed.parquet"
    os.makedirs(table, exist_ok=True)
    half = feed.num_rows // 2
    pq.write_table(feed.slice(0, half), f"{table}/part-00000.parquet")
    out = f"{scratch}/feed-as-folder-out"
    SR.stream_latest_ratings(table_stream(spark, f"{scratch}/feed-as-folder", "rating_feed"), out)
    pq.write_table(feed.slice(half), f"{table}/part-00001.parquet")
    SR.stream_latest_ratings(table_stream(spark, f"{scratch}/feed-as-folder", "rating_feed"), out)
    from marquee.sources.store import VersionedTable

    assert_same_rows(SR.latest_ratings(spark, out), LATEST_RATINGS_SQL, sf001)


def test_streamed_tables_equal_the_batch_ingest(spark, sf001):
    from marquee.plans.ingest import stored_schema
    from marquee.sources.delivered import parse_dataset
    from marquee.streaming.source import job_folder

    SI.run_stream_ingest_lines(spark, sf001)
    out = job_folder(spark, "ingest_lines", sf001)
    lines = spark.read.parquet(f"{sf001}/tsv_lines.parquet")
    for ds in DATASET_FIELDS:
        cols = stored_schema(ds).fieldNames()
        got = Counter(normalize(tuple(r)) for r in SI.read_streamed_table(spark, out, ds).collect())
        want = Counter(normalize(tuple(r)) for r in parse_dataset(lines, ds).select(*cols).collect())
        assert got == want


def test_a_file_with_an_old_date_still_counts(spark, scratch, sf001):
    import os
    import time

    feed = pq.read_table(f"{sf001}/rating_feed.parquet")
    folder, out = f"{scratch}/feed-late-file", f"{scratch}/feed-late-file-out"
    os.makedirs(folder)
    half = feed.num_rows // 2
    pq.write_table(feed.slice(0, half), f"{folder}/rating_feed.parquet")
    SR.stream_latest_ratings(table_stream(spark, folder, "rating_feed"), out)
    pq.write_table(feed.slice(half), f"{folder}/rating_feed-late.parquet")
    ten_days_ago = time.time() - 10 * 86400
    os.utime(f"{folder}/rating_feed-late.parquet", (ten_days_ago, ten_days_ago))
    SR.stream_latest_ratings(table_stream(spark, folder, "rating_feed"), out)
    assert_same_rows(SR.latest_ratings(spark, out), LATEST_RATINGS_SQL, sf001)


def test_page_refresh_stopped_between_its_writes(spark, scratch, sf001, monkeypatch):
    import os

    from marquee.functions.columns import REPORT_YEAR
    feed = pq.read_table(f"{sf001}/rating_feed.parquet")
    folder, out = f"{scratch}/refresh-stopped", f"{scratch}/refresh-stopped-out"
    os.makedirs(folder)
    pq.write_table(feed.slice(0, 200), f"{folder}/rating_feed.parquet")
    tables = Tables(spark, sf001)
    SF.stream_page_refresh(table_stream(spark, folder, "rating_feed"), tables, out, REPORT_YEAR)
    pq.write_table(feed.slice(200), f"{folder}/rating_feed-rest.parquet")
    write = VersionedTable.write

    def stop(self, df, **options):
        if self.path.endswith("/peers"):
            raise RuntimeError("stopped for the test")
        return write(self, df, **options)

    monkeypatch.setattr(VersionedTable, "write", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        SF.stream_page_refresh(table_stream(spark, folder, "rating_feed"), tables, out, REPORT_YEAR)
    monkeypatch.setattr(VersionedTable, "write", write)
    pages = SF.stream_page_refresh(table_stream(spark, folder, "rating_feed"), tables, out, REPORT_YEAR).read()
    whole = SF.stream_page_refresh(table_stream(spark, folder, "rating_feed"), tables, f"{out}-whole", REPORT_YEAR).read()
    rows = lambda df: Counter(tuple(normalize(v) for v in r) for r in df.select(*PAGE_COLUMNS).collect())
    assert rows(pages) == rows(whole)


def test_first_refresh_writes_whole_pages_once(spark, scratch, sf0001, monkeypatch):
    cut, seen = SF.PageRefresh._cut, []
    monkeypatch.setattr(SF.PageRefresh, "_cut", lambda self, df: seen.append(df.columns) or cut(self, df))
    tables, out = Tables(spark, sf0001), f"{scratch}/refresh-once"
    pages = SF.stream_page_refresh(table_stream(spark, sf0001, "rating_feed"), tables, out, 2021)
    assert seen and not any("friends" in columns for columns in seen)
    ratings = merge_rating_feed(tables.title_ratings, SR.latest_ratings(spark, out))
    fresh = actor_pages(tables.name_basics, tables.title_principals, tables.title_basics, ratings, 2021)
    ids = lambda df: sorted(r["nconst"] for r in df.select("nconst").collect())
    assert ids(VersionedTable(spark, f"{out}/built").read()) == ids(fresh)
    assert ids(pages.read()) == sorted({*ids(fresh), *ids(tables.page_store)})
