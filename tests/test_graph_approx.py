"""Co-star graph and approximate queries, against plain-Python versions of the same answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from marquee.plans import approximate as AP


def py_graph(folder):
    members = defaultdict(set)
    for r in pq.read_table(f"{folder}/title_principals.parquet", columns=["tconst", "nconst", "category"]).to_pylist():
        if r["category"] in ("actor", "actress"):
            members[r["tconst"]].add(r["nconst"])
    adj = defaultdict(set)
    for people in members.values():
        for a in people:
            adj[a]
            for b in people:
                if a != b:
                    adj[a].add(b)
    return adj


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_approx_distinct_costars_within_bounds(spark, data_root, where):
    folder = f"{data_root}/{where}"
    people = {r["nconst"]: r for r in pq.read_table(f"{folder}/name_basics.parquet").to_pylist()}
    eligible = {k for k, p in people.items()
                if p["birthYear"] is not None and p["primaryProfession"]
                and ("actor" in p["primaryProfession"] or "actress" in p["primaryProfession"])}
    credits = pq.read_table(f"{folder}/title_principals.parquet", columns=["tconst", "nconst", "category"]).to_pylist()
    actors_on = defaultdict(set)
    titles_of = defaultdict(set)
    for r in credits:
        if r["category"] in ("actor", "actress"):
            actors_on[r["tconst"]].add(r["nconst"])
        if r["nconst"] in eligible:
            titles_of[r["nconst"]].add(r["tconst"])
    exact = {}
    for a, ts in titles_of.items():
        c = set().union(*(actors_on[t] for t in ts)) - {a}
        if c:
            exact[a] = len(c)
    got = {r.nconst: r.costars for r in AP.run_approx_distinct_costars(spark, folder).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[a] - exact[a]) / exact[a] for a in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_quantiles_within_rank_bounds(spark, data_root, where):
    folder = f"{data_root}/{where}"
    types = {r["tconst"]: r["titleType"] for r in pq.read_table(f"{folder}/title_basics.parquet").to_pylist()}
    groups = defaultdict(list)
    for r in pq.read_table(f"{folder}/title_ratings.parquet").to_pylist():
        if r["tconst"] in types and r["averageRating"] is not None:
            groups[types[r["tconst"]]].append(float(r["averageRating"]))
    got = {r.titleType: (r.p50, r.p90, r.p99) for r in AP.run_approx_rating_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for t, vals in groups.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.9, 0.99), got[t]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("where", ["sf0.01", "sf0.1", "odd"])
def test_heavy_actors_within_bounds(spark, data_root, where):
    folder = f"{data_root}/{where}"
    counts = Counter(
        r["nconst"]
        for r in pq.read_table(f"{folder}/title_principals.parquet", columns=["nconst", "category"]).to_pylist()
        if r["category"] in ("actor", "actress")
    )
    total = sum(counts.values())
    got = {r.nconst: r.approx_credits for r in AP.run_approx_heavy_actors(spark, folder).collect()}
    assert {x for x, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[x] >= 0.009 * total for x in got)
    assert all(abs(got[x] - counts[x]) <= 0.001 * total for x in got)


@pytest.mark.parametrize("where", ["sf0.1", "odd"])
def test_sample_is_stratified_and_repeatable(spark, data_root, where):
    folder = f"{data_root}/{where}"
    first = AP.run_stratified_title_sample(spark, folder).collect()
    again = AP.run_stratified_title_sample(spark, folder).collect()
    assert sorted(first) == sorted(again)
    assert len({r.tconst for r in first}) == len(first)
    sizes = Counter()
    for r in pq.read_table(f"{folder}/title_basics.parquet", columns=["startYear"]).to_pylist():
        if r["startYear"] is not None:
            y = r["startYear"]
            sizes[y - y % 10] += 1
    kept = Counter(r.decade for r in first)
    for dec, n in sizes.items():
        if n < 100:
            assert kept[dec] == n
        else:
            assert abs(kept[dec] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_heavy_actors_with_few_tracked(spark):
    import random

    rng = random.Random(5)
    keys = ["hot"] * 3000 + ["warm"] * 800 + [f"k{rng.randrange(5000)}" for _ in range(6000)]
    rng.shuffle(keys)
    credits = spark.createDataFrame([("t", k, "actor") for k in keys], "tconst string, nconst string, category string")
    got = {r.nconst: r.approx_credits for r in AP.approx_heavy_actors(credits, share=0.05, tracked=200).collect()}
    assert set(got) == {"hot", "warm"}
    assert all(abs(got[k] - n) <= 4 * len(keys) / 200 for k, n in (("hot", 3000), ("warm", 800)))
