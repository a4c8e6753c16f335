"""Clusters compared with a plain k-means in Python's integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from marquee.llm.centroids import cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds):
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda v, marks: min((far(v, m), n) for n, m in enumerate(marks))[::-1]
    order = sorted((p for p in points if p[0] is not None), key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    marks = [v for _, v in order[:clusters]]
    for _ in range(rounds):
        groups = {}
        for _, v in points:
            groups.setdefault(best(v, marks)[0], []).append(v)
        for n, members in groups.items():
            marks[n] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *best(v, marks)) for i, v in points]
    total = sum(d for *_, d in found)
    return sorted(
        ((i, n, d, sum(e for _, m, e in found if m == n), total, marks[n]) for i, n, d in found), key=repr
    )


def clustered(df, **options):
    return sorted((tuple(row) for row in cluster_vectors(df, **options).collect()), key=repr)


def test_clusters_match_a_plain_search(spark):
    draw = random.Random(5)
    centres = [[draw.gauss(0, 0.2) for _ in range(64)] for _ in range(5)]
    near = lambda c: [float(np.float32(x + draw.gauss(0, 0.05))) for x in c]
    rows = [(i, near(centres[i % 5])) for i in range(300)]
    rows += [(7, rows[7][1]), (None, rows[3][1]), (900, [0.0] * 64), (901, [70000.0] + [0.5] * 63)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(7)
    assert clustered(df, clusters=6, rounds=2) == plain_clusters(rows, 6, 2)


def test_unusable_vectors_are_left_out(spark):
    odd = [None, [], [1.0] * 63, [1.0] * 65, [1.0] * 63 + [None], [float("nan")] * 64, [float("inf")] * 64, [3e38] * 64]
    df = spark.createDataFrame([(i, v, None) for i, v in enumerate(odd)] + [(50, [0.25] * 64, None)], SCHEMA)
    assert clustered(df) == [(50, 0, 0, 0, 0, [16] * 64)]
    assert clustered(df.where("vec_id < 50")) == []


def test_ties_go_to_the_smaller_centroid():
    vectors = np.zeros((1, 64), np.int64)
    marks = np.zeros((3, 64), np.int64)
    marks[0, 5], marks[1, 9], marks[2, 1] = 3, 2, -2
    assert [x.tolist() for x in nearest(vectors, marks)] == [[1], [4]]
