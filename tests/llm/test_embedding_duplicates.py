"""Embedding groups against brute force on small invented vectors."""

from __future__ import annotations

import numpy as np

from marquee.llm import embedding_duplicates
from marquee.llm.embedding_duplicates import embedding_groups


def vectors():
    rng = np.random.default_rng(8)
    rows = [rng.normal(size=24) for _ in range(500)]
    for k in range(150):
        rows.append(rows[k % 12] * rng.uniform(0.5, 3) + rng.normal(size=24) * rng.choice([0.02, 0.2, 0.45]))
    rows += [rows[3].copy() for _ in range(5)]
    return [[float(np.float32(x)) for x in v] for v in rows]


def test_links_and_groups(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 40)
    good = vectors()
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0] * 3]
    rows = [(i, v, 0) for i, v in enumerate(good + odd)]
    got = {r.vec_id: r for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")).collect()}
    assert len(got) == len(rows)
    unit = np.array(good, float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([got[i].n_links for i in range(len(good))])
    assert (links <= near.sum(1)).all()
    assert links.sum() >= 0.98 * near.sum() > 0
    for i in range(len(good), len(rows)):
        assert tuple(got[i]) == (i, 0, i, True)
    linked = np.argwhere(near)
    joined = np.mean([got[a].component_id == got[b].component_id for a, b in linked])
    assert joined >= 0.98
    assert all(r.kept == (r.component_id == r.vec_id) and r.component_id <= r.vec_id for r in got.values())


def test_every_length_is_searched(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [1.0, 0.1]), (4, [0.0, 2.0, 0.1]), (5, [1.0, 0.0]), (6, [0.0, 1.0, 0.0, 0.0])]
    got = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 2, 1), (2, 1, 2), (3, 2, 1), (4, 1, 2), (5, 2, 1), (6, 0, 6)]


def test_no_usable_rows(spark):
    kind = "vec_id long, embedding array<float>"
    assert embedding_groups(spark.createDataFrame([], kind)).collect() == []
    assert [tuple(r) for r in embedding_groups(spark.createDataFrame([(4, None)], kind)).collect()] == [(4, 0, 4, True)]
