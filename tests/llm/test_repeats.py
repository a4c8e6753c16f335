"""Repeat removal against a brute-force search of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from marquee.llm import repeats


def brute_force(rows, length):
    raw = {doc: (text or "").encode() for doc, text in rows}
    seen = Counter(data[i : i + length] for data in raw.values() for i in range(len(data) - length + 1))
    out = {}
    for doc, data in raw.items():
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def made_up_texts(seed, length):
    """Invented texts with shared passages, exact and edited copies, periodic runs and odd rows."""
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice("ab cdé\n") for _ in range(n))
    shared = [prose(rng.randint(length // 2, length * 3)) for _ in range(6)]
    rows = []
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.4 else prose(rng.randint(0, length * 2)) for _ in range(4)]
        rows.append("".join(parts))
        if rng.random() < 0.3:
            copy = list(rows[-1])
            for _ in range(rng.randint(0, 3)):
                if copy:
                    copy[rng.randrange(len(copy))] = "Z"
            rows.append("".join(copy))
    odd = [None, "", "x", "a" * (length - 1), "a" * length, "b" * (length + 1), "xyz" * length, "é" * length * 2]
    return list(enumerate(rows + odd))


@pytest.mark.parametrize("length, crowded", [(40, 2000), (40, 2), (400, 3)])
def test_matches_brute_force(spark, monkeypatch, length, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = made_up_texts(length + crowded, length)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, anchor int").repartition(5)
    got = repeats.remove_repeats(docs, length=length).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == brute_force(rows, length)


def test_suffix_order_and_prefix_groups():
    rng = np.random.default_rng(3)
    for size, letters in ((1, 1), (50, 1), (400, 2), (3000, 3)):
        text = rng.integers(97, 97 + letters, size).astype(np.uint8)
        text = np.concatenate([text, text[: size // 2], np.array([255, 254], np.uint8)])
        raw = text.tobytes()
        order = repeats.suffix_array(text)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        for length in (1, 5, 20):
            group = repeats.long_prefix_groups(text, order, length)
            alike = [raw[a : a + length] == raw[b : b + length] for a, b in zip(order[:-1], order[1:])]
            assert (np.diff(group) == 0).tolist() == alike


def test_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
