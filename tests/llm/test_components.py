"""Connected groups compared with a union-find in plain Python."""

from __future__ import annotations

import random

import pytest

from marquee.llm import components


@pytest.mark.parametrize("one_task", [components.ONE_TASK, 0])
def test_groups_match_union_find(spark, monkeypatch, one_task):
    monkeypatch.setattr(components, "ONE_TASK", one_task)
    draw = random.Random(4)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(2000, i) for i in range(2001, 2100)] + [(5, 5), (None, 7), (9, None)]
    root = {i: i for pair in links for i in pair}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    linked = {i for a, b in links if a is not None and b is not None and a != b for i in (a, b)}
    found = components.smallest_linked_id(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(tuple(r) for r in found) == sorted((i, find(i)) for i in linked)


def test_no_links(spark):
    assert components.smallest_linked_id(spark.createDataFrame([], "a long, b long")).collect() == []
