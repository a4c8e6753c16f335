"""Shards cover every document once, respect the limit and split no more than needed."""

from __future__ import annotations

from collections import defaultdict

from marquee.llm.sharding import shard_documents


def test_shards(spark):
    texts = [(i, "é" * (i % 50)) for i in range(900)] + [(5000, "x" * 3000), (None, None), (7001, None)]
    docs = spark.createDataFrame([(i, t, "z") for i, t in texts], "doc_id long, text string, shard string")
    for limit in (1 << 30, 2000, 150):
        got = shard_documents(docs, limit_bytes=limit).collect()
        assert {(r.doc_id, r.n_bytes) for r in got} == {(i, len((t or "").encode())) for i, t in texts}
        assert len(got) == len(texts)
        size, members = defaultdict(int), defaultdict(list)
        for r in got:
            size[r.shard] += r.n_bytes
            members[r.shard].append(r.doc_id)
        for r in got:
            assert r.shard_bytes == size[r.shard] and len(r.shard) == r.depth
            assert r.oversized == (size[r.shard] > limit)
            assert not r.oversized or len(members[r.shard]) == 1
        names = sorted(size)
        assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
        for name in names:
            # Its parent was over the limit, or it would not have been split.
            if name:
                assert sum(n for s, n in size.items() if s.startswith(name[:-1])) > limit


def test_no_rows(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
