"""Benchmark passages planted in invented texts are found, and nothing else is."""

from __future__ import annotations

import random

import numpy as np

from marquee.llm import decontamination
from marquee.llm.decontamination import align, benchmark_matches


def plain_alignment(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            step = 1 if a[i - 1] == b[j - 1] else -1
            table[i][j] = max(0, table[i - 1][j - 1] + step, table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_scores():
    rng = np.random.default_rng(1)
    for _ in range(60):
        item, windows = rng.integers(0, 4, rng.integers(1, 15)), rng.integers(0, 4, (5, 20))
        score, _ = align(item, windows)
        assert score.tolist() == [plain_alignment(item, w) for w in windows]


def test_planted_passages(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BATCH_BYTES", 3000)
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 6))) for _ in range(800)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    items = {i: prose(rng.randint(12, 60)) for i in range(30)}
    rows, planted = [], set()
    for doc in range(200):
        text = prose(rng.randint(0, 400))
        if doc % 4 == 0:
            item = rng.randrange(30)
            passage = list(items[item])
            for _ in range(len(passage) // 8 if doc % 8 else 0):  # edited copies
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = [w.upper() + "," for w in passage]
            planted.add((doc, item))
        rows.append((doc, " ".join(text), 1))
    rows += [(900, None, 1), (901, "", 1), (902, " ".join(items[3]), 1), (902, " ".join(items[3]), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = [(i, " ".join(w)) for i, w in items.items()] + [(50, None), (51, "two words"), (52, "")]
    got = benchmark_matches(docs, spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == planted | {(902, 3)}
    assert [r.score for r in got if r.doc_id == 902] == [1.0, 1.0]


def test_no_edited_copy_is_missed(spark):
    rng = random.Random(7)
    words = [f"w{k}" for k in range(3000)]
    items = {i: rng.sample(words, rng.randint(15, 20)) for i in range(60)}
    texts = {}
    for i, item in items.items():
        # Made-up edits: one changed word in every six, at a place that varies.
        texts[i] = [f"new{k}" if k % 6 == i % 6 else w for k, w in enumerate(item)]
        if i % 2:
            texts[100 + i] = item
        # Changed, missing and extra words at random, up to copies that are hardly alike.
        copy = [w for w in item if rng.random() > 0.1]
        copy = [x for w in copy for x in rng.choice([[w], [w], [w], [w], ["new"], [w, "more"]])]
        texts[200 + i] = rng.sample(words, 30) + copy + rng.sample(words, 30)
    want = {
        (t, i): plain_alignment(item, text) / len(item)
        for t, text in texts.items()
        for i, item in items.items()
        if plain_alignment(item, text) >= 0.35 * len(item)
    }
    assert {(i, i) for i in items} <= set(want)
    docs = spark.createDataFrame([(t, " ".join(w)) for t, w in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.score for r in benchmark_matches(docs, bench).collect()} == want


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b c d e f g h i")], none.schema)
    for docs, bench in ((none, some), (some, none), (none, none)):
        assert benchmark_matches(docs, bench).collect() == []


def test_short_items_are_found_verbatim(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame(
        [
            (1, "He asked: what is the CAPITAL of Peru? Nobody knew."),
            (2, "What is the old capital of Peru"),
            (3, "what is the capital of"),
            (4, "Peru"),
            (5, "x " * 200_000 + "what is the capital of peru " * 3),
            (6, None),
            (7, ""),
        ],
        schema,
    )
    bench = [(1, "What is the capital of Peru?"), (2, "what is the capital of peru"), (3, "Peru"), (4, "?"), (5, None)]
    bench = spark.createDataFrame(bench, "item_id long, text string")
    got = [tuple(r) for r in benchmark_matches(docs, bench).collect()]
    sentence = [(1, 1, 1.0, 7), (1, 2, 1.0, 7), (5, 1, 1.0, 200_005), (5, 2, 1.0, 200_005)]
    assert sorted(got) == sorted(sentence + [(1, 3, 1.0, 7), (2, 3, 1.0, 6), (4, 3, 1.0, 0), (5, 3, 1.0, 200_005)])
    assert sorted(tuple(r) for r in benchmark_matches(docs, bench, least_words=5).collect()) == sentence


def test_scripts_without_spaces(spark):
    question, long = "秘鲁的首都是哪里？", "从前有一个小村庄，村里的人每天早上都去河边打水，然后回家做饭，日子过得很平静。"
    edited = long.replace("每天早上", "每天晚上").replace("回家", "回到家里")
    texts = [question, f"请问{question}谢谢", "秘鲁的老首都是哪里", long, f"abc{edited}def", "村里的人都很好", "กรุงเทพเป็นเมืองหลวง"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(0, question), (1, long), (2, "เมืองหลวง")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in benchmark_matches(docs, bench).collect()}
    assert set(got) == {(0, 0), (1, 0), (3, 1), (4, 1), (6, 2)}
    assert got[3, 1] == 1 and 0.7 < got[4, 1] < 1
