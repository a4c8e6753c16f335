"""Languages of invented texts, odd rows included."""

from __future__ import annotations

import random

from marquee.llm.language_id import UNDETERMINED, fit_language_model, identify_language

WORDS = {"xx": ["bado", "beldi", "bora", "dabel"], "yy": ["kishu", "shuki", "kotush", "tishko"], "zz": ["mawelu", "luwema", "wamule"]}


def training_rows(copies=0):
    draw = random.Random(1)
    rows = [(" ".join(draw.choices(WORDS[lang], k=12)), lang) for lang in WORDS for _ in range(60)]
    return rows + [(rows[0][0], "xx")] * copies + [(None, "xx"), ("bado bora", None), ("", "yy")]


def test_new_texts_and_odd_rows(spark):
    labelled = spark.createDataFrame(training_rows(copies=3000), "text string, lang string")
    model = fit_language_model(labelled, sample_per_language=40)
    assert model.languages == ["xx", "yy", "zz"]
    texts = ["Dabel BORA beldi!", "shuki tishko kishu", "luwema " * 50_000, None, "", "12 34 !?", "shuki tishko kishu"]
    rows = [(i, t, "xx", 0.5) for i, t in enumerate(texts)] + [(None, "mawelu wamule", None, None), (0, "kishu shuki", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    found = [tuple(r) for r in identify_language(docs, model).collect()]
    want = [(0, "xx"), (1, "yy"), (2, "zz"), (3, UNDETERMINED), (4, UNDETERMINED), (5, UNDETERMINED), (6, "yy"), (None, "zz"), (0, "yy")]
    assert sorted(map(repr, (r[:2] for r in found))) == sorted(map(repr, want))
    assert all(0 <= r[2] <= 1 and (r[2] == 0) == (r[1] == UNDETERMINED) for r in found)


def test_accuracy_on_texts_not_seen(spark):
    draw = random.Random(8)
    model = fit_language_model(spark.createDataFrame(training_rows(), "text string, lang string"))
    unseen = [(i, " ".join(draw.choices(words, k=5)), lang) for lang, words in WORDS.items() for i in range(50)]
    docs = spark.createDataFrame([(f"{lang}{i}", text) for i, text, lang in unseen], "doc_id string, text string")
    right = [r.doc_id.startswith(r.lang_pred) for r in identify_language(docs, model).collect()]
    assert len(right) == 150 and sum(right) >= 147


def test_nothing_to_learn_from(spark):
    empty = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "bado")], "doc_id long, text string")
    assert [tuple(r) for r in identify_language(docs, empty).collect()] == [(1, UNDETERMINED, 0.0)]
