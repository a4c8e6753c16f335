"""Toxicity models fitted on invented words."""

from __future__ import annotations

import random

import pytest

from marquee.llm import toxicity
from marquee.llm.toxicity import fit_toxicity_model, score_toxicity


def labelled_texts(spark, words, texts=30):
    """Made-up texts: the words of each class in random order, so each follows many others."""
    rng = random.Random(3)
    rows = [(" ".join(rng.sample(words[k % 2], len(words[k % 2]))), k % 2) for k in range(2 * texts)]
    return spark.createDataFrame(rows, "text string, toxic int")


def test_every_telling_word_counts(spark):
    plain, toxic = [f"good{k}" for k in range(8000)], [f"bad{k}" for k in range(8000)]
    model = fit_toxicity_model(labelled_texts(spark, (plain, toxic)))
    docs = spark.createDataFrame(list(enumerate([*plain, *toxic, "unseen"])), "doc_id long, text string")
    score = [r.score for r in score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert max(score[:8000]) < score[-1] < min(score[8000:-1])


def test_joined_words_score_alike(spark, monkeypatch):
    labelled = labelled_texts(spark, ([f"good{k}" for k in range(50)], [f"bad{k}" for k in range(50)]))
    texts = ["bad1 bad2 good3", "Bad4, bad4 unseen", "good1", "", None, "unseen", "good1"]
    rows = [*enumerate(texts), (None, "bad7"), (0, texts[0]), (0, "good9 good8")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = lambda: sorted(((-1 if r.doc_id is None else r.doc_id, r.score) for r in score_toxicity(docs, fit_toxicity_model(labelled)).collect()))
    shared = scores()
    monkeypatch.setattr(toxicity, "MOST_SHARED", 0)
    joined = scores()
    assert [i for i, _ in joined] == [i for i, _ in shared] and len(joined) == len(rows)
    assert [s for _, s in joined] == pytest.approx([s for _, s in shared])


def test_the_word_before_counts(spark):
    # Made-up texts: both classes use the same words, only their order differs.
    rng = random.Random(5)
    fill = [f"word{k}" for k in range(200)]
    phrases = ["blue bird", "red stone"], ["red bird", "blue stone"]
    rows = [(" ".join(rng.sample(fill, 3) + rng.sample(phrases[k % 2], 2)), k % 2) for k in range(4000)]
    model = fit_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame(list(enumerate([*phrases[0], *phrases[1]])), "doc_id long, text string")
    score = [r.score for r in score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert max(score[:2]) < 0.5 < min(score[2:])


def test_texts_with_labels_are_the_same_however_joined(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, None, 0), (2, "b", 0), (None, "c", 0), (4, "d", 0)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (9, 1)], "doc_id long, toxic int")
    sent, shuffled = (toxicity.labelled_texts(docs.drop("toxic"), labels, most).collect() for most in (10, 0))
    assert sorted(map(repr, sent)) == sorted(map(repr, shuffled)) and len(sent) == 3


def test_without_labels_nothing_is_toxic(spark):
    model = fit_toxicity_model(spark.createDataFrame([], "text string, toxic int"))
    docs = spark.createDataFrame([(1, "any text", 5.0), (2, None, 5.0)], "doc_id long, text string, score double")
    assert [r.score < 0.5 for r in score_toxicity(docs, model).collect()] == [True, True]
    assert score_toxicity(docs.limit(0), model).collect() == []
