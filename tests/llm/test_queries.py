"""The queries over whole tables, and the pipeline, on the smallest folder."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from marquee.llm import queries

DOCUMENT_QUERIES = [
    queries.run_language_id,
    queries.run_repeats,
    queries.run_near_duplicates,
    queries.run_bpe,
    queries.run_toxicity,
    queries.run_sharding,
    queries.run_token_files,
]


@pytest.fixture(scope="module")
def ids(spark, sf0001):
    return sorted(r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect())


@pytest.mark.parametrize("query", DOCUMENT_QUERIES, ids=lambda f: f.__name__)
def test_one_row_per_document(spark, sf0001, ids, query):
    rows = query(spark, sf0001).collect()
    assert sorted(r.doc_id for r in rows) == ids
    assert all(value is not None for r in rows for value in r)


def test_held_out_accuracy(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = [r for r in queries.run_language_id(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in held) >= 0.97 * len(held) > 100
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scored = {r.doc_id: r.score for r in queries.run_toxicity(spark, sf001).collect() if r.held_out and r.doc_id in labels}
    toxic, plain = ([s for d, s in scored.items() if labels[d] == kind] for kind in (1, 0))
    assert sum(t > p for t in toxic for p in plain) >= 0.8 * len(toxic) * len(plain) > 0


def test_pipeline(spark, sf0001, ids):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == documents.columns, name
        assert 0 < after.count() <= docs.count(), name
        docs = after.checkpoint()
    coded = corpus_pipeline.run(spark, sf0001).collect()
    assert sorted(r.doc_id for r in coded) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert len(coded) < len(ids)


def test_pipeline_keeps_one_of_repeated_rows(spark, sf0001):
    # Made-up texts: each is over the length at which repeated passages are cut.
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("aeiounrst", k=rng.randint(3, 9))) for _ in range(80))
    twice, shared, other, nameless = prose(), prose(), prose(), prose()
    rows = [(1, twice), (1, twice), (2, shared), (2, other), (None, nameless), (None, nameless), (3, prose()), (4, twice)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "xx", None, len(t)) for i, t in rows], columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
    want = [(1, twice), (2, shared), (2, other), (None, nameless), rows[6]]
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(want)


def test_unlabelled_documents_stay(spark, sf0001):
    texts = ["plain words", "été", "123 !", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, sf0001).collect()) == [0, 1]
