"""From raw documents to token ids: the corpus pipeline, stage by stage.

``STAGES`` lists the stages in order. Each takes the documents its predecessor kept;
all but the last return documents again. ``run`` applies them to the ``documents``
table of a folder and writes every stage's result to the shared folder before the
next one reads it, so a lost executor or a failed stage costs that stage alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import WordBpe, encode_and_decode
from marquee.llm.components import cut
from marquee.llm.decontamination import benchmark_matches
from marquee.llm.keyfilter import drop_ids, split_by_id
from marquee.llm.language_id import UNDETERMINED, fit_language_model, identify_language
from marquee.llm.near_duplicates import near_duplicate_groups
from marquee.llm.queries import vocabulary_path
from marquee.llm.repeats import remove_repeats
from marquee.session import checkpoint_dir
from marquee.tables import read_table

LEAST_LANGUAGE_SCORE = 0.35
REPEAT_BYTES = 200
LEAST_BENCHMARK_WORDS = 5
"""Ordinary prose may hold shorter benchmark items by chance, which is no reason to drop a document."""


def row_by_row(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage, safe for rows that share an id or have none.

    Stages tell documents apart by ``doc_id``. If that is null or repeated anywhere, rows
    are numbered in the order of their ids for the time of the stage.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        unclear = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 or doc_id is null")
        if unclear.isEmpty():
            return stage(spark, docs, sf_dir)
        # The second sort key spreads an id with very many rows over several tasks.
        ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.monotonically_increasing_id())
        numbered = ordered.withColumnRenamed("doc_id", "given_id").withColumn("doc_id", F.monotonically_increasing_id())
        kept = stage(spark, cut(numbered), sf_dir)
        return kept.drop("doc_id").withColumnRenamed("given_id", "doc_id").select(docs.columns)

    return run


@row_by_row
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or that resemble no language more than the others.

    If no document is labelled with its language, only those without a letter go.
    """
    model = fit_language_model(docs.select("text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model)
    rejected = cut(found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE)).select("doc_id"))
    return drop_ids(docs, rejected, "doc_id")


@row_by_row
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one row of it."""
    copies = cut(near_duplicate_groups(docs).where("not kept").select("doc_id"))
    return drop_ids(docs, copies, "doc_id")


@row_by_row
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; a document may be left with an empty text."""
    # A cut inside a character leaves a broken one, which goes as well.
    text = F.replace(F.expr("make_valid_utf8(cast(kept as string))"), F.lit("�"), F.lit(""))
    changed = cut(remove_repeats(docs, length=REPEAT_BYTES).where("n_removed > 0").select("doc_id", text.alias("left")))
    same, touched = split_by_id(docs, changed.select("doc_id"), "doc_id")
    touched = touched.join(changed, "doc_id", "left").withColumn("text", F.coalesce("left", "text"))
    touched = touched.withColumn("n_chars", F.when(F.col("left").isNull(), F.col("n_chars")).otherwise(F.length("left")))
    return same.unionByName(touched.select(same.columns))


@row_by_row
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    found = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"), least_words=LEAST_BENCHMARK_WORDS)
    leaks = cut(found.select("doc_id").distinct())
    return drop_ids(docs, leaks, "doc_id")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_and_decode(docs, WordBpe.load(spark, vocabulary_path()))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
