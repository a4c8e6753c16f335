"""The corpus operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    centroids,
    decontamination,
    dialogues,
    embedding_duplicates,
    language_id,
    near_duplicates,
    personal_data,
    repeats,
    sharding,
    token_files,
    toxicity,
    turn_repair,
)
from marquee.llm.bpe import WordBpe, encode_and_decode
from marquee.llm.components import cut
from marquee.session import checkpoint_dir
from marquee.tables import read_table


def vocabulary_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def remainder(column: str, divisor: int) -> F.Column:
    """A document's fixed share of the corpus, 0 to ``divisor`` - 1, from its id alone."""
    return F.crc32(F.col(column).cast("string")) % divisor


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    documents = read_table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = language_id.fit_language_model(documents.where(~held_out).select("text", "lang"))
    return language_id.identify_language(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def run_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes found twice are cut."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or edited, with the item."""
    return decontamination.benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document among texts that share 80 % of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4)


def run_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = encode_and_decode(read_table(spark, folder, "documents"), WordBpe.load(spark, vocabulary_path()))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector among those with a cosine of 0.9 or more."""
    return embedding_duplicates.embedding_groups(read_table(spark, folder, "embeddings"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from training."""
    documents = read_table(spark, folder, "documents")
    held_out = remainder("doc_id", 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit_toxicity_model(toxicity.labelled_texts(documents, labels))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, none over 4 MB unless a single document is."""
    return sharding.shard_documents(read_table(spark, folder, "documents"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files in the shared folder and read them back."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    vocabulary = vocabulary_path()
    if os.path.exists(vocabulary):
        with open(vocabulary, encoding="utf-8") as file:
            content = file.read()
    else:
        content = spark.read.text(vocabulary, wholetext=True).first()[0]
    token_files.write_token_files(read_table(spark, folder, "documents"), path, content)
    return token_files.read_token_files(spark, path, with_ids=False)


def run_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each of its speakers, with learning masks."""
    return dialogues.rotate_perspectives(read_table(spark, folder, "conversations"))


def mended_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation, with a digest of the repaired text."""
    repairs = cut(turn_repair.repair_conversations(turns))
    digests = turn_repair.text_digests(turn_repair.repaired_turns(turns, repairs))
    return repairs.join(digests, "conv_id", "left").select(
        *repairs.columns, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )


def run_centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding among 16, after three rounds, with a digest of its centroid."""
    found = centroids.cluster_vectors(read_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: trusted spans counted by kind, and all spans as text."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    trusted = F.filter("spans", lambda s: s["trusted"])

    def listed(spans: F.Column) -> F.Column:
        name = F.array(*map(F.lit, personal_data.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        of_kind = F.filter(trusted, lambda s: s["kind"] == personal_data.KINDS.index(kind))
        return F.size(of_kind).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(trusted), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
