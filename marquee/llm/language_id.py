"""Language identification by a sparse linear model over character n-grams.

Texts become TF-IDF weights of hashed character n-grams. A multinomial logistic
regression is trained on them with follow-the-regularised-leader steps under an
elastic-net penalty, which leaves most weights at exactly zero, and a temperature
fitted on texts the training did not see turns its scores into honest
probabilities. Document frequencies come from all training texts; the weights are
fitted on a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.texthash import slices, text_buffer

FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
ORDERS = (1, 2, 3)
SAMPLE_PER_LANGUAGE = 1500
"""Texts per language that the weights are fitted on, chosen by a hash of the text."""
UNDETERMINED = "und"
SCALE = 10.0
"""Factor on all TF-IDF weights, which sum to little over 1 per text otherwise."""
_SEEDS = {1: 0x9E3779B1, 2: 0x85EBCA77, 3: 0xC2B2AE3D}


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of the n-grams of lower-cased texts and the text each belongs to, per order.

    Every character that is no letter counts as the same separator.
    """
    text = data.tobytes().decode("utf-8")
    first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    code = np.where((code < 97) | ((code > 122) & (code < 192)), np.uint32(32), code)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(first))
    value = np.zeros(len(code), np.uint32)
    for n in ORDERS:
        if len(code) < n:
            return
        value = value[: len(code) - n + 1] * np.uint32(0x01000193) + code[n - 1 :]
        inside = owner[: len(value)] == owner[n - 1 :]
        mixed = (value ^ (value >> np.uint32(15))) * np.uint32(_SEEDS[n])
        yield (mixed >> np.uint32(32 - FEATURE_BITS))[inside].astype(np.int32), owner[: len(value)][inside]


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts that hold each feature, and of texts (feature -1), once per task."""
    total, texts, seen = np.zeros(FEATURES, np.int64), 0, np.zeros(FEATURES, bool)
    for batch in batches:
        data, offsets = text_buffer(batch.column(0))
        texts += len(batch)
        for i, j in slices(offsets):
            found = list(_ngrams(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]))
            ends = [np.searchsorted(owner, np.arange(j - i + 1)) for _, owner in found]
            for t in range(j - i):
                for (feature, _), end in zip(found, ends):
                    seen[feature[end[t] : end[t + 1]]] = True
                total += seen
                seen[:] = False
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(held, -1).astype(np.int32)), pa.array(np.append(total[held], texts))], ["feature", "texts"]
    )


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and their shares of all n-grams of each text."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        features, shares = [], []
        for t in range(len(batch)):
            part = data[offsets[t] : offsets[t + 1]]
            found = [f for f, _ in _ngrams(part, np.array([0, len(part)]))]
            feature, count = np.unique(np.concatenate(found or [np.zeros(0, np.int32)]), return_counts=True)
            features.append(feature.astype(np.int32).tobytes())
            shares.append((count / max(1, count.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(features, pa.binary()), pa.array(shares, pa.binary())], ["lang", "features", "shares"]
        )


@dataclass
class LanguageModel:
    """``weights[f]`` are the scores feature ``f`` adds per language, document frequency included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        scaled = (scores + self.bias) / self.temperature
        power = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return power / power.sum(axis=1, keepdims=True)


def train_weights(
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    classes: int,
    passes: int = 3,
    alpha: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.01,
) -> np.ndarray:
    """Follow-the-regularised-leader on ``(class, features, values)``; feature FEATURES is the bias.

    Each weight is solved from its summed gradients in closed form, with its own
    learning rate: zero while the sum stays within ``l1``, else shrunk by ``l2``.
    """
    pull, power = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at):
        z = pull[at]
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0.0, shrunk / ((1.0 + np.sqrt(power[at])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            label, feature, value = rows[k]
            current = weights(feature)
            score = value @ current
            chance = np.exp(score - score.max())
            chance /= chance.sum()
            chance[label] -= 1.0
            gradient = value[:, None] * chance[None, :]
            grown = power[feature] + gradient * gradient
            pull[feature] += gradient - (np.sqrt(grown) - np.sqrt(power[feature])) / alpha * current
            power[feature] = grown
    return weights(np.arange(FEATURES + 1))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` that makes ``labels`` likeliest, searched on a log scale."""

    def loss(t):
        scaled = scores / t
        top = scaled.max(axis=1)
        return float(np.mean(np.log(np.exp(scaled - top[:, None]).sum(axis=1)) + top - scaled[np.arange(len(labels)), labels]))

    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20.0, 121)
    return float(min(grid, key=loss))


def fit_language_model(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``labelled(text, lang)``; rows with a null in either are left out.

    The sample of at most ``sample_per_language`` texts per language reaches the
    driver as n-gram counts. A fifth of it fits the temperature alone.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", F.lower("text").alias("text"))
    counts = (
        rows.select("text")
        .mapInArrow(_document_frequencies, "feature int, texts long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    feature, texts = counts.column("feature").to_numpy(), counts.column("texts").to_numpy()
    total = int(texts[feature == -1].sum())
    frequency = np.zeros(FEATURES)
    frequency[feature[feature >= 0]] = texts[feature >= 0]
    idf = np.log((1 + total) / (1 + frequency)) + 1

    # Texts with small hashes are drawn. Only those under twice the hash that should do are ranked,
    # so a language that most texts are in is no more work than any other.
    picks = rows.select("lang", F.xxhash64("text").alias("pick"))
    known = picks.groupBy("lang").agg(F.approx_count_distinct("pick").alias("texts"))
    drawn = picks.join(F.broadcast(known), "lang").where(
        (F.col("pick") / 2.0**64 + 0.5) * F.col("texts") <= 2 * sample_per_language + 100
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    picked = drawn.select("lang", "pick").distinct().withColumn("place", place).where(F.col("place") <= sample_per_language)
    sample = (
        rows.withColumn("pick", F.xxhash64("text"))
        .join(F.broadcast(picked.drop("place")), ["lang", "pick"])
        .dropDuplicates(["lang", "pick"])
        .select("lang", "text")
        .mapInArrow(_sparse, "lang string, features binary, shares binary")
        .toArrow()
        .to_pylist()
    )
    sample.sort(key=lambda r: (r["features"], r["lang"]))
    languages = sorted({r["lang"] for r in sample})
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    known, bias = [], np.array([FEATURES], np.int64)
    for r in sample:
        at = np.frombuffer(r["features"], np.int32).astype(np.int64)
        value = np.frombuffer(r["shares"], np.float32) * idf[at] * SCALE
        known.append((languages.index(r["lang"]), np.append(at, bias), np.append(value, 1.0)))
    fitted = [r for k, r in enumerate(known) if k % 5] or known
    held = known[::5]
    weights = train_weights(fitted, len(languages))
    scores = np.array([value @ weights[at] for _, at, value in held])
    temperature = fit_temperature(scores, np.array([label for label, _, _ in held]))
    return LanguageModel(
        languages, (weights[:-1] * idf[:, None] * SCALE).astype(np.float32), weights[-1].copy(), temperature
    )


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            scores = np.zeros((len(batch), len(fitted.languages)))
            for i, j in slices(offsets):
                grams = np.zeros(j - i)
                for feature, owner in _ngrams(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]):
                    grams += np.bincount(owner, minlength=j - i)
                    for c in range(len(fitted.languages)):
                        scores[i:j, c] += np.bincount(owner, fitted.weights[:, c][feature], j - i)
                scores[i:j] /= np.maximum(grams, 1)[:, None]
            chance = fitted.probabilities(scores)
            best = chance.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.array(fitted.languages, object)[best], pa.string()),
                    pa.array(chance[np.arange(len(best)), best]),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    return run


def identify_language(
    documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Predict the language of whole texts: ``doc_id``, ``lang_pred`` and its probability ``score``.

    Only the text is used. Null texts and texts without a letter are ``und`` with
    score 0, as are all texts if the model knows no language. Repeated rows are
    predicted alike; other columns are not read.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    unknown = texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), readable.alias("readable"))
    if not model.languages:
        return unknown.drop("readable")
    kind = documents.schema[id_column].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)
    known = (
        texts.where(readable)
        .select("doc_id", F.lower("text").alias("text"))
        .mapInArrow(_predict(shared), f"doc_id {kind}, lang_pred string, score double")
    )
    return known.unionByName(unknown.where("not readable").drop("readable"))
