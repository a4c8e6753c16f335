"""Toxicity scores from two Kneser-Ney language models, one per class.

Each model gives the chance of a word after the one before it. It takes a discount
off the counts of word pairs and gives what that frees to the lower order: there, a
word counts as often as different words come before it (its continuation count), so
one that is merely repeated in a fixed phrase weighs little. Each class has its own
discounted counts, of pairs and of words, and backs off to counts and a backoff weight
that the classes share. What neither class has seen more often than the discount is
thus judged alike by both and says nothing about toxicity. A text's evidence is the
difference of its log-likelihoods under both models per word. A logistic curve, fitted
on texts kept out of the counts, maps it to a score.

Counting, backing off and comparing run as aggregates and joins over all labelled
texts. A pair that neither class has seen often is judged by its second word alone, so
only words and frequent pairs are listed. All with evidence count: the scoring tasks
receive all of them, or, if they are too many for that, the texts are joined to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import cut
from marquee.llm.keyfilter import KeyFilter, build_filter, split_by_id
from marquee.llm.texthash import Words, mix, slices, text_buffer, unpunctuated

DISCOUNT = 1.0
"""Taken off every count of a class: chance finds in few texts then carry no evidence."""
PAIR_DISCOUNT = 2.0
"""Taken off every count of a word pair. Pairs are rarer than words, so chance finds reach further."""
MARGIN = 2.0
"""Log ratio by which the classes must differ on a word before it counts.

Classes differ a little on every common word, if only because their texts mix
languages and topics differently. Over a long text that would drown the few words
that do tell.
"""
MOST_SHARED = 1 << 22
"""Words and pairs with evidence, 12 bytes each, that are sent to every task; more are joined."""
MOST_LABELS_SENT = 1 << 20
"""Labels, some 30 bytes each in memory, that are sent to every executor."""
_U = np.uint64
_LOW = _U(0xFFFFFFFF)
_START = _U(1)
"""Stands for the word before a text's first one. Never 0: a key without a word before is a word's own."""


def _pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word with the one before it, 32 bits of hash each, and its text."""
    words = Words(unpunctuated(data), offsets)
    word = np.maximum(words.hashes >> _U(32), _U(1))
    before = np.full(len(word), _START)
    before[1:] = word[:-1]
    before[words.first[:-1][np.diff(words.first) > 0]] = _START
    return (before << _U(32)) | word, words.text


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of all parts with their counts added up."""
    keys, counts = np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[: len(keys)]
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word pairs with their counts in ordinary and toxic texts, added up before they leave the task."""
    parts: dict[int, list] = {0: [], 1: []}
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for label, kept in parts.items():
            data, offsets = text_buffer(batch.column(0).filter(pa.array(toxic == label)))
            for i, j in slices(offsets):
                packed, _ = _pairs(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                kept.append(np.unique(packed, return_counts=True))
                if sum(len(k) for k, _ in kept) > 1 << 20:
                    kept[:] = [_merge(kept)]
    for label, kept in parts.items():
        if kept:
            keys, counts = _merge(kept)
            none = np.zeros(len(keys), np.int64)
            both = [counts, none] if label == 0 else [none, counts]
            for a in range(0, len(keys), 1 << 16):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[a : a + (1 << 16)].astype(np.int64)) for x in (keys, *both)], ["pair", "ordinary", "toxic"]
                )


def _beyond_margin(ordinary: str, toxic: str) -> str:
    ratio = f"(ln({toxic}) - ln({ordinary}))"
    return f"sign({ratio}) * greatest(abs({ratio}) - {MARGIN}D, 0D)"


def _word_chances(counts: DataFrame) -> DataFrame:
    """``(word, ordinary_word, toxic_word)``: each class's chance of a word, whatever comes before it.

    Everything is computed in doubles: decimals would round the chance of a rare word to 0.
    """
    classes = ("ordinary", "toxic")
    beyond = lambda c: f"greatest({c} - {DISCOUNT}D, 0D)"
    words = counts.groupBy("word").agg(
        *(F.count_if(F.col(c) > 0).alias(c) for c in classes), F.count("*").alias("kinds")
    )
    words = cut(words)
    totals = words.agg(
        *(F.expr(f"sum({beyond(c)})").alias(f"{c}_sum") for c in classes),
        F.sum("kinds").alias("all_kinds"),
        F.expr(f"sum(least(kinds, {DISCOUNT}D)) / sum(kinds)").alias("spare"),
    )
    chance = lambda c: f"if({c}_sum > 0, (1 - spare) * {beyond(c)} / {c}_sum, 0D) + spare * kinds / all_kinds"
    return words.join(F.broadcast(totals)).selectExpr("word", *(f"{chance(c)} as {c}_word" for c in classes))


def _pair_chances(counts: DataFrame, words: DataFrame) -> DataFrame:
    """Each class's chance of a word after the one before it, for pairs that a class has seen often.

    Columns: those of ``words``, pair, ordinary_pair and toxic_pair. The lower order is what both
    classes together say of the pair, times how much likelier than both the class has the word.
    """
    classes = ("ordinary", "toxic")
    beyond = lambda c: f"greatest({c} - {PAIR_DISCOUNT}D, 0D)"
    taken = lambda c: f"least({c}, {PAIR_DISCOUNT}D)"
    both = "(ordinary + toxic)"
    before = counts.groupBy("before").agg(
        *(F.expr(f"sum({beyond(c)})").alias(f"{c}_sum") for c in classes),
        F.expr(f"sum{both}").alias("times"),
        F.expr(f"sum({taken('ordinary')} + {taken('toxic')}) / sum{both}").alias("spare"),
        F.expr(f"sum({taken(both)}) / sum{both}").alias("both_spare"),
    )
    often = counts.where(F.greatest("ordinary", "toxic") > PAIR_DISCOUNT)
    word = "((ordinary_word + toxic_word) / 2)"
    lower = lambda c: f"({beyond(both)} / times + both_spare * {word}) * {c}_word / {word}"
    chance = lambda c: f"(1 - spare) * {beyond(c)} / greatest({c}_sum, 1D) + spare * {lower(c)}"
    return often.join(words, "word").join(before, "before").selectExpr(
        "pair", *words.columns, *(f"{chance(c)} as {c}_pair" for c in classes)
    )


def _evidence(counts: DataFrame) -> DataFrame:
    """``(key, evidence)``: log of toxic over ordinary probability of words and word pairs.

    ``counts(pair, ordinary, toxic)`` has one row per distinct word pair. A word's key is its hash.
    A pair's evidence is what it adds to that of its second word. Rows without evidence are left out.
    """
    counts = counts.selectExpr(
        "pair", "shiftrightunsigned(pair, 32) as before", "pair & 4294967295L as word", "ordinary", "toxic"
    )
    words = _word_chances(counts)
    of_word = _beyond_margin("ordinary_word", "toxic_word")
    of_pair = f"{_beyond_margin('ordinary_pair', 'toxic_pair')} - {of_word}"
    pairs = _pair_chances(counts, words).selectExpr("pair as key", f"{of_pair} as evidence")
    return words.selectExpr("word as key", f"{of_word} as evidence").unionByName(pairs).where("evidence != 0")


@dataclass
class WordEvidence:
    """Evidence of words and word pairs by their sorted keys."""

    keys: np.ndarray
    values: np.ndarray

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.float32)
        keys = keys.view(np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], np.float32(0))

    def per_word(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Difference of the log-likelihoods per word of each text, 0 for a text without words."""
        out = np.zeros(len(offsets) - 1)
        for i, j in slices(offsets):
            pair, owner = _pairs(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            total = np.bincount(owner, self.lookup(pair & _LOW) + self.lookup(pair), j - i)
            out[i:j] = total / np.maximum(np.bincount(owner, minlength=j - i), 1)
        return out


@dataclass
class ToxicityModel:
    """Words and pairs with evidence, ``(key, evidence)``, and the logistic curve's slope and offset."""

    words: DataFrame
    shared: Broadcast | None
    """The same for the tasks, unless there are too many."""
    slope: float = 1.0
    offset: float = 0.0


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through shares ``toxic / texts``, by Newton steps."""
    if not toxic.sum() or toxic.sum() == texts.sum():
        # One class or none: the chance seen, under one half if nothing was.
        return 0.0, float(np.log((toxic.sum() + 1) / (texts.sum() - toxic.sum() + 2)))
    spread = evidence.std() or 1.0
    x = np.stack([evidence / spread, np.ones(len(evidence))], 1)
    w = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - texts * chance) - 1e-3 * w
        bend = (x * (texts * chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(w[0], 0.0) / spread), float(w[1])


def _weigh(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.per_word(*text_buffer(batch.column(1))))], ["key", "evidence"]
            )

    return run


def _mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(mix(batch.column(0).to_numpy().view(_U)).view(np.int64))], ["key"])


def _telling_words(wanted: KeyFilter):
    """Distinct words and pairs of each text that may have evidence, and one row with its number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            for i, j in slices(offsets):
                pair, owner = _pairs(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                either, of_text = np.concatenate([pair & _LOW, pair]), np.concatenate([owner, owner])
                maybe = wanted.may_hold(mix(either))
                kinds, kind = np.unique(either[maybe], return_inverse=True)
                found, times = np.unique((of_text[maybe].astype(_U) << _U(32)) | kind.astype(_U), return_counts=True)
                texts = np.arange(j - i)
                of = np.concatenate([(found >> _U(32)).astype(np.int64), texts])
                # Different keys spread the texts' own rows over the join's tasks; found 0 times, they add nothing.
                keys = np.concatenate([kinds[found & _LOW].view(np.int64), -1 - texts])
                words = np.concatenate([np.zeros(len(found), np.int64), np.bincount(owner, minlength=j - i)])
                times = np.concatenate([times, np.zeros(j - i, np.int64)])
                at = pa.array(of + i)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(keys), pa.array(times), pa.array(words)],
                    ["row", "id", "key", "times", "words"],
                )

    return run


def _weighed(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(key, evidence)`` of every row of ``texts(key, text)``."""
    kind = texts.schema["key"].dataType.simpleString()
    if model.shared is not None:
        return texts.mapInArrow(_weigh(model.shared), f"key {kind}, evidence double")
    wanted = build_filter(model.words.select("key").mapInArrow(_mixed, "key long"), "key")
    found = texts.select(F.monotonically_increasing_id().alias("row"), "key", "text").mapInArrow(
        _telling_words(wanted), f"row long, id {kind}, key long, times long, words long"
    )
    total = F.sum(F.coalesce("evidence", F.lit(0.0)) * F.col("times")) / F.greatest(F.sum("words"), F.lit(1))
    return found.join(model.words, "key", "left").groupBy("row", "id").agg(total.alias("evidence")).select(F.col("id").alias("key"), "evidence")


def labelled_texts(documents: DataFrame, labels: DataFrame, most_sent: int = MOST_LABELS_SENT) -> DataFrame:
    """Texts of ``documents(doc_id, text)`` with their label from ``labels(doc_id, toxic)``.

    Up to ``most_sent`` labels go to the texts. With more, the texts that may have one are shuffled.
    """
    if labels.count() <= most_sent:
        return documents.join(F.broadcast(labels), "doc_id").select("text", "toxic")
    _, candidates = split_by_id(documents.select("doc_id", "text"), labels, "doc_id")
    return candidates.join(labels, "doc_id").select("text", "toxic")


def fit_toxicity_model(labelled: DataFrame) -> ToxicityModel:
    """Fit on all rows of ``labelled(text, toxic)`` with toxic 0 or 1; others are left out.

    Four fifths of the texts are counted; the rest, chosen by a hash of the text so
    that copies stay together, fits the curve from a histogram of their evidence.
    """
    spark = labelled.sparkSession
    rows = labelled.where("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))
    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    counts = (
        rows.where(~held)
        .mapInArrow(_count, "pair long, ordinary long, toxic long")
        .groupBy("pair")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    )
    words = cut(_evidence(cut(counts)).select("key", F.col("evidence").cast("float")))
    model = ToxicityModel(words, None)
    if words.count() <= MOST_SHARED:
        table = words.toArrow().sort_by("key")
        known = WordEvidence(table.column("key").to_numpy(), table.column("evidence").to_numpy())
        model.shared = spark.sparkContext.broadcast(known)
    bins = (
        _weighed(rows.where(held).select(F.col("toxic").alias("key"), "text"), model)
        .groupBy(F.round(F.greatest(F.least("evidence", F.lit(5.0)), F.lit(-5.0)), 3).alias("evidence"))
        .agg(F.sum("key").alias("toxic"), F.count("*").alias("texts"))
        .orderBy("evidence")
        .toArrow()
    )
    model.slope, model.offset = fit_curve(*(bins.column(c).to_numpy().astype(float) for c in ("evidence", "toxic", "texts")))
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score whole texts: ``doc_id`` and ``score`` from 0 to 1, higher for likelier toxic.

    Only the text is used. Null and very short texts carry no evidence and get the
    score of no evidence. Repeated rows score alike; other columns are not read.
    """
    weighed = _weighed(documents.select(F.col(id_column).alias("key"), F.col(text_column).alias("text")), model)
    curve = 1 / (1 + F.exp(-(F.col("evidence") * model.slope + model.offset)))
    return weighed.select(F.col("key").alias("doc_id"), curve.alias("score"))
