"""Finding benchmark passages in training texts, also edited or paraphrased ones.

Comparing every text with every item is out of the question, so a match needs seeds:
two words in a row that both share. Shared words that are not next to each other have an
edit between them, so an alignment whose score (shared words less edits) is s holds at
least s - 1 seeds. Only where a text has that many of an item's seeds close together is
the item aligned with it, word by word, by the Smith-Waterman method. This loses no match.

A few words in common are no sign of copying, so short items must occur word for word.

Items are handed to the tasks in batches of bounded size; the texts never move.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texthash import Words, mix, slices, text_buffer, unpunctuated

SEED_WORDS = 2
LEAST_WORDS = 8
"""Shorter items are only found verbatim."""
LETTERS_PER_WORD = 3
"""How many characters of a script without spaces are about as telling as a word."""
BATCH_BYTES = 16 << 20
"""Text of the items that are searched for at a time."""
_CELLS = 1 << 19
_U = np.uint64


class _Items:
    """Words and seeds of a batch of items, and how many of the seeds a match has at least."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, least_share: float, least_words: int):
        words, letters = split_words(*text_buffer(texts))
        self.ids, self.first, self.words = ids, words.first, words.hashes
        size = np.diff(words.first)
        weight = np.bincount(words.text, np.where(letters, 1 / LETTERS_PER_WORD, 1), len(size))
        long = weight > LEAST_WORDS - 1e-6
        place = np.arange(len(words.hashes))
        inside = (place + SEED_WORDS <= words.first[1:][words.text]) & long[words.text]
        self._keep_rare(place[inside], words.text[inside], _seeds(words)[inside], least_share)
        self.verbatim = {}
        """Sorted hashes of the short items of each length, and their items."""
        for length in np.unique(size[~long & (size >= max(least_words, 1))]).tolist():
            owner = np.flatnonzero(~long & (size == length))
            whole = _seeds(words, length)[words.first[owner]]
            order = np.argsort(whole, kind="stable")
            self.verbatim[length] = whole[order], owner[order]

    def _keep_rare(self, at: np.ndarray, owner: np.ndarray, seeds: np.ndarray, least_share: float) -> None:
        """Leave out seeds that many items share, half as many per item as a match must have.

        A match then still has the other half, and common phrases start few comparisons.
        """
        size = np.diff(self.first)
        least = np.ceil(least_share * size).astype(np.int64)
        self.edits = size - least
        needed = np.maximum(least - 1, 1)
        _, kind, count = np.unique(seeds, return_inverse=True, return_counts=True)
        order = np.lexsort((at, -count[kind], owner))
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        rare = order[rank >= (needed // 2)[owner[order]]]
        rare = rare[np.argsort(seeds[rare], kind="stable")]
        self.needed = needed - needed // 2
        self.at, self.owner, self.seeds = at[rare], owner[rare], seeds[rare]


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters of scripts without spaces between words begin and end in UTF-8 bytes."""
    at = np.flatnonzero(data >= 0xE0)
    lead, second = data[at], data[np.minimum(at + 1, len(data) - 1)]
    han_or_kana = (lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xF0) & (second >= 0xA0)
    thai_or_lao = (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    burmese_or_khmer = (lead == 0xE1) & np.isin(second, [0x80, 0x81, 0x82, 0x9E, 0x9F])
    at = at[han_or_kana | thai_or_lao | burmese_or_khmer]
    return at, at + np.where(data[at] == 0xF0, 4, 3)


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words of texts, and which of them are single characters of a script without spaces."""
    data = unpunctuated(data)
    begins, ends = _unspaced(data)
    if not len(begins):
        words = Words(data, offsets)
        return words, np.zeros(len(words.hashes), bool)
    # Full stops, commas and brackets of these scripts separate words as ASCII ones do.
    wide = np.flatnonzero(data[:-2] >= 0xE3)
    marks = (data[wide] == 0xE3) & (data[wide + 1] == 0x80) | (data[wide] == 0xEF) & (data[wide + 1] == 0xBC) & (data[wide + 2] < 0x90)
    data[wide[marks][:, None] + np.arange(3)] = 0x20
    gaps = np.union1d(begins, ends)
    words = Words(np.insert(data, gaps, 0x20), offsets + np.searchsorted(gaps, offsets))
    letters = np.isin(words.starts, begins + np.searchsorted(gaps, begins, "right"))
    return words, letters


def _seeds(words: Words, size: int = SEED_WORDS) -> np.ndarray:
    """Hash of the ``size`` words from each word on (across text ends as well)."""
    padded = np.append(words.hashes, np.zeros(size - 1, _U))
    seed = np.zeros(len(words.hashes), _U)
    for k in range(size):
        seed = seed * _U(0xD6E8FEB86659FD93) + padded[k : k + len(seed)]
    return mix(seed)


def _hits(words: Words, sorted_seeds: np.ndarray, size: int = SEED_WORDS) -> np.ndarray:
    """Places of words where one of the seeds begins, without crossing into the next text."""
    seeds = _seeds(words, size)
    # A small table of leading bits settles nearly all places without a search.
    table = np.zeros(1 << 20, bool)
    table[(sorted_seeds >> _U(44)).astype(np.int64)] = True
    maybe = np.flatnonzero(table[(seeds >> _U(44)).astype(np.int64)])
    at = np.minimum(np.searchsorted(sorted_seeds, seeds[maybe]), len(sorted_seeds) - 1)
    maybe = maybe[sorted_seeds[at] == seeds[maybe]]
    return maybe[maybe + size <= words.first[1:][words.text[maybe]]]


def align(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of ``item`` in each row of ``windows``: its score and last column.

    A shared word scores 1, a replaced, missing or extra word -1.
    """
    column = np.arange(1, windows.shape[1] + 1)
    above = np.zeros((len(windows), windows.shape[1] + 1), np.int32)
    best, end = np.zeros(len(windows), np.int32), np.zeros(len(windows), np.int64)
    for word in item:
        row = np.maximum(above[:, :-1] + np.where(windows == word, 1, -1), np.maximum(above[:, 1:] - 1, 0))
        # Extra words cost 1 each: the running maximum of score plus column allows any number.
        row = np.maximum.accumulate(row + column, axis=1) - column
        above[:, 1:] = row
        top = row.argmax(axis=1)
        value = row[np.arange(len(row)), top]
        better = value > best
        best[better], end[better] = value[better], top[better]
    return best, end


def _search(shared, least_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            found: dict[tuple[int, int], tuple[float, int]] = {}
            data, offsets = text_buffer(batch.column(1))
            for i, j in slices(offsets):
                words, _ = split_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                for item, text, score, end in chain(_aligned(items, words), _verbatim(items, words)):
                    size = int(items.first[item + 1] - items.first[item])
                    if score >= least_share * size and score / size > found.get((i + text, item), (0,))[0]:
                        found[i + text, item] = (score / size, end)
            rows = sorted(found.items())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array([t for (t, _), _ in rows], pa.int64())),
                    pa.array([items.ids[k].item() for (_, k), _ in rows], pa.int64()),
                    pa.array([s for _, (s, _) in rows], pa.float64()),
                    pa.array([e for _, (_, e) in rows], pa.int64()),
                ],
                ["doc_id", "item_id", "score", "last_word"],
            )

    return run


def _verbatim(items: _Items, words: Words) -> Iterator[tuple[int, int, int, int]]:
    """(item, text, score, last word) of the first place where a text holds a short item."""
    for size, (whole, owner) in items.verbatim.items():
        hits = _hits(words, whole, size)
        text, hashes = words.text[hits], _seeds(words, size)[hits]
        _, first = np.unique(np.stack([text.astype(_U), hashes], 1), axis=0, return_index=True)
        low, high = np.searchsorted(whole, hashes[first]), np.searchsorted(whole, hashes[first], "right")
        for hit, a, b in zip(first.tolist(), low.tolist(), high.tolist()):
            last = int(hits[hit] + size - 1 - words.first[text[hit]])
            yield from ((int(item), int(text[hit]), size, last) for item in owner[a:b])


def _aligned(items: _Items, words: Words) -> Iterator[tuple[int, int, int, int]]:
    """(item, text, score, last word) of every alignment that has enough seeds."""
    if not len(items.seeds):
        return
    hits = _hits(words, items.seeds)
    seeds = _seeds(words)[hits]
    low, high = np.searchsorted(items.seeds, seeds), np.searchsorted(items.seeds, seeds, "right")
    count = high - low
    if not count.sum():
        return
    seed = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
    hit = np.repeat(hits, count)
    item, text = items.owner[seed], words.text[hit]
    # Where the item would begin. Within one alignment this shifts by one per extra or missing word.
    begin = hit - (items.at[seed] - items.first[item])
    order = np.lexsort((begin, text, item))
    item, text, begin = item[order], text[order], begin[order]
    fresh = np.append(True, (item[1:] != item[:-1]) | (text[1:] != text[:-1]))
    span = begin.max() - begin.min() + items.edits.max() + 1
    line = np.cumsum(fresh) * span + begin - begin.min()
    near = np.searchsorted(line, line + items.edits[item], "right") - np.arange(len(line))
    pick = np.flatnonzero(near >= items.needed[item])
    # Beginnings that lie close together share one window.
    slack = np.diff(items.first) // 4 + 4
    window = np.stack([item[pick], text[pick], begin[pick] // slack[item[pick]]], 1)
    _, first = np.unique(window, axis=0, return_index=True)
    pick = pick[first]
    padded = np.append(words.hashes, _U(0))
    for k in np.unique(item[pick]):
        own = items.words[items.first[k] : items.first[k + 1]]
        mine = pick[item[pick] == k]
        width = len(own) + 2 * items.edits[k] + slack[k]
        step = max(1, _CELLS // width)
        for a in range(0, len(mine), step):
            some = mine[a : a + step]
            place = (begin[some] - items.edits[k])[:, None] + np.arange(width)
            outside = (place < words.first[text[some]][:, None]) | (place >= words.first[text[some] + 1][:, None])
            score, end = align(own, padded[np.where(outside, len(words.hashes), place)])
            last = place[np.arange(len(some)), end] - words.first[text[some]]
            yield from zip([int(k)] * len(some), text[some].tolist(), score.tolist(), last.tolist())


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    least_share: float = 0.35,
    least_words: int = 1,
) -> DataFrame:
    """Pairs of a text and a benchmark item it contains, whole or edited.

    ``score`` is the alignment score over the item's words, 1 for a verbatim copy;
    pairs under ``least_share`` are left out. ``last_word`` is where in the text the
    match ends, counted in words from 0. The case of A-Z and punctuation do not matter.
    Characters of scripts without spaces, such as Chinese or Thai, count as words.

    Items of fewer than LEAST_WORDS words (or three times as many such characters) are
    found only where they occur word for word. Ordinary prose may hold very short ones by
    chance; those under ``least_words`` are not searched for. Null texts and items without a word
    match nothing. Items that repeat are all reported, and so are repeated rows of
    ``documents``. Other columns are not read.
    """
    spark = documents.sparkSession
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).cast("long").alias("item_id"), F.col(item_text_column).alias("text"))
    items = items.where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches, matches = max(1, -(-size // BATCH_BYTES)), None
    for k in range(batches):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)) == k).toArrow()
        part = _Items(own.column("item_id").to_numpy(), own.column("text"), least_share, least_words)
        found = texts.mapInArrow(
            _search(spark.sparkContext.broadcast(part), least_share),
            f"doc_id {kind}, item_id long, score double, last_word long",
        )
        matches = found if matches is None else matches.unionByName(found)
    return matches
