"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

Reads vocabularies that split text into words, spell each word in bytes and mark its
last one (``</w>``). A word is merged with a segment tree over its neighbouring
symbol pairs: leaves hold the pairs' merge ranks, every node the least below it, and
the root so names the leftmost pair of lowest rank. A merge changes three leaves and
the nodes above them. All new words of a batch are merged side by side in numpy, one
merge per word and step.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.wordcache import WordCache, gather

WORD_END = "</w>"
NO_MERGE = np.int64(1) << 60
_CELLS = 1 << 19


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters, extra = {b: chr(b) for b in plain}, 256
    for b in range(256):
        if b not in letters:
            letters[b] = chr(extra)
            extra += 1
    return [letters[b] for b in range(256)]


class WordBpe:
    """A vocabulary file (``tokenizers`` JSON) with a word pattern, lower-casing and word ends."""

    def __init__(self, spec: dict):
        vocabulary = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for token, number in (*vocabulary.items(), *self.added.items()):
            self.tokens[number] = token
        letters = byte_letters()
        self.inner = np.array([vocabulary[x] for x in letters], np.int64)
        self.last = np.array([vocabulary[x + WORD_END] for x in letters], np.int64)
        self.width = len(self.tokens)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges])[order]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # The file's \s means the Unicode property; some engines count more controls as space.
        self.word = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.marker = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    @classmethod
    def load(cls, spark, path: str) -> WordBpe:
        """Read the file where it lies: beside the driver, or else any path Spark reads."""
        if os.path.exists(path):
            with open(path, encoding="utf-8") as file:
                return cls(json.load(file))
        return cls(json.loads(spark.read.text(path, wholetext=True).first()[0]))

    def words(self, text: str) -> list[str]:
        """The words of a text; its special tokens stay as they are."""
        if self.marker is None or "<|" not in text:
            return self._plain_words(text)
        found = []
        for part in self.marker.split(text):
            found += [part] if part in self.added else self._plain_words(part)
        return found

    def _plain_words(self, text: str) -> list[str]:
        # Case folding goes letter by letter, so a capital sigma never takes its word-final form.
        return self.word.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rank of symbol pairs (NO_MERGE if they do not merge) and the place of the merge."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(hit, self.ranks[at], NO_MERGE), at

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word."""
        out: list = [None] * len(words)
        by_size: dict[int, list[int]] = {}
        raw = []
        for k, word in enumerate(words):
            data = word.encode()
            raw.append(data)
            if word in self.added:
                out[k] = np.array([self.added[word]], np.int32)
            else:
                by_size.setdefault(max(1, (len(data) - 1).bit_length()), []).append(k)
        for bits, members in by_size.items():
            step = max(1, _CELLS >> bits)
            for a in range(0, len(members), step):
                part = members[a : a + step]
                for k, ids in zip(part, self._merge([raw[k] for k in part], 1 << bits)):
                    out[k] = ids
        return out

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and how many each has; a word they share is merged once."""
        split = [self.words(text) for text in texts]
        number: dict[str, int] = {}
        order = np.array([number.setdefault(word, len(number)) for words in split for word in words], np.int64)
        found = self.encode_words(list(number))
        ends = np.cumsum([0, *map(len, found)])
        ids, sizes = gather(np.concatenate([np.zeros(0, np.int32), *found]), ends, order)
        before = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(before[np.cumsum([0, *map(len, split)])])

    def _merge(self, words: list[bytes], leaves: int) -> list[np.ndarray]:
        n = len(words)
        size = np.array([len(w) for w in words])
        letter = np.frombuffer(b"".join(w.ljust(leaves, b"\0") for w in words), np.uint8).reshape(n, leaves)
        symbol = np.full((n, leaves + 1), -1, np.int64)
        place = np.arange(leaves)
        symbol[:, :leaves] = np.where(place < size[:, None], self.inner[letter], -1)
        row = np.arange(n)
        symbol[row, size - 1] = self.last[letter[row, size - 1]]
        after = np.tile(np.minimum(np.arange(1, leaves + 2), leaves), (n, 1))
        before = np.tile(np.arange(-1, leaves), (n, 1))
        tree = np.full((n, 2 * leaves), NO_MERGE)
        rank, _ = self._pair(symbol[:, :-1], symbol[:, 1:])
        tree[:, leaves:] = np.where(rank < NO_MERGE, (rank << 32) | place, NO_MERGE)
        for level in range(leaves.bit_length() - 2, -1, -1):
            a = 1 << level
            tree[:, a : 2 * a] = np.minimum(tree[:, 2 * a : 4 * a : 2], tree[:, 2 * a + 1 : 4 * a : 2])

        def put(row, at, value):
            node = at + leaves
            tree[row, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < NO_MERGE)
        while len(row):
            at = tree[row, 1] & 0xFFFFFFFF
            gone = after[row, at]
            _, merge = self._pair(symbol[row, at], symbol[row, gone])
            symbol[row, at] = self.merged[merge]
            symbol[row, gone] = -1
            behind = after[row, gone]
            after[row, at] = behind
            before[row, behind] = at
            put(row, np.minimum(gone, leaves - 1), np.full(len(row), NO_MERGE))
            rank, _ = self._pair(symbol[row, at], symbol[row, behind])
            put(row, at, np.where(rank < NO_MERGE, (rank << 32) | at, NO_MERGE))
            front = before[row, at]
            has = front >= 0
            if has.any():
                own, front = row[has], front[has]
                rank, _ = self._pair(symbol[own, front], symbol[own, at[has]])
                put(own, front, np.where(rank < NO_MERGE, (rank << 32) | front, NO_MERGE))
            row = row[tree[row, 1] < NO_MERGE]
        kept = symbol[:, :leaves] >= 0
        return np.split(symbol[:, :leaves][kept].astype(np.int32), np.cumsum(kept.sum(axis=1))[:-1])


def _encode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, tokens = WordCache(shared.value.encode_texts), pa.array(shared.value.tokens)
        for batch in batches:
            for keys, ids, ends in cache.encode_batch(batch.column(0), batch.column(1)):
                ends = pa.array(ends.astype(np.int32))
                decoded = pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(pa.array(ids))), " ")
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.ListArray.from_arrays(ends, pa.array(ids)), decoded], ["doc_id", "ids", "decoded"]
                )

    return run


def encode_and_decode(
    documents: DataFrame, bpe: WordBpe, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode whole texts and decode the ids again: ``doc_id``, ``ids`` and ``decoded``.

    ``decoded`` is what this kind of vocabulary gives back, its tokens with a space
    between. Null and blank texts have no ids and decode to an empty text. Repeated
    rows are encoded alike; other columns are not read.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(bpe)
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        _encode(shared), f"doc_id {kind}, ids array<int>, decoded string"
    )
