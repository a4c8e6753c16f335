"""Token ids of whole Arrow text columns, with each distinct word encoded once.

Works word by word for vocabularies that drop white space and part letters from
punctuation before they look at a text: no token then reaches across a space or from a
letter to a full stop, so the ids of a text are those of its words in turn. Splitting
and counting distinct words happen in Arrow, the rest in numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.texthash import slices, text_buffer

KEPT_CHARACTERS = 8_000_000
"""Characters of words a worker remembers before it starts afresh."""
LETTER_THEN_STOP = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?])"
"""Only letters that stay single letters when a vocabulary normalises them."""


def gather(ids: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``wanted`` one after the other, and their lengths.

    List ``i`` is ``ids[ends[i]:ends[i + 1]]``.
    """
    begin = ends[wanted]
    size = ends[wanted + 1] - begin
    place = np.repeat(begin - (np.cumsum(size) - size), size)
    place += np.arange(len(place))
    return ids[place], size


class WordCache:
    """Remembers the ids of the words met so far.

    ``encode`` takes new words and returns all their ids in a row and each word's
    number of ids. With ``by_word`` off, each text counts as one word.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], by_word: bool = True):
        self._encode = encode
        self._by_word = by_word
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._characters = 0
        self._ids = np.zeros(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def _numbers(self, words: list[str]) -> np.ndarray:
        if self._characters > KEPT_CHARACTERS:
            self._forget()
        fresh = [word for word in words if word not in self._number]
        if fresh:
            ids, sizes = self._encode(fresh)
            self._number.update(zip(fresh, range(len(self._number), len(self._number) + len(fresh))))
            self._characters += sum(map(len, fresh))
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
        return np.fromiter(map(self._number.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in a row, and the n + 1 places where each begins or ends."""
        words, counts = texts.fill_null(""), np.ones(len(texts), np.int64)
        if self._by_word:
            spaced = pc.replace_substring_regex(pc.replace_substring(words, "\n", " "), LETTER_THEN_STOP, r"\1 \2")
            lists = pc.split_pattern(spaced, " ")
            words, counts = lists.flatten(), pc.list_value_length(lists).to_numpy()
        distinct = words.dictionary_encode()
        numbers = self._numbers(distinct.dictionary.to_pylist())
        ids, sizes = gather(self._ids, self._ends, numbers[distinct.indices.to_numpy()])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids, ends[np.concatenate([[0], np.cumsum(counts)])]

    def encode_batch(self, keys: pa.Array, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """``encode`` over a column of any size, a bounded run of texts at a time, with their keys."""
        _, offsets = text_buffer(texts)
        for a, b in slices(offsets, 1 << 22):
            yield keys.slice(a, b - a), *self.encode(texts.slice(a, b - a))
