"""Vectorised hashing of words and byte windows over Arrow string columns.

The functions work on one Arrow batch at a time. They view the column's own UTF-8
buffer, so a batch of any number of texts costs a fixed number of numpy passes
and no Python object per text or word. All hashes are 64-bit and depend on the
content only, so equal content hashes alike in every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = _U(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_EXACT = _byte_values(False)
_FOLDED = _byte_values(True)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


_PUNCTUATION = [b for b in range(128) if not chr(b).isalnum()]


def unpunctuated(data: np.ndarray) -> np.ndarray:
    """The same bytes with a space for every ASCII character that is no letter or digit."""
    table = np.arange(256, dtype=np.uint8)
    table[_PUNCTUATION] = 0x20
    return table[data]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its n + 1 offsets; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, most: int = 1 << 19):
    """Runs of consecutive texts of about ``most`` bytes (a longer text is a run of its own)."""
    n, i = len(offsets) - 1, 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


class Words:
    """The white-space separated words of a run of texts, as parallel arrays.

    ``hashes[i]`` is the hash of word ``i`` (A-Z count as a-z), ``text[i]`` the number
    of its text within the run, and ``first[t]:first[t + 1]`` are the words of text ``t``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~_IS_SPACE[data]
        begins = inside[1:] & ~inside[:-1]
        stops = inside[:-1] & ~inside[1:]
        # A text that ends in a word and a next one that starts with a word do not join up.
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        joined = edges[inside[edges] & inside[edges + 1]]
        begins[joined] = True
        stops[joined] = True
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops)
        powers = np.full(n + 1, _BASE, _U)
        powers[0] = 1
        powers = np.cumprod(powers)
        total = np.zeros(n + 1, _U)
        np.cumsum(_FOLDED[data] * powers[:-1], out=total[1:])
        back = np.full(n + 1, _BASE_INVERSE, _U)
        back[0] = 1
        back = np.cumprod(back)
        self.hashes = mix((total[self.ends] - total[self.starts]) * back[self.starts])
        self.first = np.searchsorted(self.starts, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct ``size``-word shingles as (text, hash), sorted by both.

        A text with fewer words has its whole word sequence as its only shingle;
        a text without words has none.
        """
        count = np.diff(self.first)
        h = self.hashes
        if not len(h):
            return np.zeros(0, np.int64), np.zeros(0, _U)
        rolled = h.copy()
        for k in range(1, size):
            rolled[: len(h) - k] = rolled[: len(h) - k] * _STEP + h[k:]
        last = self.first[1:][self.text]
        whole = np.arange(len(h)) + size <= last
        text, value = self.text[whole], mix(rolled[whole])
        short = np.flatnonzero((count > 0) & (count < size))
        if len(short):
            tails = np.zeros(len(short), _U)
            for k in range(size - 1):
                has = count[short] > k
                tails[has] = tails[has] * _STEP + h[self.first[short[has]] + k]
            text = np.concatenate([text, short])
            value = np.concatenate([value, mix(tails + count[short].astype(_U))])
        order = np.lexsort((value, text))
        text, value = text[order], value[order]
        fresh = np.ones(len(text), bool)
        fresh[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
        return text[fresh], value[fresh]


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size``-byte window of ``data`` (one per start; none if it is shorter)."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, _U)
    # Windows of doubling width, joined from the binary digits of ``size``.
    part, width, out, done = _EXACT[data], 1, None, 0
    factor = _BASE
    while True:
        if size & width:
            if out is None:
                out = part[: n + size - 1 - width + 1].copy()
            else:
                out = out[: len(part) - done] * _U(factor) + part[done : done + len(out)]
            done += width
        if done == size:
            return mix(out[:n])
        part = part[: len(part) - width] * _U(factor) + part[width:]
        factor = factor * factor & 0xFFFFFFFFFFFFFFFF
        width *= 2
