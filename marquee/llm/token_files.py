"""Token ids of a corpus as compressed, independently decodable files.

A file holds the documents of one stretch of the corpus in id order, up to about
``FILE_TOKENS`` ids. Its ids are coded by range asymmetric numeral systems with one
static frequency table per file, in blocks that share the table and nothing else:

* each block starts at a fixed token number (its checkpoint), so a reader can decode
  any block alone, or all of them side by side;
* within a block, LANES coders take turns, which lets numpy advance them together;
* each block carries a CRC-32 of its ids.

Files are rows of a Parquet table (``payload`` is the file), so Spark's own commit
makes a lost executor's half-written files vanish.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.wordcache import WordCache, gather

FILE_TOKENS = 1 << 20
BLOCK_TOKENS = 1 << 16
LANES = 64
SCALE_BITS = 20
"""Frequencies of a table add up to 2**SCALE_BITS, so it takes up to about a million different ids."""
LOOKUP_IDS = 1 << 22
"""Ids below this are numbered by a lookup table (16 MB), larger ones by binary search."""
_MAGIC = b"TOKR"
_U = np.uint64
_LOW = _U(1) << _U(31)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and frequencies of at least 1 that add up to 2**SCALE_BITS."""
    symbols, counts = np.unique(ids, return_counts=True)
    spare = (1 << SCALE_BITS) - len(symbols)
    share = counts * spare // counts.sum()
    share[counts.argmax()] += spare - share.sum()
    return symbols, share + 1


def encode_file(ids: np.ndarray) -> bytes:
    """The coded file of ``ids`` (unsigned 32-bit, at least one)."""
    symbols, freq = frequency_table(ids)
    start = np.cumsum(freq) - freq
    steps, blocks = BLOCK_TOKENS // LANES, -(-len(ids) // BLOCK_TOKENS)
    if blocks == 1:
        steps = -(-len(ids) // LANES)
    code = np.zeros(blocks * steps * LANES, np.int64)
    if symbols[-1] < LOOKUP_IDS:
        number = np.zeros(int(symbols[-1]) + 1, np.int32)
        number[symbols] = np.arange(len(symbols))
        code[: len(ids)] = number[ids]
    else:
        code[: len(ids)] = np.searchsorted(symbols, ids)
    code = code.reshape(blocks, steps, LANES)
    state = np.full((blocks, LANES), _LOW, _U)
    spilled = np.zeros((steps, blocks, LANES), bool)
    words = np.zeros((steps, blocks, LANES), np.uint32)
    freq, start = freq.astype(_U), start.astype(_U)
    for t in range(steps - 1, -1, -1):
        f = freq[code[:, t]]
        full = state >= f << _U(63 - SCALE_BITS)
        spilled[t] = full
        words[t] = state & _U(0xFFFFFFFF)
        state = np.where(full, state >> _U(32), state)
        state = ((state // f) << _U(SCALE_BITS)) + state % f + start[code[:, t]]
    streams = [words[:, b][spilled[:, b]] for b in range(blocks)]
    sums = [zlib.crc32(ids[b * steps * LANES : (b + 1) * steps * LANES].astype("<u4")) for b in range(blocks)]
    head = struct.pack("<4sQIIII", _MAGIC, len(ids), len(symbols), blocks, steps, LANES)
    parts = [head, symbols.astype("<u4"), freq.astype("<u4"), np.array([len(s) for s in streams], "<u4"), np.array(sums, "<u4")]
    return b"".join([p if isinstance(p, bytes) else p.tobytes() for p in parts] + [state.astype("<u8").tobytes()] + [s.astype("<u4").tobytes() for s in streams])


def decode_file(payload: bytes, only: range | None = None) -> np.ndarray:
    """Ids of a coded file, or of the blocks ``only``; a damaged block raises ValueError."""
    magic, total, kinds, blocks, steps, lanes = struct.unpack_from("<4sQIIII", payload)
    if magic != _MAGIC:
        raise ValueError("not a token file")
    at = struct.calcsize("<4sQIIII")

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(payload, kind, count, at)
        at += found.nbytes
        return found

    symbols, freq = take("<u4", kinds), take("<u4", kinds).astype(_U)
    sizes, sums = take("<u4", blocks).astype(np.int64), take("<u4", blocks)
    state = take("<u8", blocks * lanes).reshape(blocks, lanes).astype(_U)
    words = np.append(take("<u4", int(sizes.sum())), np.uint32(0)).astype(_U)
    begin = np.cumsum(sizes) - sizes
    chosen = np.arange(blocks)[only.start : only.stop] if only else np.arange(blocks)
    state, place = state[chosen], begin[chosen]
    start = np.cumsum(freq) - freq
    symbol_of = np.repeat(np.arange(kinds, dtype=np.int32), freq.astype(np.int64))
    out = np.empty((len(chosen), steps, lanes), np.uint32)
    for t in range(steps):
        slot = state & _U((1 << SCALE_BITS) - 1)
        symbol = symbol_of[slot.astype(np.int64)]
        out[:, t] = symbols[symbol]
        state = freq[symbol] * (state >> _U(SCALE_BITS)) + slot - start[symbol]
        low = state < _LOW
        nth = np.cumsum(low, axis=1)
        read = words[np.minimum(np.where(low, place[:, None] + nth - 1, len(words)), len(words) - 1)]
        state = np.where(low, (state << _U(32)) | read, state)
        place = place + nth[:, -1]
    # Coding began from one known state in every lane, so decoding has to end there.
    intact = (state == _LOW).all(axis=1)
    found = []
    for k, (row, b) in enumerate(zip(out.reshape(len(chosen), -1), chosen.tolist())):
        ids = row[: max(0, min(steps * lanes, total - b * steps * lanes))]
        if not intact[k] or zlib.crc32(ids.astype("<u4")) != sums[b]:
            raise ValueError(f"block {b} is damaged")
        found.append(ids)
    return np.concatenate(found)


@lru_cache(maxsize=1)
def _word_cache(tokenizer_json: str) -> WordCache:
    """The words known to this Python worker, which serves many tasks one after the other."""
    # Spark's tasks are the parallelism; threads within one would only hold more memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode_each(words: list[str]) -> tuple[list[int], list[int]]:
        found = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return list(chain.from_iterable(found)), list(map(len, found))

    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    ends_word = np.zeros(max(tokenizer.get_vocab().values(), default=0) + 1, bool)
    ends_word[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode_letters(words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Words of letters alone, encoded as one text; None if its tokens do not show where each ends."""
        text = " ".join(words)
        if any(token in text for token in added):
            return None
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        last = np.flatnonzero(ends_word[ids])
        whole = len(last) == len(words) and last[-1] == len(ids) - 1
        return (ids, np.diff(last, prepend=-1)) if whole else None

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter(map(str.isalpha, words), bool, len(words))
        order = np.argsort(~plain, kind="stable")
        ids, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        letters = [words[k] for k in order[: plain.sum()]]
        for a in range(0, len(letters), 2000):
            some = letters[a : a + 2000]
            more, lengths = encode_letters(some) or encode_any(some)
            ids.append(more)
            sizes.append(lengths)
        more, lengths = encode_any([words[k] for k in order[plain.sum() :]])
        sizes = np.concatenate([*sizes, lengths])
        # Back to the order in which the words came.
        return gather(np.concatenate([*ids, more]), np.concatenate([[0], np.cumsum(sizes)]), np.argsort(order))

    def encode_any(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a in range(0, len(words), 2000):
            some = words[a : a + 2000]
            together = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            if None in together.word_ids or any(token in word for token in added for word in some):
                more, lengths = encode_each(some)
            else:
                more, lengths = together.ids, np.bincount(np.array(together.word_ids, np.int64), minlength=len(some))
            ids.append(np.array(more, np.int64))
            sizes.append(np.array(lengths, np.int64))
        return np.concatenate(ids), np.concatenate(sizes)

    pieces = [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a. b")] if tokenizer.pre_tokenizer else []
    if pieces == ["a", ".", "b"]:
        return WordCache(encode)
    return WordCache(lambda texts: tuple(np.array(x, np.int64) for x in encode_each(texts)), by_word=False)


def _encode(tokenizer_json, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _word_cache(tokenizer_json.value)
        part, number = TaskContext.get().partitionId(), 0
        keys, rows, held = [], [], 0

        def close() -> pa.RecordBatch:
            sizes = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), pa.array([len(r) for r in rows], pa.int64()))
            names = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pa.array(keys, pa.int64()))
            payload = encode_file(np.concatenate(rows))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([number], pa.int32()), names, sizes,
                    pa.array([held], pa.int64()), pa.array([payload], pa.binary()),
                ],
                ["part", "number", "doc_ids", "sizes", "n_tokens", "payload"],
            )

        for batch in batches:
            for names, ids, ends in cache.encode_batch(batch.column(0), batch.column(1)):
                # Every document gets its end id behind its own ids.
                ids = np.insert(ids, ends[1:], end_id).astype(np.uint32)
                ends += np.arange(len(ends))
                for key, begin, end in zip(names.to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                    keys.append(key)
                    rows.append(ids[begin:end])
                    held += end - begin
                    if held >= FILE_TOKENS:
                        yield close()
                        keys, rows, held, number = [], [], 0, number + 1
        if rows:
            yield close()

    return run


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode whole texts, end each with ``end_id`` and write them to ``path`` in id order.

    ``tokenizer_json`` is the content of a ``tokenizers`` file. ``path`` must not exist.
    Null texts count as empty and hold the end id alone. Documents of one id lie next
    to each other in any order, those without an id come first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    (
        documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_encode(shared, end_id), "part int, number int, doc_ids array<long>, sizes array<long>, n_tokens long, payload binary")
        .write.option("compression", "none")
        .parquet(path)
    )


def _decode(with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, keys, sizes, payload in zip(*(batch.column(k) for k in range(4))):
                ids = decode_file(payload.as_py())
                ends = np.cumsum([0, *sizes.as_py()])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends[:-1], ends[1:])]
                columns = {
                    "doc_id": keys.values,
                    "start": pa.array(ends[:-1] + first.as_py()),
                    "n_tokens": pa.array(np.diff(ends)),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int64)))
                yield pa.RecordBatch.from_pydict(columns)

    return run


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a folder of token files, decoded block by block.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and, if
    asked for, ``ids``.
    """
    files = spark.read.parquet(path)
    # One small row per file is all that has to be put in one order.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "number", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    placed = files.join(starts, ["part", "number"])
    columns = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return placed.select("start", "doc_ids", "sizes", "payload").mapInArrow(_decode(with_ids), columns)
