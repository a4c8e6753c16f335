"""Removing byte strings that occur more than once in a corpus.

A string of ``length`` bytes is repeated if it starts at two places anywhere. All
bytes covered by repeated strings go. Finding them takes five steps, none of which
brings the corpus, or all places of one passage, together:

1. Anchors. Each string has one anchor: its ``PIECE``-byte piece with the least
   hash, the leftmost on a tie. Equal strings have equal anchors, so strings can
   only repeat within one anchor. Strings that start next to each other mostly
   share theirs, which gives a few anchors per kilobyte.
2. Stretches. For anchors seen more than once, consecutive string starts with the
   same anchor form a stretch of text. Equal stretches are counted, not kept: a
   passage copied a million times is one row with its count.
3. Sides. A string reaches at least half of its other bytes to the left or to the right
   of its anchor. Stretches whose anchor is alone with its left and with its right side
   repeat nothing, so their texts are never moved. The others send theirs from one
   document each.
4. Suffix arrays. Anchors with several different stretches go, in blocks of bounded
   size, through a Burrows-Wheeler transform (``repeated_starts``). An anchor with
   very many different stretches is first dealt out again by longer pieces, up to
   the whole string, which again keeps equal strings together.
5. Removal. Only texts with something to remove are read a second time in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import cut
from marquee.llm.keyfilter import KeyFilter, build_filter
from marquee.llm.texthash import text_buffer, window_hashes

PIECE_SHARES = (0.25, 0.6, 0.85, 0.97, 1.0)
"""Anchor pieces as shares of the string length: the first, then those for crowded anchors."""
CROWDED = 2000
"""Different stretches of one anchor above which it is dealt out by longer pieces."""
BLOCK_BYTES = 1 << 20
_SLICE = 1 << 19
_U = np.uint64
_PLACE = "anchor long, stretch long, id long, start long, starts int, left long, right long"


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (uint8) in order, a prefix before a longer one."""
    n = len(text)
    padded = np.zeros(n + 8, _U)
    padded[:n] = text.astype(_U) + _U(1)
    key = np.zeros(n, _U)
    for k in range(7):
        key = (key << _U(9)) | padded[k : k + n]
    order = np.argsort(key, kind="stable")
    fresh = np.ones(n, bool)
    fresh[1:] = key[order][1:] != key[order][:-1]
    rank = np.zeros(n + 1, np.int64)  # 0 stands for "past the end"
    group = np.flatnonzero(fresh)
    rank[order] = np.repeat(group, np.diff(np.append(group, n))) + 1
    depth = 7
    tied = ~(fresh & np.append(fresh[1:], True))
    while tied.any():
        # Only suffixes that still tie are sorted again, by the rank of what follows.
        at = np.flatnonzero(tied)
        who = order[at]
        head = rank[who]
        tail = rank[np.minimum(who + depth, n)]
        resort = np.argsort((head << 31) | tail, kind="stable")
        who, head, tail = who[resort], head[resort], tail[resort]
        order[at] = who
        new_head = np.ones(len(at), bool)
        new_head[1:] = head[1:] != head[:-1]
        new = new_head.copy()
        new[1:] |= tail[1:] != tail[:-1]
        begin = np.flatnonzero(new)
        rank[who] = np.repeat(at[begin], np.diff(np.append(begin, len(at)))) + 1
        tied[at] = ~(new & np.append(new[1:], True))
        depth *= 2
    return order


def long_prefix_groups(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Number of the group of each suffix, in suffix order, alike if ``length`` first bytes are.

    Works on the Burrows-Wheeler transform alone. Intervals of suffixes that share a
    prefix are extended backward by one byte, breadth first: first all intervals of
    prefix length 1, then 2, and so on. The right end of an interval found at length
    ``l`` separates suffixes that share ``l - 1`` bytes; an interval whose end is
    already known is not followed. The search stops at ``length``, so the ends it
    never reached lie between suffixes that share at least that much.
    """
    n = len(text)
    before = text[order - 1].astype(np.int64)  # the text is taken as a ring
    by_byte = np.argsort(before, kind="stable")
    forward = np.empty(n, np.int64)
    forward[by_byte] = np.arange(n)
    # Neighbours of each place with the same preceding byte, or beyond the ends.
    later, earlier = np.full(n, n), np.full(n, -1)
    alike = before[by_byte][1:] == before[by_byte][:-1]
    later[by_byte[:-1][alike]] = by_byte[1:][alike]
    earlier[by_byte[1:][alike]] = by_byte[:-1][alike]
    ends = np.zeros(n + 1, bool)
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        if not len(size):
            break
        place = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
        new_low = np.sort(forward[place[earlier[place] < np.repeat(low, size)]])
        new_high = np.sort(forward[place[later[place] >= np.repeat(high, size)]]) + 1
        unseen = ~ends[new_high]
        low, high = new_low[unseen], new_high[unseen]
        ends[high] = True
    return np.cumsum(ends[:-1])


def repeated_starts(stretches: list[bytes], starts: list[int], counts: list[int], length: int) -> list[np.ndarray]:
    """For each stretch, which of its first ``starts`` positions begin a repeated string.

    The stretches are different texts, each found ``counts`` times; a string is
    repeated if it begins at two of the given positions, counted that often.
    """
    joined = np.frombuffer(b"\xff".join(stretches) + b"\xff\xfe", np.uint8)  # neither byte occurs in UTF-8
    offset = np.concatenate([[0], np.cumsum([len(s) + 1 for s in stretches])])
    times = np.zeros(len(joined), np.int64)
    for at, n, count in zip(offset, starts, counts):
        times[at : at + n] = count
    order = suffix_array(joined)
    group = long_prefix_groups(joined, order, length)
    total = np.bincount(group, weights=times[order])
    repeated = np.zeros(len(joined), bool)
    repeated[order] = total[group] > 1
    return [repeated[at : at + n] for at, n in zip(offset, starts)]


def _anchored(data: np.ndarray, limits: np.ndarray, length: int, piece: int):
    """Stretches of ``data`` as (anchor, its place, first start, number of starts).

    ``limits`` are text ends: a string must end before the next one.
    """
    window = length - piece + 1
    for base in range(0, len(data), _SLICE):
        part = data[base : base + _SLICE + length - 1]
        n = len(part) - length + 1
        if n <= 0:
            return
        hashes = window_hashes(part, piece)
        # High bits order by hash, low bits by place: the least value is the leftmost least hash.
        least = (hashes & ~_U((1 << 24) - 1)) | np.arange(len(hashes), dtype=_U)
        width = 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        start = np.arange(n) + base
        text = np.searchsorted(limits, start, "right")
        valid = start + length <= limits[np.minimum(text, len(limits) - 1)]
        fresh = np.ones(n, bool)
        fresh[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(fresh & valid)
        if not len(first):
            continue
        # The valid starts of a text are its first ones, so a run ends at a change or at the last valid start.
        stop = np.append(np.flatnonzero(fresh), n)
        stop = stop[np.searchsorted(stop, first, "right")]
        stop = np.minimum(stop, limits[text[first]] - length + 1 - base)
        place = (least[first] & _U((1 << 24) - 1)).astype(np.int64)
        yield hashes[place], place + base, first + base, stop - first


def _anchors(length: int, piece: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for anchor, *_ in _anchored(data, offsets[1:], length, piece):
                value, count = np.unique(anchor, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(count)], ["anchor", "n"])

    return run


def _digest(body: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(body, digest_size=8).digest(), "little", signed=True)


def _sides(data: np.ndarray, place: np.ndarray, first: np.ndarray, end: np.ndarray, length: int, piece: int):
    """Digests of each anchor with its left and with its right side, None where no string reaches that far."""
    half = -(-(length - piece) // 2)
    spans = list(zip(place.tolist(), first.tolist(), end.tolist()))
    left = [_digest(data[p - half : p + piece].tobytes()) if p - half >= a else None for p, a, _ in spans]
    right = [_digest(data[p : p + piece + half].tobytes()) if p + piece + half <= b else None for p, _, b in spans]
    return pa.array(left, pa.int64()), pa.array(right, pa.int64())


def _places(length: int, piece: int, wanted: KeyFilter):
    """Places, digests and sides of the stretches of wanted anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for anchor, place, first, starts in _anchored(data, offsets[1:], length, piece):
                keep = wanted.may_hold(anchor)
                anchor, place, first, starts = anchor[keep].view(np.int64), place[keep], first[keep], starts[keep]
                end = first + starts + length - 1
                text = np.searchsorted(offsets, first, "right") - 1
                found = [_digest(data[i:j].tobytes()) for i, j in zip(first.tolist(), end.tolist())]
                columns = [anchor, np.array(found, np.int64), ids[text].astype(np.int64)]
                columns += [first - offsets[text], starts.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c) for c in columns), *_sides(data, place, first, end, length, piece)],
                    ["anchor", "stretch", "id", "start", "starts", "left", "right"],
                )

    return run


def _bodies(length: int, piece: int, wanted: KeyFilter, senders: KeyFilter):
    """Texts of stretches of wanted anchors, where the digest combined with the document's key is a sender."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            keys = batch.column(1).to_numpy()
            for anchor, _, first, starts in _anchored(data, offsets[1:], length, piece):
                keep = wanted.may_hold(anchor)
                anchor, first, starts = anchor[keep].view(np.int64), first[keep], starts[keep]
                found = [data[i:j].tobytes() for i, j in zip(first.tolist(), (first + starts + length - 1).tolist())]
                digest = np.array([_digest(body) for body in found], np.int64)
                sends = senders.may_hold(digest ^ keys[np.searchsorted(offsets, first, "right") - 1])
                once = {(anchor[k].item(), digest[k].item()): found[k] for k in np.flatnonzero(sends)}
                columns = [pa.array([a for a, _ in once], pa.int64()), pa.array([d for _, d in once], pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(once.values(), pa.binary())], ["anchor", "stretch", "body"])

    return run


def _ranges(flags: np.ndarray) -> np.ndarray:
    """First and past-the-last position of each run of true flags, as one flat list."""
    padded = np.concatenate([[False], flags, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).astype(np.int32)


def _compare(length: int):
    """Repeated starts of stretches that arrive sorted by anchor."""

    def solve(block: list[tuple]) -> pa.RecordBatch:
        found = repeated_starts([r[4] for r in block], [r[2] for r in block], [r[3] for r in block], length)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([r[0] for r in block], pa.int64()),
                pa.array([r[1] for r in block], pa.int64()),
                pa.array([_ranges(x) for x in found], pa.list_(pa.int32())),
            ],
            ["anchor", "stretch", "repeated"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if held > BLOCK_BYTES and row[0] != block[-1][0]:
                    yield solve(block)
                    block, held = [], 0
                block.append(row)
                held += len(row[4])
        if block:
            yield solve(block)

    return run


def _deal_again(length: int, piece: int):
    """Stretches of crowded anchors cut by the anchors of longer pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for anchor, stretch, count, body in zip(*(batch.column(k).to_pylist() for k in range(4))):
                data = np.frombuffer(body, np.uint8)
                for finer, _, first, starts in _anchored(data, np.array([len(data)]), length, piece):
                    for a, at, n in zip(finer.view(np.int64).tolist(), first.tolist(), starts.tolist()):
                        part = body[at : at + n + length - 1]
                        rows.append((anchor, stretch, at, a, _digest(part), n, count, part))
            columns = list(zip(*rows)) or [[]] * 8
            kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
            names = ["whole_anchor", "whole", "shift", "anchor", "stretch", "starts", "n", "body"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def _repeated(stretches: DataFrame, bodies: Callable[[DataFrame], DataFrame], length: int, level: int) -> DataFrame:
    """``(anchor, stretch, repeated)`` of counted stretches; repeated holds ranges of starts.

    ``bodies`` gives the texts of those of the given stretches that may repeat a string
    of another. An anchor with one kind of stretch needs none: all its strings repeat if
    the stretch does.
    """
    sizes = stretches.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("places")).where("places > 1")
    sized = cut(stretches.join(sizes, "anchor"))
    everywhere = sized.where("kinds = 1").select(
        "anchor", "stretch", F.array(F.lit(0), F.col("starts").cast("int")).alias("repeated")
    )
    sized = sized.where("kinds > 1")
    sized = cut(sized.join(bodies(sized), ["anchor", "stretch"]))
    last = level + 1 == len(PIECE_SHARES)
    mixed = sized if last else sized.where(f"kinds <= {CROWDED}")
    compared = (
        mixed.select("anchor", "stretch", "starts", "n", "body")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "stretch")
        .mapInArrow(_compare(length), "anchor long, stretch long, repeated array<int>")
    )
    found = everywhere.unionByName(compared)
    if last:
        return found
    crowded = sized.where(f"kinds > {CROWDED}").select("anchor", "stretch", "n", "body")
    if crowded.isEmpty():
        return found
    piece = round(length * PIECE_SHARES[level + 1])
    cuts = cut(
        crowded.mapInArrow(
            _deal_again(length, piece),
            "whole_anchor long, whole long, shift long, anchor long, stretch long, starts int, n long, body binary",
        )
    )
    finer = cut(
        cuts.groupBy("anchor", "stretch").agg(F.first("starts").alias("starts"), F.sum("n").alias("n"), F.first("body").alias("body"))
    )
    parts = _repeated(finer.drop("body"), lambda _: finer.select("anchor", "stretch", "body"), length, level + 1)
    back = (
        cuts.drop("body", "n", "starts")
        .join(parts, ["anchor", "stretch"])
        .select("whole_anchor", "whole", F.transform("repeated", lambda x: (x + F.col("shift")).cast("int")).alias("repeated"))
        .groupBy("whole_anchor", "whole")
        .agg(F.flatten(F.collect_list("repeated")).alias("repeated"))
    )
    return found.unionByName(back.select(F.col("whole_anchor").alias("anchor"), F.col("whole").alias("stretch"), "repeated"))


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, removed, runs = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2).to_pylist()):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for flat in ranges or []:
                    np.add.at(change, flat[::2], 1)
                    np.add.at(change, np.array(flat[1::2]) + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                bodies.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(len(_ranges(gone)) // 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bodies, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["id", "kept", "n_removed", "n_spans"],
            )

    return run


def remove_repeats(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400
) -> DataFrame:
    """Cut every ``length``-byte string that starts at two places or more from all texts.

    Returns one row per document: ``doc_id``, ``n_bytes`` of its UTF-8 text,
    ``n_removed`` bytes in ``n_spans`` runs, and ``kept``, the other bytes as binary
    (a cut can fall inside a character). No copy is spared, also not the first;
    strings never cross documents, and repeats within one document count. Null texts
    count as empty, and texts under ``length`` bytes stay whole. ``doc_id`` must be
    unique and not null. Other columns are not read.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    piece = max(8, round(length * PIECE_SHARES[0]))
    anchors = texts.select("text").mapInArrow(_anchors(length, piece), "anchor long, n long")
    again = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    wanted = build_filter(again, "anchor")
    places = cut(texts.mapInArrow(_places(length, piece, wanted), _PLACE))
    stretches = places.groupBy("anchor", "stretch").agg(
        *(F.first(c).alias(c) for c in ("starts", "left", "right")), F.count("*").alias("n"), F.min("id").alias("sender")
    )

    def bodies(mixed: DataFrame) -> DataFrame:
        sides = mixed.select(F.explode(F.array("left", "right")).alias("side"), "n").where("side is not null")
        shared = build_filter(sides.groupBy("side").agg(F.sum("n").alias("n")).where("n > 1"), "side")
        may_repeat = F.pandas_udf(lambda side: pd.Series(shared.may_hold(side.to_numpy())), "boolean")
        # Every stretch has at least one side.
        likely = mixed.where(may_repeat(F.coalesce("left", "right")) | may_repeat(F.coalesce("right", "left")))
        senders = build_filter(likely.select(F.col("stretch").bitwiseXOR(F.xxhash64("sender")).alias("key")), "key")
        found = _bodies(length, piece, wanted, senders)
        keyed = texts.select("text", F.xxhash64("id").alias("key"))
        texts_of = keyed.mapInArrow(found, "anchor long, stretch long, body binary")
        return texts_of.groupBy("anchor", "stretch").agg(F.first("body").alias("body"))

    repeated = _repeated(cut(stretches), bodies, length, 0).where(F.size("repeated") > 0)
    cuts = cut(
        places.select("anchor", "stretch", "id", "start")
        .join(repeated, ["anchor", "stretch"])
        .select("id", F.transform("repeated", lambda x: (x + F.col("start")).cast("int")).alias("repeated"))
    )
    touched = build_filter(cuts.select(F.xxhash64("id").alias("key")), "key")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("touched", pa.array(touched.may_hold(batch.column(2).to_numpy())))

    marked = texts.withColumn("key", F.xxhash64("id")).mapInArrow(split, "id long, text string, key long, touched boolean")
    whole = marked.where("not touched").select(
        "id",
        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("kept"),
        F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"),
    )
    per_text = cuts.groupBy("id").agg(F.collect_list("repeated").alias("ranges"))
    cleaned = (
        marked.where("touched")
        .select("id", "text")
        .join(per_text, "id", "left")
        .select("id", "text", "ranges")
        .mapInArrow(_remove(length), "id long, kept binary, n_removed long, n_spans long")
    )
    return whole.unionByName(cleaned).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        "kept",
    )
