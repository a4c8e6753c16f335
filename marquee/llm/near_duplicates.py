"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

1. One scan turns each text into its set of word shingles, a 128-bit digest of the
   set and a SuperMinHash signature, folded into band keys.
2. Texts with the same set form a class; only one text per class goes on, so a
   text copied a million times costs one row.
3. Classes that share a band key are candidates. Each is checked against one
   leading class of its band. Where candidates that hang together by bands still
   form separate groups, those are compared with each other, block by block. A second scan reads only candidate texts and the checks
   compare their full shingle sets.
4. Confirmed links are grouped; every text reports its group's smallest id.

Signatures have 128 values in 32 bands of 4. Two texts at similarity 0.8 then miss
each other in every band with a chance of 5 in 100 million, less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import cut, smallest_linked_id
from marquee.llm.keyfilter import build_filter
from marquee.llm.texthash import Words, mix, slices, text_buffer

BANDS, ROWS = 32, 4
SLOTS = BANDS * ROWS
BLOCK_SHINGLES = 1 << 20
"""Shingles of one block of candidates, 8 bytes each."""
_U = np.uint64


def signatures(text: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
    """SuperMinHash signatures, one row of SLOTS numbers per text.

    ``text`` (ascending) and ``value`` list the distinct elements of all texts. Round
    ``j`` places every element at the ``j``-th step of its own random permutation of
    the slots, with a random number in [j, j + 1). A slot keeps its least number, so
    once all slots of a text hold numbers under ``j + 1`` its later rounds are skipped.
    A text without elements keeps the largest number everywhere.
    """
    empty = _U(0xFFFFFFFFFFFFFFFF)
    out = np.full(texts * SLOTS, empty, _U)
    live, order = np.arange(len(text)), None
    for j in range(SLOTS):
        if not len(live):
            break
        draw = mix(value[live] + _U((j + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        pick = (draw >> _U(40)).astype(np.int64) % (SLOTS - j) + j
        if j == 0:
            slot = pick
        else:
            rows = np.arange(len(live))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, j]
        number = (_U(j) << _U(32)) | (draw & _U(0xFFFFFFFF))
        np.minimum.at(out, text[live] * SLOTS + slot, number)
        unfinished = (out.reshape(texts, SLOTS) >= (_U(j + 1) << _U(32))).any(axis=1)[text[live]]
        if j == 0:
            live, pick = live[unfinished], pick[unfinished]
            order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(live), 1))
            order[np.arange(len(live)), pick] = 0
        elif not unfinished.all():
            live, order = live[unfinished], order[unfinished]
    return out.reshape(texts, SLOTS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal numbers in the same band."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=_U), (len(signature), 1))
    for r in range(ROWS):
        keys = mix(keys * _U(0xD6E8FEB86659FD93) + signature[:, r::ROWS][:, :BANDS])
    return keys


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for i, j in slices(offsets):
                part = offsets[i : j + 1] - offsets[i]
                text, value = Words(data[offsets[i] : offsets[j]], part).shingles(size)
                count = np.bincount(text, minlength=j - i)
                digest = []
                for seed in (1, 2):
                    total = np.zeros(len(value) + 1, _U)
                    np.cumsum(mix(value ^ _U(seed * 0x5851F42D4C957F2D)), out=total[1:])
                    ends = np.concatenate([[0], np.cumsum(count)])
                    digest.append(_longs(total[ends[1:]] - total[ends[:-1]]))
                keys = band_keys(signatures(text, value, j - i))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(j - i + 1, dtype=np.int32) * BANDS), _longs(keys.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(count.astype(np.int64)), *digest, lists],
                    ["id", "n_shingles", "digest_1", "digest_2", "bands"],
                )

    return run


def _sets(size: int, wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = wanted.may_hold(batch.column(2).to_numpy())
            batch = batch.filter(pa.array(keep))
            data, offsets = text_buffer(batch.column(1))
            for i, j in slices(offsets):
                text, value = Words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]).shingles(size)
                ends = np.searchsorted(text, np.arange(j - i + 1))
                blobs = [value[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(blobs, pa.binary())], ["id", "shingles"]
                )

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = np.zeros(len(batch), bool)
            for n, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                same[n] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select([0, 1]).filter(pa.array(same))

    return run


def _shingle_sets(texts: DataFrame, size: int, wanted) -> DataFrame:
    return texts.select("id", "text", F.xxhash64("id").alias("key")).mapInArrow(
        _sets(size, wanted), "id long, shingles binary"
    )


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full shingle sets are similar enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    wanted = build_filter(ends.select(F.xxhash64("id").alias("key")), "key")
    sets = _shingle_sets(texts, size, wanted)
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return (
        pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(_confirm(percent), "a long, b long")
    )


def _compare_blocks(percent: int):
    """Links between the probes and members of each block, which arrive together.

    An index from shingle to members counts what a probe shares with all members at
    once. One link per probe and foreign group is enough to join the groups.
    """

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        members = [r for r in rows if not r[3]]
        sizes = np.array([len(r[6]) // 8 for r in members])
        values = np.frombuffer(b"".join(r[6] for r in members), _U)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], np.repeat(np.arange(len(members)), sizes)[order]
        group = np.array([r[5] for r in members])
        found = []
        for _, _, _, probe, own_id, own_group, blob in rows:
            if not probe or not members:
                continue
            own = np.frombuffer(blob, _U)
            low, high = np.searchsorted(values, own), np.searchsorted(values, own, "right")
            count = high - low
            hits = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
            shared = np.bincount(owner[hits], minlength=len(members))
            near = (100 * shared >= percent * (len(own) + sizes - shared)) & (group != own_group)
            near = np.flatnonzero(near)
            near = near[np.unique(group[near], return_index=True)[1]]
            found += [(own_id, members[k][4]) for k in near]
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and row[:3] != rows[-1][:3]:
                    yield solve(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield solve(rows)

    return run


def _links_across(
    candidates: DataFrame, groups: DataFrame, sizes: DataFrame, texts: DataFrame, size: int, percent: int
) -> DataFrame:
    """Links between different groups of the same cluster of candidates.

    A cluster is everything connected by shared bands. Members outside its largest
    group are probes, compared with all its members. Both sides are dealt into
    blocks of bounded size, and each pair of blocks is compared on its own.
    """
    placed = (
        smallest_linked_id(candidates)
        .withColumnRenamed("component_id", "cluster")
        .join(groups, "id", "left")
        .join(sizes, "id")
        .select("id", "cluster", "n", F.coalesce("component_id", "id").alias("group_id"))
    )
    per_group = placed.groupBy("cluster", "group_id").agg(F.sum("n").alias("n"))
    clusters = per_group.groupBy("cluster").agg(
        F.max_by("group_id", F.struct("n", "group_id")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most")
    )
    blocks = lambda total: F.ceil(total / BLOCK_SHINGLES).cast("int")
    clusters = clusters.where("all > most").select(
        "cluster", "main", blocks(F.col("all")).alias("member_blocks"), blocks(F.col("all") - F.col("most")).alias("probe_blocks")
    )
    mixed = cut(placed.join(clusters, "cluster"))
    wanted = build_filter(mixed.select(F.xxhash64("id").alias("key")), "key")
    filled = mixed.join(_shingle_sets(texts, size, wanted), "id")
    others = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    columns = ["cluster", "probe_block", "member_block", "probe", "id", "group_id", "shingles"]
    members = filled.select("*", others("probe_blocks").alias("probe_block"), F.lit(False).alias("probe")).withColumn(
        "member_block", own("member_blocks")
    )
    probes = (
        filled.where("group_id != main")
        .select("*", others("member_blocks").alias("member_block"), F.lit(True).alias("probe"))
        .withColumn("probe_block", own("probe_blocks"))
    )
    return (
        members.select(columns)
        .unionByName(probes.select(columns))
        .repartition("cluster", "probe_block", "member_block")
        .sortWithinPartitions("cluster", "probe_block", "member_block")
        .mapInArrow(_compare_blocks(percent), "a long, b long")
    )


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group texts whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set of
    ``shingle_words``-word shingles), ``component_id`` (smallest id reachable over
    links) and ``kept`` (whether it is that smallest one). ``percent`` under 80
    makes the banding miss more links. Null, empty and blank texts have no shingle
    and link with nothing; a text shorter than a shingle counts as one shingle.
    Rows with the same id share one group. Other columns are not read.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = cut(
        texts.mapInArrow(
            _describe(shingle_words), "id long, n_shingles long, digest_1 long, digest_2 long, bands array<long>"
        )
    )
    filled = described.where("n_shingles > 0")
    classes = filled.groupBy("digest_1", "digest_2").agg(
        F.min("id").alias("class_id"), F.min_by("bands", "id").alias("bands"), F.first("n_shingles").alias("n")
    )
    members = cut(classes.select("class_id", "n", F.explode("bands").alias("band")))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = cut(members.join(shared, "band"))
    # The text that edited copies were made from shares most bands with the others, so it leads its bands.
    company = members.groupBy("class_id").agg(F.sum("size").alias("company"))
    members = members.join(company, "class_id")
    leads = members.groupBy("band").agg(
        F.max_by("class_id", F.struct("company", -F.col("class_id"))).alias("lead")
    )
    members = members.join(leads, "band")
    to_lead = cut(
        members.where("class_id != lead")
        .select(F.greatest("class_id", "lead").alias("a"), F.least("class_id", "lead").alias("b"))
        .distinct()
    )
    links = cut(_linked(to_lead, texts, shingle_words, percent))

    groups = smallest_linked_id(links)
    across = cut(_links_across(to_lead, groups, classes.select(F.col("class_id").alias("id"), "n"), texts, shingle_words, percent))
    if not across.isEmpty():
        groups = smallest_linked_id(links.unionByName(across))

    class_group = (
        classes.select("digest_1", "digest_2", "class_id")
        .join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select("digest_1", "digest_2", F.coalesce("component_id", "class_id").alias("component_id"))
    )
    found = filled.join(class_group, ["digest_1", "digest_2"]).select("id", "n_shingles", "component_id")
    alone = described.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(alone).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
