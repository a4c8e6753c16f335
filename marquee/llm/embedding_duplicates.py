"""Near-duplicate embeddings by product quantisation and exact checks.

A bounded sample of the vectors trains a coarse set of centroids and, for what is left
after subtracting the nearest one, a small codebook per slice of dimensions. Every
vector lies in the list of its nearest centroid, as codes, and searches the lists of
its PROBES nearest centroids: a table of distances per slice turns codes into
approximate distances by lookups. Each vector's own coding error is known, so a pair
is dropped only if it cannot be similar enough; the rest is compared exactly.

A list is cut into blocks of bounded size, and each pair of blocks is one unit of
work. Units report how many links each vector has and which vectors hang together,
never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import cut, smallest_linked_id

SAMPLE = 16_384
"""Vectors the centroids and codebooks are trained on."""
MOST_LISTS = 2048
PROBES = 12
SLICES = 16
BLOCK = 1024


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of ``points``, started from evenly spread rows."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = nearest(points, centres, 1)[:, 0]
        count = np.bincount(near, minlength=len(centres))
        total = np.stack([np.bincount(near, column, len(centres)) for column in points.T], 1)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` nearest centres of each point, nearest first."""
    out = np.empty((len(points), min(count, len(centres))), np.int32)
    for a in range(0, len(points), 4096):
        far = (centres**2).sum(1) - 2 * points[a : a + 4096] @ centres.T
        if count == 1:
            out[a : a + 4096, 0] = far.argmin(1)
        else:
            out[a : a + 4096] = np.argsort(far, axis=1, kind="stable")[:, :count]
    return out


@dataclass
class Quantiser:
    """Coarse centroids and, per slice of dimensions, the codebook of the remainders."""

    centres: np.ndarray
    books: list[np.ndarray]
    slices: list[slice]

    @classmethod
    def train(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = k_means(sample, lists)
        rest = sample - centres[nearest(sample, centres, 1)[:, 0]]
        edges = np.linspace(0, sample.shape[1], min(SLICES, sample.shape[1]) + 1).astype(int)
        parts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
        return cls(centres, [k_means(rest[:, p], 256) for p in parts], parts)

    def codes(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of remainders and the length of what the codes miss."""
        codes = np.stack([nearest(rest[:, p], b, 1)[:, 0] for p, b in zip(self.slices, self.books)], 1)
        coded = np.concatenate([b[codes[:, k]] for k, b in enumerate(self.books)], 1)
        return codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(1))

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distance from each remainder (rows) to each coded one (columns), by table lookups."""
        total = np.zeros((len(rest), len(codes)), np.float32)
        for k, (part, book) in enumerate(zip(self.slices, self.books)):
            own = rest[:, part]
            table = ((own**2).sum(1)[:, None] - 2 * own @ book.T + (book**2).sum(1)).astype(np.float32)
            total += table[:, codes[:, k]]
        return total


def _place(quantiser):
    """The lists each unit vector searches, its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                unit = _units(batch.column(2))
                lists = nearest(unit, quantiser.value.centres, PROBES)
                ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * lists.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), batch.column(2), pa.ListArray.from_arrays(ends, pa.array(lists.ravel()))],
                    ["id", "copies", "vector", "lists"],
                )

    return run


def _units(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat**2).sum(1))[:, None]


def local_groups(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest number reachable over the pairs ``a[i], b[i]`` from each of ``size`` numbers."""
    low = np.arange(size)
    while len(a):
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (low == before).all():
            break
    return low


def _compare(quantiser, cosine: float):
    reach = np.sqrt(max(0.0, 2 - 2 * cosine))

    def solve(unit: tuple, part: pa.RecordBatch) -> pa.RecordBatch:
        model = quantiser.value
        number = unit[0]
        order = np.argsort(part.column("id").to_numpy(), kind="stable")
        part = part.take(pa.array(order))
        ids, copies = part.column("id").to_numpy(), part.column("copies").to_numpy()
        vectors = _units(part.column("vector"))
        lists = part.column("lists").flatten().to_numpy().reshape(len(part), -1)
        member = part.column("member").to_numpy(zero_copy_only=False)
        own, asks = np.flatnonzero(member), np.flatnonzero(~member)
        none = np.zeros(0, np.int64)
        left, right = none, none
        if len(own) and len(asks):
            codes, missed = model.codes(vectors[own] - model.centres[number])
            far = model.distances(vectors[asks] - model.centres[number], codes)
            maybe = far <= ((reach + missed) ** 2 + 1e-4)[None, :]
            # A pair meets twice if each searches the other's list, or both lie in this one: the smaller id asks.
            q, m = np.nonzero(maybe)
            q, m = asks[q], own[m]
            twice = (lists[m] == lists[q, 0][:, None]).any(axis=1)
            keep = (ids[q] != ids[m]) & (~twice | (ids[q] < ids[m]))
            q, m = q[keep], m[keep]
            same = np.concatenate(
                [np.einsum("ij,ij->i", vectors[q[a : a + 65536]], vectors[m[a : a + 65536]]) for a in range(0, len(q), 65536)] or [none]
            )
            left, right = q[same >= cosine], m[same >= cosine]
        links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
        root = local_groups(left, right, len(ids))
        held = np.flatnonzero(links > 0)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[held]), pa.array(links[held].astype(np.int64)), pa.array(ids[root[held]])], ["id", "links", "root"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, unit = [], None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                if held and tuple(keys[a]) != unit:
                    yield solve(unit, pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                    held = []
                unit = tuple(keys[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield solve(unit, pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    return run


def embedding_groups(
    embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group linked ones.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether it is
    that smallest one). No link is below ``cosine``; a link can be missed only if
    neither vector searches the other's list. Null, empty and zero vectors and those
    with null or non-finite parts link with nothing; vectors are compared with those
    of the same length. Equal vectors are compared once. Other columns are not read.
    """
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    lengths = rows.where("vector is not null").select(F.size("vector").alias("n")).distinct().orderBy("n").collect()
    found = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    for length in lengths:
        found = found.unionByName(_linked(rows.where(F.size("vector") == length["n"]), cosine))
    return _report(found)


def _linked(rows: DataFrame, cosine: float) -> DataFrame:
    """``(id, n_links, component_id)`` of ``rows(id, vector)``, all usable and of one length."""
    classes = cut(rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))

    total = classes.count()
    sample = classes.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()
    lists = int(min(MOST_LISTS, max(1, total**0.5 / 2)))
    trained = Quantiser.train(_units(sample.column(0).combine_chunks()), lists)
    quantiser = rows.sparkSession.sparkContext.broadcast(trained)

    placed = cut(
        classes.select("id", "copies", "vector").mapInArrow(_place(quantiser), "id long, copies long, vector array<double>, lists array<int>")
    )
    asked = placed.select("*", F.explode("lists").alias("list"))
    blocks = lambda rows: rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    member_blocks = blocks(placed.select(F.col("lists")[0].alias("list"))).withColumnRenamed("blocks", "member_blocks")
    sizes = F.broadcast(member_blocks.join(blocks(asked).withColumnRenamed("blocks", "query_blocks"), "list"))
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["list", "query_block", "member_block", "member", "id", "copies", "vector", "lists"]
    queries = asked.join(sizes, "list").select("*", every("member_blocks").alias("member_block"))
    queries = queries.withColumn("query_block", own("query_blocks")).withColumn("member", F.lit(False))
    members = placed.withColumn("list", F.col("lists")[0]).join(sizes, "list").select("*", every("query_blocks").alias("query_block"))
    members = members.withColumn("member_block", own("member_blocks")).withColumn("member", F.lit(True))
    found = cut(
        queries.select(columns)
        .unionByName(members.select(columns))
        .repartition("list", "query_block", "member_block")
        .sortWithinPartitions("list", "query_block", "member_block")
        .mapInArrow(_compare(quantiser, cosine), "id long, links long, root long")
    )
    groups = smallest_linked_id(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    per_class = (
        classes.join(links, "id", "left")
        .join(groups, "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    return rows.join(per_class, "vector").select("id", "n_links", "component_id")


def _report(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
