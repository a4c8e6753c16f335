"""k-means over whole-number vectors, with a search that drops far centroids early.

Vectors and centroids go through the Walsh-Hadamard transform. It keeps squared
distances up to a fixed factor, needs no fractions, and its first coefficients
describe a vector coarsely, later ones in ever finer detail. Coefficient differences
are added up from coarse to fine; a centroid whose sum already exceeds the whole
distance to another one is out. Centroids that stay get all coefficients, so
every assignment is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import cut

DIMENSIONS = 64
SCALE = 64
"""A component ``x`` becomes the whole number ``floor(SCALE * x)``."""
LARGEST = 1 << 26
"""Vectors with a component of this size or more have no exact 64-bit distances."""
FAST = 1 << 21
"""Below this size, sums of squared coefficients fit 64 bits too; above, Python's integers are used."""
STEPS = [0, 4, 8, 16, 32, 64]
ROWS_AT_ONCE = 4096


def hadamard() -> np.ndarray:
    """The transform's matrix of 1 and -1, rows ordered from no sign change to the most."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < DIMENSIONS:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1))]


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, coarse to fine."""
    if vectors.dtype == object:
        return vectors.dot(hadamard().T.astype(object))
    # Products and sums stay far below 2**53, so floating point gives exact integers, faster.
    return (vectors.astype(np.float64) @ hadamard().T.astype(np.float64)).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smaller) and the squared distance."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) >= FAST:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    fine, marks = transform(vectors), transform(centroids)
    rows = np.arange(len(fine))
    sums = np.zeros((len(fine), len(marks)), fine.dtype)
    alive = np.ones(sums.shape, bool)
    for start, stop in zip(STEPS, STEPS[1:]):
        row, mark = np.nonzero(alive)
        sums[row, mark] += ((fine[row, start:stop] - marks[mark, start:stop]) ** 2).sum(axis=1)
        if start == 0:
            # The whole distance to the closest centroid so far bounds all others.
            leader = sums.argmin(axis=1)
            bound = ((fine - marks[leader]) ** 2).sum(axis=1)
        alive &= sums <= bound[:, None]
    left = np.where(alive, sums, bound[:, None] + 1)
    best = left.argmin(axis=1)
    return best, left[rows, best] // DIMENSIONS


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors of a list column, and these as whole numbers."""
    sizes = np.asarray(column.value_lengths().fill_null(0))
    at = np.flatnonzero(sizes == DIMENSIONS)
    values = column.take(pa.array(at)).flatten()
    # Nulls become not-a-number here, which is left out with the other non-finite values.
    x = values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, DIMENSIONS)
    scaled = np.floor(x * SCALE)
    fits = (np.abs(scaled) < LARGEST).all(axis=1)
    return at[fits], scaled[fits].astype(np.int64)


def per_batch(work: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], list], schema: pa.Schema):
    """A ``mapInArrow`` function that hands ``work`` the usable vectors, some thousand at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                at, vectors = whole_vectors(part.column("vector"))
                if len(at):
                    yield pa.RecordBatch.from_arrays(work(part, at, vectors), schema=schema)

    return run


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The usable vectors with the smallest hash of seed and id, in the order of their hashes."""
    schema = pa.schema([("id", pa.int64()), ("whole", pa.list_(pa.int64()))])

    def keep(batch: pa.RecordBatch, at: np.ndarray, vectors: np.ndarray) -> list:
        ids = batch.column("id").take(pa.array(at))
        digests = np.array([hashlib.sha256(f"{seed}:{i}".encode()).hexdigest() for i in ids.to_pylist()])
        # Only the best of a batch can be among the best of all.
        best = np.argsort(digests, kind="stable")[:clusters]
        return [ids.take(pa.array(best)), pa.array(list(vectors[best]), pa.list_(pa.int64()))]

    named = rows.where("id is not null").mapInArrow(per_batch(keep, schema), "id long, whole array<long>")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = named.orderBy(digest, "whole").limit(clusters).collect()
    return np.array([row.whole for row in chosen], np.int64).reshape(-1, DIMENSIONS)


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of the vectors nearest to it, if there are any."""
    schema = pa.schema([("cluster", pa.int32()), ("members", pa.int64()), ("total", pa.list_(pa.int64()))])

    def add_up(batch: pa.RecordBatch, at: np.ndarray, vectors: np.ndarray) -> list:
        cluster, _ = nearest(vectors, centroids)
        found, members = np.unique(cluster, return_counts=True)
        totals = [vectors[cluster == c].sum(axis=0) for c in found]
        return [pa.array(found, pa.int32()), pa.array(members, pa.int64()), pa.array(totals, pa.list_(pa.int64()))]

    parts = rows.mapInArrow(per_batch(add_up, schema), "cluster int, members long, total array<long>")
    # One row per cluster comes back, whatever the number of vectors.
    sums = parts.groupBy("cluster").agg(
        F.sum("members").alias("members"), F.array(*[F.sum(F.col("total")[i]) for i in range(DIMENSIONS)]).alias("total")
    )
    out = centroids.copy()
    for row in sums.collect():
        out[row.cluster] = [total // row.members for total in row.total]
    return out


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster vectors of 64 components around ``clusters`` centroids.

    Returns per vector ``vec_id``, ``cluster``, ``distance`` (squared, between the whole
    numbers that the components are floored to), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid``, the final one.

    Centroids start as vectors picked by a hash of their id, so a rerun gives the same
    clusters; with fewer vectors there are fewer clusters. A cluster that loses all its
    vectors keeps its centroid. Left out are vectors that are null, have another length,
    or hold a component that is null, not finite or over a million in size. Rows that share an id
    are vectors of their own; a row without id is clustered but starts no centroid.
    Integer ids only. Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    centroids = first_centroids(rows, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(rows, centroids)

    schema = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])

    def assign(batch: pa.RecordBatch, at: np.ndarray, vectors: np.ndarray) -> list:
        if not len(centroids):
            return [pa.array([], field.type) for field in schema]
        cluster, distance = nearest(vectors, centroids)
        return [batch.column("id").take(pa.array(at)), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]

    found = cut(rows.mapInArrow(per_batch(assign, schema), "vec_id long, cluster int, distance long"))
    inertia = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = found.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
