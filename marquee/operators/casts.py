"""Pairs of people who share a title, spread evenly however many there are.

Casts are few bytes but very many pairs, so adaptive execution, which looks at bytes,
would leave too many pairs to one task. The number of tasks therefore follows from the
number of pairs here. Large casts are also cut into blocks of people, and each pair of
blocks is a join key of its own.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

BLOCK_CREDITS = 500
PAIRS_PER_TASK = 2_000_000
"""Pairs of credits, some 100 bytes each in memory where they are told apart."""
BROADCAST_TITLES = 100_000
"""Large titles up to this number are broadcast (a few MB); more are joined by shuffle."""


class Casts(NamedTuple):
    """Tasks that the pairs of all casts need (1 if they are few), and credits of the largest cast."""

    tasks: int
    largest: int

    def deal(self, pairs: DataFrame, *keys: str) -> DataFrame:
        """``pairs`` dealt out by ``keys``, to be grouped by them in tasks of bounded size.

        Few pairs repeat, so gathering them before the shuffle would only take memory.
        """
        return pairs.repartition(self.tasks, *keys) if self.tasks > 1 else pairs


def measure_casts(principals: DataFrame) -> Casts:
    """Count the credits of every title, to see how many pairs they make."""
    credits = principals.where("tconst is not null").groupBy("tconst").agg(F.count("*").cast("double").alias("n"))
    pairs, largest = credits.agg(F.sum(F.col("n") * F.col("n")), F.max("n")).first()
    tasks = ceil((pairs or 0) / PAIRS_PER_TASK)
    if tasks > 1:
        tasks = max(tasks, int(principals.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return Casts(max(tasks, 1), int(largest or 0))


def _large_casts(principals: DataFrame) -> DataFrame:
    """Titles with more than one block of credits: tconst, blocks."""
    checkpoint_dir(principals.sparkSession)
    large = (
        principals.groupBy("tconst")
        .agg(F.ceil(F.count("*") / BLOCK_CREDITS).alias("blocks"))
        .where("tconst is not null and blocks > 1")
        .checkpoint()
    )
    return F.broadcast(large) if large.count() <= BROADCAST_TITLES else large


def _block_tasks(principals: DataFrame, casts: Casts) -> int:
    return max(casts.tasks, int(principals.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _in_blocks(people: DataFrame, large: DataFrame, person: str, own: str, other: str) -> DataFrame:
    blocks = F.coalesce("blocks", F.lit(1).cast("bigint"))
    return people.join(large, "tconst", "left").select(
        *people.columns,
        F.pmod(F.xxhash64(person), blocks).alias(own),
        F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias(other),
    )


def _dealt_by_title(
    left: DataFrame, right: DataFrame, left_id: str, right_id: str, principals: DataFrame, casts: Casts
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides dealt out for their join, and its keys: tconst, and blocks of people if a cast is large."""
    if casts.largest <= BLOCK_CREDITS:
        return casts.deal(left, "tconst"), casts.deal(right, "tconst"), ["tconst"]
    large = _large_casts(principals)
    # A stated number of partitions keeps adaptive execution from merging the blocks again.
    keys, tasks = ["tconst", "left_block", "right_block"], _block_tasks(principals, casts)
    a = _in_blocks(left, large, left_id, "left_block", "right_block").repartition(tasks, *keys)
    b = _in_blocks(right, large, right_id, "right_block", "left_block").repartition(tasks, *keys)
    return a, b, keys


def pair_by_title(
    left: DataFrame, right: DataFrame, left_id: str, right_id: str, principals: DataFrame, casts: Casts | None = None
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on tconst, both drawn from the credits ``principals``.

    ``left_id`` and ``right_id`` name each side's person column. The columns and rows are
    those of the plain join, which runs as it is when there are few pairs and no title has a
    large cast. ``casts`` is what :func:`measure_casts` found, if the caller has it.
    """
    a, b, keys = _dealt_by_title(left, right, left_id, right_id, principals, casts or measure_casts(principals))
    return a.join(b, keys).drop("left_block", "right_block")


def partners_by_title(
    left: DataFrame, right: DataFrame | None, left_id: str, right_id: str, principals: DataFrame, casts: Casts
) -> DataFrame:
    """Each person of a title once, as (tconst, ``left_id``), with the title's right side as a list, ``partners``.

    A person of a large cast comes once per block of it, so moving the result on repeats
    nobody for each of their partners. Without ``right``, the rows of ``left`` hold both sides:
    ``left_id`` and ``right_id`` are columns of it, null where a credit has no part in a side.
    Such credits are moved once instead of once per side.
    """
    if right is None:
        both = left.select("tconst", F.col(left_id).alias("_left"), F.col(right_id).alias("_right"))
    else:
        partner = F.struct(*[c for c in right.columns if c != "tconst"]).alias("_right")
        both = left.select("tconst", F.col(left_id).alias("_left")).unionByName(
            right.where(F.col(right_id).isNotNull()).select("tconst", partner), allowMissingColumns=True
        )
    keys = ["tconst"]
    if casts.largest > BLOCK_CREDITS:
        keys = ["tconst", "_left_block", "_right_block"]
        count = F.coalesce("blocks", F.lit(1).cast("bigint"))
        every = F.sequence(F.lit(0).cast("bigint"), count - 1)
        own = {side: F.pmod(F.xxhash64(side), count) for side in ("_left", "_right")}

        def part(left_block: Column, right_block: Column, *sides: str) -> Column:
            kept = [(F.col(c) if c in sides else F.when(F.lit(False), F.col(c))).alias(c) for c in own]
            return F.struct(left_block.alias("_left_block"), right_block.alias("_right_block"), *kept)

        zero = F.lit(0).cast("bigint")
        parts = F.when(count == 1, F.array(part(zero, zero, *own))).otherwise(
            F.concat(
                F.transform(every, lambda other: part(own["_left"], other, "_left")),
                F.transform(every, lambda other: part(other, own["_right"], "_right")),
            )
        )
        both = both.join(_large_casts(principals), "tconst", "left").select("tconst", F.inline(parts))
    both = both.where("tconst is not null and (_left is not null or _right is not null)")
    if len(keys) > 1:
        # A stated number of partitions keeps adaptive execution from merging the blocks again.
        both = both.repartition(_block_tasks(principals, casts), *keys)
    else:
        both = casts.deal(both, "tconst")
    met = both.groupBy(*keys).agg(F.collect_set("_left").alias("_people"), F.collect_list("_right").alias("partners"))
    return met.where(F.size("partners") > 0).select("tconst", F.explode("_people").alias(left_id), "partners")
