"""Ranking helpers: per-group top-k, per-group argmax and a distributed global rank.

Per-group top-k filters on the bare ``row_number() <= k`` so the optimizer plans a
``WindowGroupLimit``: each map task keeps only its k best rows per group before the
shuffle, so a hot group never ships more than ``k`` rows from any task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_cols`` order, numbered from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def group_argmax(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column]) -> DataFrame:
    """The first row of each group in ``order_cols`` order (a total order breaks ties)."""
    return top_k_per_group(df, group_cols, order_cols, 1, "_argmax_rank").drop("_argmax_rank")


def group_mode(df: DataFrame, group_cols: Sequence[str], value: str, count_name: str = "count") -> DataFrame:
    """The most frequent ``value`` per group with its count; ties go to the smallest value.

    Counting is a partial aggregation, so a frequent value collapses map-side; only
    the per-(group, value) counts reach the ranking step.
    """
    counts = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias(count_name))
    return group_argmax(counts, group_cols, [F.desc(count_name), F.asc(value)])


def collect_in_rank_order(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_col: str,
    value: str | Column,
    out_col: str,
) -> DataFrame:
    """One row per group with the values as a list ordered by ``rank_col``.

    ``collect_list`` promises no order, so (rank, value) pairs are collected and sorted.
    Callers bound the group size first (top-k), so the list is small.
    """
    v = F.col(value) if isinstance(value, str) else value
    pairs = F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), v.alias("v"))))
    return df.groupBy(*group_cols).agg(F.transform(pairs, lambda p: p["v"]).alias(out_col))


def global_row_number(
    df: DataFrame,
    order_cols: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Number every row 1..n in ``order_cols`` order without moving all rows to one task.

    The rows are range-partitioned and sorted, then checkpointed so each partition's
    content is fixed. A row's number is its position inside its partition plus the
    row count of all earlier partitions; the offsets table has one row per partition.
    ``order_cols`` must be a total order (end with a unique key) for stable numbers.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    mask = (1 << 33) - 1
    with_id = ranged.withColumn("_mid", F.monotonically_increasing_id())
    with_id = with_id.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(mask))
    )
    counts = with_id.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # One row per partition: a size bound that does not grow with the data.
    numbered = with_id.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1).cast("int")).drop(
        "_mid", "_part", "_pos", "_off"
    )
