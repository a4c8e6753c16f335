"""Connected groups of linked ids, as distributed joins and aggregates.

Every round links each id to the smallest id it knows and drops links that became
redundant, so groups turn into stars around their smallest id. The number of
links never grows, a hub with very many links is spread by the partial aggregate
and by adaptive skew joins, and each round is written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

ONE_TASK = 100_000
"""Links, 16 bytes each, that are not worth spreading: their rounds then shuffle nothing."""


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the written copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def smallest_linked_id(links: DataFrame) -> DataFrame:
    """``links(a, b)`` of integer ids to one ``(id, component_id)`` row per linked id.

    ``component_id`` is the smallest id reachable, the id itself included. Links
    of an id with itself, repeated links and nulls add nothing.
    """
    edges = cut(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    few = edges.count() <= ONE_TASK
    row = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    end = lambda c, links: F.struct(F.col(c).alias("id"), F.lit(links).alias("links"))
    while True:
        if few:
            edges = edges.coalesce(1)
        # A group is a star once every id points at one other, which points at none.
        ends = edges.select(F.inline(F.array(end("a", 1), end("b", 0)))).groupBy("id")
        if ends.agg(F.sum("links").alias("links"), F.min("links").alias("least")).where("links > least").isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            )
        # Larger neighbours move to the smallest neighbour ...
        both = edges.select(F.inline(F.array(row("a", "b"), row("b", "a"))))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = moved.where("a != b").distinct()
        # ... then each id and its smaller neighbours move to the smallest of those.
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(low, "a").select(F.inline(F.array(row("a", "low"), row("b", "low"))))
        edges = cut(joined.where("a != b").distinct())
