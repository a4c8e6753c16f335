"""Dealing documents into shards of bounded size by extendible hashing.

Each document has a hash. A directory, indexed by the leading bits of the hash, names
the shard of every prefix. Splitting starts from one shard for all and goes on with
the next bit only where a shard is over the limit, so a shard is one prefix of the
hash and splitting it later moves no document of any other shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import cut

HASH_BITS = 62
LIMIT = 4 << 20


def _prefix(bits) -> F.Column:
    """The leading ``bits`` of the document's hash; 0 for no bits."""
    bits = bits if isinstance(bits, F.Column) else F.lit(bits)
    return F.call_function("shiftright", F.col("hash"), (F.lit(HASH_BITS) - bits).cast("int"))


def shard_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit_bytes: int = LIMIT,
) -> DataFrame:
    """Assign every document to a shard of at most ``limit_bytes`` of UTF-8 text.

    Returns ``doc_id``, ``n_bytes``, ``shard`` (the hash prefix as a string of bits,
    empty if one shard holds all), ``depth`` (its length), ``shard_bytes`` and
    ``oversized``: true only for a shard that no bit can split, which is a single
    document over the limit or rows that repeat one id. Null texts count 0 bytes,
    null ids share a hash. Other columns are not read.
    """
    rows = documents.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr(f"shiftrightunsigned(xxhash64(`{id_column}`), {64 - HASH_BITS})").alias("hash"),
    )
    rows = cut(rows)
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    # Sizes by a prefix a few bits longer than needed on average: the rest works on those sums.
    fine = min(HASH_BITS, max(0, int(total // limit_bytes).bit_length() + 4))
    cells = cut(rows.groupBy(_prefix(fine).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")))
    leaves, depth = None, 0
    while True:
        if depth > fine:
            # A cell is over the limit by itself: go on with its own documents.
            cells = cut(
                rows.join(cells.select(F.col("cell").alias("above")), _prefix(fine) == F.col("above"), "left_semi")
                .groupBy(_prefix(min(HASH_BITS, fine + 8)).alias("cell"))
                .agg(F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
            )
            fine = min(HASH_BITS, fine + 8)
        shift = fine - depth
        sums = cells.groupBy(F.expr(f"shiftright(cell, {shift})").alias("prefix")).agg(
            F.sum("n_bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high")
        )
        done = F.col("shard_bytes") <= limit_bytes
        done = done | (F.col("low") == F.col("high"))
        sums = cut(sums.withColumn("done", done).withColumn("depth", F.lit(depth)))
        found = sums.where("done").select("prefix", "depth", "shard_bytes")
        leaves = found if leaves is None else leaves.unionByName(found)
        open_prefixes = sums.where("not done").select("prefix")
        if open_prefixes.isEmpty():
            break
        cells = cells.join(open_prefixes, F.expr(f"shiftright(cell, {shift})") == F.col("prefix"), "left_semi")
        depth += 1
    directory = cut(leaves)
    levels = [r.depth for r in directory.select("depth").distinct().collect()]
    candidates = F.explode(F.array(*[F.lit(d) for d in sorted(levels)])) if levels else F.lit(0)
    return (
        rows.withColumn("depth", candidates)
        .withColumn("prefix", _prefix(F.col("depth")))
        .join(directory, ["depth", "prefix"])
        .select(
            "doc_id",
            "n_bytes",
            F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')")).alias("shard"),
            "depth",
            "shard_bytes",
            (F.col("shard_bytes") > limit_bytes).alias("oversized"),
        )
    )
