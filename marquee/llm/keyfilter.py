"""A fixed-size membership filter for 64-bit keys, built by Spark and read by numpy.

It lets a second scan of a large table keep only rows that take part in something
the first scan found, without shuffling the table. A key that was added always
passes; another key passes by chance in proportion to how full the filter is, so
callers treat a pass as "maybe" and lose nothing. Size: 2**26 bits (8 MB),
whatever the number of keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


WORD_BITS = 20


class KeyFilter:
    """Answers whether keys may have been added."""

    def __init__(self, words: Broadcast):
        self.words = words

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64)
        slot = self.words.value[(keys >> np.uint64(64 - WORD_BITS)).astype(np.int64)]
        return (slot >> (keys & np.uint64(63))) & np.uint64(1) == 1


def build_filter(keys: DataFrame, column: str) -> KeyFilter:
    """Filter holding every non-null key of ``column``, well-mixed 64-bit hashes.

    Bits are or-ed together in the map tasks first; at most 2**20 rows of 12 bytes
    reach the driver for any input.
    """
    word = F.shiftrightunsigned(column, 64 - WORD_BITS).cast("int")
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    packed = keys.where(F.col(column).isNotNull()).groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(1 << WORD_BITS, np.uint64)
    words[packed.column("word").to_numpy()] = packed.column("bits").to_numpy().view(np.uint64)
    return KeyFilter(keys.sparkSession.sparkContext.broadcast(words))




def split_by_id(rows: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` that are surely not among ``ids`` (both have ``column``), and those that may be.

    Only the second part needs a join, so the bulk of a large table stays where it is.
    """
    wanted = build_filter(ids.select(F.xxhash64(column).alias("key")), "key")

    @F.pandas_udf("boolean")
    def maybe(keys: pd.Series) -> pd.Series:
        return pd.Series(wanted.may_hold(keys.to_numpy()))

    found = maybe(F.xxhash64(column))
    return rows.where(~found), rows.where(found)


def drop_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``rows`` without those whose ``column`` is among ``ids``."""
    clear, suspects = split_by_id(rows, ids, column)
    return clear.unionByName(suspects.join(ids, column, "left_anti"))
