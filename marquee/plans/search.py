"""Search pages by name: an index from words to the ids of titles and people.

Users type without accents and in any case, so both the index and the search fold
their texts alike. The index is stored sorted by word, with a bloom filter on it: a search
reads the few row groups that may hold its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import store_root
from marquee.sources.store import VersionedTable, stable_name
from marquee.tables import Tables

# Letters of any alphabet, marks and decimal digits; all else separates words.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def fold(text: Column) -> Column:
    """``text`` in lower case and without accents; letters that do not decompose stay."""
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    canonical = F.lit(False)
    bare = F.regexp_replace(F.java_method(normalizer, F.lit("decompose"), text, canonical), r"\p{Mn}+", "")
    composed = F.java_method(normalizer, F.lit("compose"), bare, canonical)
    # Most texts are plain ASCII, which has nothing to decompose.
    return F.lower(F.when(text.rlike(r"[^\x00-\x7F]"), composed).otherwise(text))


def words(text: Column) -> Column:
    """The folded words of a text; none for a null."""
    return F.coalesce(F.regexp_extract_all(fold(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def search_index(titles: DataFrame, people: DataFrame) -> DataFrame:
    """One row per ``word``, ``kind`` ('title' or 'person') and ``id`` that has it in a name."""

    def entries(rows: DataFrame, kind: str, key: str, names: list[str]) -> DataFrame:
        # Repeats within a row go before the shuffle.
        found = F.array_distinct(F.concat(*[words(F.col(name)) for name in names]))
        return rows.select(F.explode(found).alias("word"), F.lit(kind).alias("kind"), F.col(key).alias("id"))

    both = entries(titles, "title", "tconst", ["primaryTitle", "originalTitle"]).unionByName(
        entries(people, "person", "nconst", ["primaryName"])
    )
    return both.distinct()


def find_pages(index: DataFrame, text: str) -> DataFrame:
    """``kind`` and ``id`` of the pages whose names hold every word of ``text``; none without a word."""
    spark = index.sparkSession
    wanted = spark.range(1).select(F.array_distinct(words(F.lit(text))).alias("words")).first().words
    hits = index.where(F.col("word").isin(wanted)).groupBy("kind", "id").agg(F.count_distinct("word").alias("hits"))
    return hits.where(F.col("hits") == len(wanted)).select("kind", "id")


def store_index(index: DataFrame, path: str) -> DataFrame:
    """Write the index as the newest version of the table at ``path``; return it as read back."""
    table = VersionedTable(index.sparkSession, path)
    # A range of words per file: even a word that every third title has is split by id.
    table.write(index.repartitionByRange("word", "id"), sort_by="word")
    return table.read()


def run_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the folder's titles and people, and store the index."""
    t = Tables(spark, folder)
    return store_index(search_index(t.title_basics, t.name_basics), f"{store_root(spark)}/search/{stable_name(folder)}")
