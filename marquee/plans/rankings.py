"""Catalogue rankings: top genre per decade, best title per year, most-credited actors.

Each ranking aggregates first (partial aggregation runs map-side, so a hot person
or title collapses to one row per task before any shuffle) and ranks the small
aggregated rows afterwards. The ``*_SQL`` constants state each result in plain SQL
over tables of the same names; the tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import format_line, release_decade
from marquee.functions.ranking import global_row_number, group_argmax, group_mode, top_k_per_group
from marquee.operators.credits import acting_credits, decade_genres, rated_titles, title_genres
from marquee.tables import Tables


def genre_counts(titles: DataFrame) -> DataFrame:
    """Number of (title, genre item) pairs per release decade and genre."""
    return decade_genres(titles).groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("titles"))


def top_genres(titles: DataFrame) -> DataFrame:
    """The most frequent genre per release decade; ties go to the smallest genre."""
    return group_mode(decade_genres(titles), ["decade"], "genre", "titles").select("decade", "genre", "titles")


def season_hits(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """The highest-rated title of each start year; ties go to the smallest tconst."""
    rated = rated_titles(titles, ratings).where(F.col("rating").isNotNull())
    return group_argmax(rated, ["year"], [F.desc("rating"), F.asc("tconst")]).select("year", "tconst", "title", "rating")


def appearance_counts(principals: DataFrame) -> DataFrame:
    """Acting-credit rows per person id, whether or not the person is known."""
    return acting_credits(principals).groupBy("nconst").agg(F.count(F.lit(1)).alias("appearances"))


def named_appearances(principals: DataFrame, people: DataFrame) -> DataFrame:
    """Appearance counts of people present in the people table, with their name.

    Counting happens before the join, so the join sees one row per person.
    """
    names = people.select("nconst", F.col("primaryName").alias("name"))
    return appearance_counts(principals).join(names, "nconst")


def top_actors(principals: DataFrame, people: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` named people with the most acting credits, ranked from 1.

    ``orderBy().limit()`` plans a ``TakeOrderedAndProject``: each task keeps its own
    top ``n`` and only those reach the final merge.
    """
    order = [F.desc("appearances"), F.asc("nconst")]
    top = named_appearances(principals, people).orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one window is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "nconst", "name", "appearances")


def actor_ranking(principals: DataFrame, people: DataFrame) -> DataFrame:
    """Every named person with an acting credit, numbered 1..n by credits, then id."""
    ranked = global_row_number(
        named_appearances(principals, people), [F.desc("appearances"), F.asc("nconst")], "rank"
    )
    return ranked.select("rank", "nconst", "name", "appearances")


def top_actors_per_decade(
    principals: DataFrame, titles: DataFrame, people: DataFrame, n: int = 10
) -> DataFrame:
    """Per release decade, the ``n`` named people with the most acting credits on its titles."""
    decades = titles.where(F.col("startYear").isNotNull()).select(
        "tconst", release_decade("startYear").alias("decade")
    )
    credits = acting_credits(principals).select("tconst", "nconst").join(decades, "tconst")
    counts = credits.groupBy("decade", "nconst").agg(F.count(F.lit(1)).alias("credits"))
    named = counts.join(people.select("nconst", F.col("primaryName").alias("name")), "nconst")
    best = top_k_per_group(named, ["decade"], [F.desc("credits"), F.asc("nconst")], n)
    return best.select("decade", F.col("rank").cast("int").alias("rank"), "nconst", "name", "credits")


def ranking_lines(titles: DataFrame, ratings: DataFrame, principals: DataFrame, people: DataFrame) -> DataFrame:
    """The three rankings as labelled text lines: section, position, line."""
    genres = top_genres(titles)
    # One row per decade and per year: small by construction, so each section is
    # numbered in a single window.
    genre_lines = genres.withColumn("position", F.row_number().over(Window.orderBy("decade"))).select(
        F.lit("top_genres").alias("section"),
        "position",
        format_line("\tDecade: %s, Genre: %s", "decade", "genre").alias("line"),
    )
    hits = season_hits(titles, ratings)
    hit_lines = hits.withColumn("position", F.row_number().over(Window.orderBy("year"))).select(
        F.lit("season_hits").alias("section"),
        "position",
        format_line("\tYear: %s, Title: %s, Rating: %s", "year", "title", "rating").alias("line"),
    )
    actor_lines = top_actors(principals, people).select(
        F.lit("top_actors").alias("section"),
        F.col("rank").alias("position"),
        format_line("\tActor: %s, Appearances: %s", "name", "appearances").alias("line"),
    )
    return (
        genre_lines.unionByName(hit_lines)
        .unionByName(actor_lines)
        .select("section", F.col("position").cast("int").alias("position"), "line")
    )


def write_ranking_report(lines: DataFrame, path: str) -> int:
    """Write the report lines as text, section by section in position order.

    Each run writes one new file set (a new version under ``path``); the lines are
    few (one per decade, year and top actor), so they go to a single sorted file.
    """
    from marquee.sources.store import VersionedTable

    ordered = lines.repartition(1).sortWithinPartitions(
        F.when(F.col("section") == "top_genres", 0).when(F.col("section") == "season_hits", 1).otherwise(2),
        "position",
    )
    return VersionedTable(lines.sparkSession, path).write(ordered.select("line"), fmt="text")


# Entry points over a folder of tables.


def run_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    return genre_counts(Tables(spark, folder).title_basics)


def run_top_genres(spark: SparkSession, folder: str) -> DataFrame:
    return top_genres(Tables(spark, folder).title_basics)


def run_title_genres(spark: SparkSession, folder: str) -> DataFrame:
    return title_genres(Tables(spark, folder).title_basics)


def run_rated_titles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rated_titles(t.title_basics, t.title_ratings)


def run_season_hits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return season_hits(t.title_basics, t.title_ratings)


def run_appearance_counts(spark: SparkSession, folder: str) -> DataFrame:
    return appearance_counts(Tables(spark, folder).title_principals)


def run_top_actors(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_actors(t.title_principals, t.name_basics)


def run_actor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return actor_ranking(t.title_principals, t.name_basics)


def run_top_actors_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_actors_per_decade(t.title_principals, t.title_basics, t.name_basics)


def run_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three rankings, write them as text under the store root, return the lines."""
    from marquee.session import store_root
    from marquee.sources.store import stable_name

    t = Tables(spark, folder)
    lines = ranking_lines(t.title_basics, t.title_ratings, t.title_principals, t.name_basics)
    out = f"{store_root(spark)}/ranking_report/{stable_name(folder)}"
    write_ranking_report(lines, out)
    return lines


DECADE_SQL = "CAST({y} - (({y} % 10) + 10) % 10 AS SMALLINT)"

GENRE_COUNTS_SQL = f"""
WITH g AS (
  SELECT {DECADE_SQL.format(y='startYear')} AS decade, unnest(genres) AS genre
  FROM title_basics WHERE startYear IS NOT NULL AND genres IS NOT NULL
)
SELECT decade, genre, count(*) AS titles FROM g WHERE genre IS NOT NULL GROUP BY decade, genre
"""

TOP_GENRES_SQL = f"""
WITH c AS ({GENRE_COUNTS_SQL})
SELECT decade, genre, titles FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY titles DESC, genre) AS rn FROM c
) WHERE rn = 1
"""

TITLE_GENRES_SQL = """
SELECT tconst, startYear, genre FROM (SELECT tconst, startYear, unnest(genres) AS genre FROM title_basics)
WHERE genre IS NOT NULL
"""

RATED_TITLES_SQL = """
SELECT t.tconst, t.startYear AS year, t.primaryTitle AS title, r.averageRating AS rating, r.numVotes AS votes
FROM title_basics t JOIN title_ratings r ON t.tconst = r.tconst WHERE t.startYear IS NOT NULL
"""

SEASON_HITS_SQL = f"""
SELECT year, tconst, title, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY rating DESC, tconst) AS rn
  FROM ({RATED_TITLES_SQL}) WHERE rating IS NOT NULL
) WHERE rn = 1
"""

APPEARANCE_COUNTS_SQL = """
SELECT nconst, count(*) AS appearances FROM title_principals
WHERE category IN ('actor', 'actress') GROUP BY nconst
"""

ACTOR_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY a.appearances DESC, a.nconst) AS INTEGER) AS rank,
       a.nconst, n.primaryName AS name, a.appearances
FROM ({APPEARANCE_COUNTS_SQL}) a JOIN name_basics n ON a.nconst = n.nconst
"""

TOP_ACTORS_SQL = f"SELECT * FROM ({ACTOR_RANKING_SQL}) WHERE rank <= 10"

TOP_ACTORS_PER_DECADE_SQL = f"""
WITH c AS (
  SELECT {DECADE_SQL.format(y='t.startYear')} AS decade, p.nconst, count(*) AS credits
  FROM title_principals p JOIN title_basics t ON p.tconst = t.tconst
  WHERE p.category IN ('actor', 'actress') AND t.startYear IS NOT NULL
  GROUP BY 1, 2
)
SELECT decade, rank, nconst, name, credits FROM (
  SELECT c.decade, CAST(row_number() OVER (PARTITION BY c.decade ORDER BY c.credits DESC, c.nconst) AS INTEGER) AS rank,
         c.nconst, n.primaryName AS name, c.credits
  FROM c JOIN name_basics n ON c.nconst = n.nconst
) WHERE rank <= 10
"""
