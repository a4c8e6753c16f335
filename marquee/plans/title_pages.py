"""Title pages: facts, rating, actors and directors of every title.

Credits shrink to one row per title, role and person before names are joined, and
only those rows meet in a title's lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import store_root
from marquee.sources.store import VersionedTable, stable_name
from marquee.tables import Tables

ROLES = {"actor": "actor", "actress": "actor", "director": "director"}


def credited_people(principals: DataFrame, people: DataFrame) -> DataFrame:
    """Per title, the known people who act in it and those who direct it, in credit order.

    Columns ``tconst``, ``actor`` and ``director``: lists of ``(ordering, nconst, name)``,
    each person once, at the smallest ordering of their credits in that role.
    """
    category = F.col("category")
    role = F.coalesce(*[F.when(category == name, F.lit(role)) for name, role in ROLES.items()])
    credits = (
        principals.where(category.isin(*ROLES))
        .groupBy("tconst", "nconst", role.alias("role"))
        .agg(F.min("ordering").alias("ordering"))
    )
    names = people.groupBy("nconst").agg(F.min("primaryName").alias("name"))

    def listed(role: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("role") == role, F.struct("ordering", "nconst", "name")))).alias(role)

    return credits.join(names, "nconst").groupBy("tconst").agg(listed("actor"), listed("director"))


def title_pages(titles: DataFrame, ratings: DataFrame, principals: DataFrame, people: DataFrame) -> DataFrame:
    """One page per row of ``titles``.

    ``actor_ids`` and ``actors`` match by position, as do ``director_ids`` and
    ``directors``; a person without a name is a null item. Lists are empty, not null,
    if a title has no such people. A title without a rating has null ``rating`` and ``votes``.
    """
    pages = titles.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left").join(
        credited_people(principals, people), "tconst", "left"
    )

    def field(role: str, name: str) -> Column:
        return F.coalesce(F.transform(role, lambda person: person[name]), F.array().cast("array<string>"))

    return pages.select(
        "tconst",
        F.col("primaryTitle").alias("title"),
        "titleType",
        F.col("startYear").alias("year"),
        "genres",
        F.col("averageRating").alias("rating"),
        F.col("numVotes").alias("votes"),
        field("actor", "nconst").alias("actor_ids"),
        field("actor", "name").alias("actors"),
        field("director", "nconst").alias("director_ids"),
        field("director", "name").alias("directors"),
    )


def run_title_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build every title's page and store them, sorted for lookups by id."""
    t = Tables(spark, folder)
    table = VersionedTable(spark, f"{store_root(spark)}/title_pages/{stable_name(folder)}")
    table.write(title_pages(t.title_basics, t.title_ratings, t.title_principals, t.name_basics), sort_by="tconst")
    return table.read()


TITLE_PAGES_SQL = """
WITH credits AS (
  SELECT tconst, nconst, CASE WHEN category = 'director' THEN 'director' ELSE 'actor' END AS role,
         min(ordering) AS ordering
  FROM title_principals WHERE category IN ('actor', 'actress', 'director') GROUP BY ALL
), named AS (
  SELECT c.*, n.primaryName AS name FROM credits c JOIN name_basics n USING (nconst)
), lists AS (
  SELECT tconst,
         list(nconst ORDER BY ordering) FILTER (role = 'actor') AS actor_ids,
         list(name ORDER BY ordering) FILTER (role = 'actor') AS actors,
         list(nconst ORDER BY ordering) FILTER (role = 'director') AS director_ids,
         list(name ORDER BY ordering) FILTER (role = 'director') AS directors
  FROM named GROUP BY tconst
)
SELECT tconst, primaryTitle AS title, titleType, startYear AS year, genres, averageRating AS rating, numVotes AS votes,
       coalesce(actor_ids, []) AS actor_ids, coalesce(actors, []) AS actors,
       coalesce(director_ids, []) AS director_ids, coalesce(directors, []) AS directors
FROM title_basics LEFT JOIN title_ratings USING (tconst) LEFT JOIN lists USING (tconst)
"""
