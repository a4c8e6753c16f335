"""A clean, consistent copy of the catalogue, in which every reference resolves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.ingest import catalogue_folder, in_one_table
from marquee.plans.quality import dedup_credits
from marquee.session import checkpoint_dir
from marquee.sources.store import VersionedTable
from marquee.tables import TABLE_OF_DATASET, TYPED_SCHEMAS, Tables


BROADCAST_IDS = 500_000
"""Unknown ids up to this number are sent to every task (some 30 MB); more are joined by a shuffle."""


def tidy_text(column: str) -> Column:
    """Text without white space at its ends and with single spaces inside; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(column, r"(?U)\s+", " ")), F.lit(""))


def clean_titles(titles: DataFrame) -> DataFrame:
    """Titles with tidy names, and null for an end before the start and for a runtime of 0."""
    return titles.withColumns(
        {
            "primaryTitle": tidy_text("primaryTitle"),
            "originalTitle": tidy_text("originalTitle"),
            "endYear": F.when(F.col("endYear") < F.col("startYear"), None).otherwise(F.col("endYear")),
            "runtimeMinutes": F.nullif("runtimeMinutes", F.lit(0).cast("smallint")),
        }
    )


def clean_people(people: DataFrame, titles: DataFrame) -> DataFrame:
    """People with tidy names, no death before birth, and known-for lists of existing titles only.

    Unknown titles are looked up once per distinct list, and only lists that have some are
    joined back, so no person's row meets the titles table.
    """
    items = people.select("knownForTitles").distinct().select("knownForTitles", F.explode("knownForTitles").alias("tconst"))
    unknown = items.where("tconst is not null").join(titles.select("tconst"), "tconst", "left_anti")
    unknown = unknown.groupBy("knownForTitles").agg(F.collect_set("tconst").alias("unknown"))
    gone = F.coalesce("unknown", F.array().cast("array<string>"))
    return people.join(unknown, "knownForTitles", "left").select(
        "nconst",
        tidy_text("primaryName").alias("primaryName"),
        "birthYear",
        F.when(F.col("deathYear") < F.col("birthYear"), None).otherwise(F.col("deathYear")).alias("deathYear"),
        "primaryProfession",
        F.filter("knownForTitles", lambda t: t.isNotNull() & ~F.array_contains(gone, t)).alias("knownForTitles"),
    )


def _unknown_ids(credits: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Ids under ``key`` that credits refer to in vain."""
    checkpoint_dir(credits.sparkSession)
    unknown = credits.select(key).distinct().join(known.select(key), key, "left_anti").where(F.col(key).isNotNull())
    unknown = unknown.withColumn(f"_no_{key}", F.lit(True)).checkpoint()
    return F.broadcast(unknown) if unknown.count() <= BROADCAST_IDS else unknown


def credits_with_missing(principals: DataFrame, titles: DataFrame, people: DataFrame) -> DataFrame:
    """Credits with what they refer to in vain as ``missing``: title, person, both or null.

    Only ids are shuffled to find the unknown ones, not whole credits, as long as those are few.
    """
    flagged = principals
    for key, known in (("tconst", titles), ("nconst", people)):
        flagged = flagged.join(_unknown_ids(principals, known, key), key, "left")
    no_title = F.col("tconst").isNull() | F.col("_no_tconst").isNotNull()
    no_person = F.col("nconst").isNull() | F.col("_no_nconst").isNotNull()
    missing = F.when(no_title & no_person, "both").when(no_title, "title").when(no_person, "person")
    return flagged.select(*principals.columns, missing.alias("missing"))


def clean_catalogue(
    titles: DataFrame, ratings: DataFrame, principals: DataFrame, people: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The four clean tables, and the ratings and credits that had to go.

    Ratings and credits of unknown titles go, as do credits of unknown people and repeated
    copies of a credit; a removed row says what is ``missing``: title, person or both. Cleaning
    the result again changes nothing.
    """
    credits = credits_with_missing(principals, titles, people)
    known = titles.select("tconst")
    clean = {
        "title.basics": clean_titles(titles),
        "title.ratings": ratings.join(known, "tconst", "left_semi"),
        "title.principals": dedup_credits(credits.where("missing is null")),
        "name.basics": clean_people(people, titles),
    }
    lost = ratings.join(known, "tconst", "left_anti").withColumn("missing", F.lit("title"))
    return clean, lost.unionByName(credits.where("missing is not null").distinct(), allowMissingColumns=True)


def run_clean_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean tables and, beside them, the removed rows; return the clean tables in one."""
    t = Tables(spark, folder)
    clean, removed = clean_catalogue(t.title_basics, t.title_ratings, t.title_principals, t.name_basics)
    path, stored = f"{catalogue_folder(spark, folder)}/clean", {}
    for dataset, rows in clean.items():
        table = VersionedTable(spark, f"{path}/{TABLE_OF_DATASET[dataset]}")
        table.write(rows)
        stored[dataset] = table.read(TYPED_SCHEMAS[dataset])
    VersionedTable(spark, f"{path}/removed").write(removed)
    return in_one_table(stored)


# Unicode white space is tab to carriage return, next line, and all separators.
CLEAN_CATALOGUE_SQL = r"""
WITH t AS (SELECT DISTINCT tconst FROM title_basics), n AS (SELECT DISTINCT nconst FROM name_basics),
b AS (
  SELECT 'title.basics' AS dataset, * REPLACE (
    nullif(trim(regexp_replace(primaryTitle, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' '), '') AS primaryTitle,
    nullif(trim(regexp_replace(originalTitle, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' '), '') AS originalTitle,
    CASE WHEN endYear < startYear THEN NULL ELSE endYear END AS endYear, nullif(runtimeMinutes, 0) AS runtimeMinutes)
  FROM title_basics
), r AS (SELECT 'title.ratings' AS dataset, * FROM title_ratings WHERE tconst IN (FROM t)),
c AS (
  SELECT DISTINCT 'title.principals' AS dataset, * FROM title_principals WHERE tconst IN (FROM t) AND nconst IN (FROM n)
), k AS (
  SELECT knownForTitles AS given, coalesce(list(item ORDER BY place) FILTER (WHERE item IN (FROM t)), []) AS kept
  FROM (SELECT knownForTitles, unnest(knownForTitles) AS item, generate_subscripts(knownForTitles, 1) AS place
        FROM (SELECT DISTINCT knownForTitles FROM name_basics)) GROUP BY knownForTitles
), p AS (
  SELECT 'name.basics' AS dataset, nconst, birthYear, primaryProfession,
    nullif(trim(regexp_replace(primaryName, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' '), '') AS primaryName,
    CASE WHEN deathYear < birthYear THEN NULL ELSE deathYear END AS deathYear,
    coalesce(k.kept, knownForTitles) AS knownForTitles
  FROM name_basics LEFT JOIN k ON k.given = knownForTitles
), a AS (FROM b UNION ALL BY NAME FROM r UNION ALL BY NAME FROM c UNION ALL BY NAME FROM p)
SELECT dataset, tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres,
  averageRating, numVotes, ordering, nconst, category, job, characters, primaryName, birthYear, deathYear,
  primaryProfession, knownForTitles
FROM a
"""
