"""Data quality: dangling references, rule breaks, repeats and namesakes.

Membership checks join against the distinct keys of the referenced table, so a
repeated key there never multiplies rows here. Every report is one plan; the
summary computes all its counts in a single pass over the credits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import has_acting_profession, is_acting_credit
from marquee.operators.credits import acting_credits, eligible_actor_rows
from marquee.session import store_root
from marquee.sources.store import VersionedTable, stable_name
from marquee.tables import Tables

# Java regular expressions with Unicode character classes, so "white space"
# covers non-ASCII spaces too.
_WS = r"(?U)\s"


def _flagged_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag, F.lit(True))


def with_missing(principals: DataFrame, titles: DataFrame, people: DataFrame) -> DataFrame:
    """Credits with what they refer to in vain as ``missing``: title, person, both or null."""
    t = _flagged_keys(titles, "tconst", "_t")
    p = _flagged_keys(people, "nconst", "_p")
    joined = principals.join(t, "tconst", "left").join(p, "nconst", "left")
    missing = (
        F.when(F.col("_t").isNull() & F.col("_p").isNull(), F.lit("both"))
        .when(F.col("_t").isNull(), F.lit("title"))
        .when(F.col("_p").isNull(), F.lit("person"))
    )
    return joined.select(*principals.columns, missing.alias("missing"))


def orphan_credits(principals: DataFrame, titles: DataFrame, people: DataFrame) -> DataFrame:
    """Credit rows whose title or person does not exist; missing = title, person or both."""
    credits = principals.select("tconst", "ordering", "nconst")
    return with_missing(credits, titles, people).where(F.col("missing").isNotNull())


def orphan_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Ratings rows whose title does not exist, unchanged."""
    return ratings.join(titles.select("tconst"), "tconst", "left_anti").select("tconst", "averageRating", "numVotes")


def known_for_orphans(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct (nconst, tconst) known-for references that name no title."""
    refs = people.select("nconst", F.explode("knownForTitles").alias("tconst")).where(F.col("tconst").isNotNull())
    return refs.distinct().join(titles.select("tconst"), "tconst", "left_anti").select("nconst", "tconst")


def profession_mismatch(principals: DataFrame, people: DataFrame) -> DataFrame:
    """People with acting credits but no acting profession listed."""
    counts = acting_credits(principals).groupBy("nconst").agg(F.count(F.lit(1)).alias("acting_credits"))
    non_actors = people.where(~has_acting_profession("primaryProfession")).select(
        "nconst", F.col("primaryName").alias("name")
    )
    return non_actors.join(counts, "nconst").select("nconst", "name", "acting_credits")


def namesake_groups(people: DataFrame) -> DataFrame:
    """Groups of eligible actors sharing exactly the same name and birth year."""
    named = eligible_actor_rows(people).where(F.col("primaryName").isNotNull())
    groups = named.groupBy(F.col("primaryName").alias("name"), "birthYear").agg(
        F.count(F.lit(1)).alias("people"), F.sort_array(F.collect_list("nconst")).alias("ids")
    )
    return groups.where(F.col("people") >= 2)


def normalised_title(title: str | Column) -> Column:
    """Title with outer white space removed, inner runs made one space, lower-cased."""
    c = F.col(title) if isinstance(title, str) else title
    squeezed = F.regexp_replace(F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", ""), rf"{_WS}+", " ")
    return F.lower(squeezed)


def duplicate_title_candidates(titles: DataFrame) -> DataFrame:
    """Titles sharing normalised title, start year and type (episodes excluded)."""
    cand = titles.where(
        F.col("primaryTitle").isNotNull()
        & F.col("startYear").isNotNull()
        & F.col("titleType").isNotNull()
        & (F.col("titleType") != "tvEpisode")
    ).select(normalised_title("primaryTitle").alias("norm"), "startYear", "titleType", "tconst")
    groups = cand.groupBy("norm", "startYear", "titleType").agg(
        F.count(F.lit(1)).alias("titles"), F.sort_array(F.collect_list("tconst")).alias("tconsts")
    )
    return groups.where(F.col("titles") >= 2).select("norm", "startYear", "titleType", "titles", "tconsts")


def _blank(c: str) -> Column:
    return F.col(c).isNull() | F.col(c).rlike(rf"^{_WS}*$")


def _untrimmed(c: str) -> Column:
    return F.col(c).rlike(rf"^{_WS}|{_WS}$") | F.col(c).contains("  ")


def validate_titles(titles: DataFrame, people: DataFrame) -> DataFrame:
    """One row per (kind, id, problem) for every rule a title or person breaks."""
    title_rules = {
        "end_before_start": F.col("endYear") < F.col("startYear"),
        "zero_runtime": F.col("runtimeMinutes") == 0,
        "missing_title": _blank("primaryTitle"),
        "untrimmed_title": _untrimmed("primaryTitle"),
    }
    person_rules = {
        "death_before_birth": F.col("deathYear") < F.col("birthYear"),
        "missing_name": _blank("primaryName"),
        "untrimmed_name": _untrimmed("primaryName"),
    }

    def breaks(df: DataFrame, kind: str, key: str, rules: dict[str, Column]) -> DataFrame:
        problems = F.array(*[F.when(F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items()])
        return df.select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), F.explode(problems).alias("problem")
        ).where(F.col("problem").isNotNull())

    return breaks(titles, "title", "tconst", title_rules).unionByName(
        breaks(people, "person", "nconst", person_rules)
    ).distinct()


def dedup_credits(principals: DataFrame) -> DataFrame:
    """One row per distinct credit row, all six columns compared (nulls equal)."""
    return principals.select("tconst", "ordering", "nconst", "category", "job", "characters").distinct()


def credit_quality_summary(principals: DataFrame, titles: DataFrame, people: DataFrame) -> DataFrame:
    """Counts of dirty credit rows by kind: one row per check.

    Rows are first grouped by all six columns, which gives the distinct-row count
    and the repeat count in the same pass; every other check sums the group sizes.
    """
    t = _flagged_keys(titles, "tconst", "_t")
    p = _flagged_keys(people, "nconst", "_p")
    cols = ["tconst", "ordering", "nconst", "category", "job", "characters"]
    grouped = (
        principals.select(*cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(t, "tconst", "left")
        .join(p, "nconst", "left")
    )

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0))

    sums = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        rows_where(F.col("category").isNull()).alias("null_category"),
        rows_where(F.col("_t").isNull()).alias("unknown_title"),
        rows_where(F.col("_p").isNull()).alias("unknown_person"),
        rows_where(is_acting_credit("category") & F.col("characters").isNull()).alias("acting_without_characters"),
    )
    values = {
        "rows": F.col("rows"),
        "repeated_rows": F.col("rows") - F.col("distinct_rows"),
        "null_category": F.col("null_category"),
        "unknown_title": F.col("unknown_title"),
        "unknown_person": F.col("unknown_person"),
        "acting_without_characters": F.col("acting_without_characters"),
    }
    stacked = F.array(*[F.struct(F.lit(c).alias("check"), v.cast("bigint").alias("value")) for c, v in values.items()])
    return sums.select(F.explode(stacked).alias("s")).select("s.check", "s.value")


def actor_debut_age(people: DataFrame, principals: DataFrame, titles: DataFrame) -> DataFrame:
    """Year, age and number of titles of each eligible actor's first on-screen credit."""
    actors = eligible_actor_rows(people).select("nconst", "birthYear")
    credits = principals.where(F.col("category").isin("actor", "actress", "self")).select("tconst", "nconst")
    dated = titles.where(F.col("startYear").isNotNull()).select("tconst", "startYear")
    rows = credits.join(actors, "nconst").join(dated, "tconst")
    per_year = rows.groupBy("nconst", "birthYear", "startYear").agg(F.countDistinct("tconst").alias("debut_titles"))
    first = per_year.groupBy("nconst", "birthYear").agg(F.min(F.struct("startYear", "debut_titles")).alias("_f"))
    return first.select(
        "nconst",
        F.col("_f.startYear").alias("debut_year"),
        (F.col("_f.startYear").cast("int") - F.col("birthYear").cast("int")).alias("debut_age"),
        F.col("_f.debut_titles").cast("bigint").alias("debut_titles"),
    )


# Entry points over a folder of tables.


def run_orphan_credits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orphan_credits(t.title_principals, t.title_basics, t.name_basics)


def run_orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orphan_ratings(t.title_ratings, t.title_basics)


def run_known_for_orphans(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return known_for_orphans(t.name_basics, t.title_basics)


def run_profession_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profession_mismatch(t.title_principals, t.name_basics)


def run_namesake_groups(spark: SparkSession, folder: str) -> DataFrame:
    return namesake_groups(Tables(spark, folder).name_basics)


def run_duplicate_title_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_title_candidates(Tables(spark, folder).title_basics)


def run_validate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Check titles and people, writing the problem rows as a report table."""
    t = Tables(spark, folder)
    table = VersionedTable(spark, f"{store_root(spark)}/validation/{stable_name(folder)}")
    table.write(validate_titles(t.title_basics, t.name_basics))
    return table.read()


def run_dedup_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated credit rows, writing the result as a new table version."""
    table = VersionedTable(spark, f"{store_root(spark)}/credits_dedup/{stable_name(folder)}")
    table.write(dedup_credits(Tables(spark, folder).title_principals))
    return table.read()


def run_credit_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return credit_quality_summary(t.title_principals, t.title_basics, t.name_basics)


def run_actor_debut_age(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return actor_debut_age(t.name_basics, t.title_principals, t.title_basics)


ORPHAN_CREDITS_SQL = """
SELECT p.tconst, p.ordering, p.nconst,
       CASE WHEN t.tconst IS NULL AND n.nconst IS NULL THEN 'both' WHEN t.tconst IS NULL THEN 'title' ELSE 'person' END AS missing
FROM title_principals p
LEFT JOIN (SELECT DISTINCT tconst FROM title_basics) t ON t.tconst = p.tconst
LEFT JOIN (SELECT DISTINCT nconst FROM name_basics) n ON n.nconst = p.nconst
WHERE t.tconst IS NULL OR n.nconst IS NULL
"""

ORPHAN_RATINGS_SQL = """
SELECT tconst, averageRating, numVotes FROM title_ratings r
WHERE NOT EXISTS (SELECT 1 FROM title_basics t WHERE t.tconst = r.tconst)
"""

KNOWN_FOR_ORPHANS_SQL = """
SELECT DISTINCT nconst, tconst FROM (SELECT nconst, unnest(knownForTitles) AS tconst FROM name_basics) k
WHERE tconst IS NOT NULL AND NOT EXISTS (SELECT 1 FROM title_basics t WHERE t.tconst = k.tconst)
"""

PROFESSION_MISMATCH_SQL = """
SELECT n.nconst, n.primaryName AS name, c.acting_credits
FROM name_basics n JOIN (
  SELECT nconst, count(*) AS acting_credits FROM title_principals WHERE category IN ('actor', 'actress') GROUP BY nconst
) c ON c.nconst = n.nconst
WHERE NOT coalesce(list_contains(n.primaryProfession, 'actor') OR list_contains(n.primaryProfession, 'actress'), false)
"""

NAMESAKE_GROUPS_SQL = """
SELECT primaryName AS name, birthYear, count(*) AS people, list_sort(list(nconst)) AS ids
FROM name_basics
WHERE (list_contains(primaryProfession, 'actor') OR list_contains(primaryProfession, 'actress'))
  AND birthYear IS NOT NULL AND primaryName IS NOT NULL
GROUP BY primaryName, birthYear HAVING count(*) >= 2
"""

DEDUP_CREDITS_SQL = "SELECT DISTINCT tconst, ordering, nconst, category, job, characters FROM title_principals"

CREDIT_QUALITY_SUMMARY_SQL = """
WITH f AS (
  SELECT p.*, t.tconst AS t_id, n.nconst AS n_id FROM title_principals p
  LEFT JOIN (SELECT DISTINCT tconst FROM title_basics) t ON t.tconst = p.tconst
  LEFT JOIN (SELECT DISTINCT nconst FROM name_basics) n ON n.nconst = p.nconst
), s AS (
  SELECT count(*) AS rows_,
         count(*) FILTER (WHERE category IS NULL) AS null_category,
         count(*) FILTER (WHERE t_id IS NULL) AS unknown_title,
         count(*) FILTER (WHERE n_id IS NULL) AS unknown_person,
         count(*) FILTER (WHERE category IN ('actor', 'actress') AND characters IS NULL) AS acting_without_characters
  FROM f
), d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT tconst, ordering, nconst, category, job, characters FROM title_principals))
SELECT 'rows' AS "check", rows_ AS value FROM s
UNION ALL SELECT 'repeated_rows', rows_ - distinct_rows FROM s, d
UNION ALL SELECT 'null_category', null_category FROM s
UNION ALL SELECT 'unknown_title', unknown_title FROM s
UNION ALL SELECT 'unknown_person', unknown_person FROM s
UNION ALL SELECT 'acting_without_characters', acting_without_characters FROM s
"""

ACTOR_DEBUT_AGE_SQL = """
WITH c AS (
  SELECT p.nconst, n.birthYear, t.startYear, p.tconst FROM title_principals p
  JOIN name_basics n ON n.nconst = p.nconst
  JOIN title_basics t ON t.tconst = p.tconst
  WHERE p.category IN ('actor', 'actress', 'self') AND t.startYear IS NOT NULL AND n.birthYear IS NOT NULL
    AND (list_contains(n.primaryProfession, 'actor') OR list_contains(n.primaryProfession, 'actress'))
), m AS (SELECT nconst, min(startYear) AS debut_year FROM c GROUP BY nconst)
SELECT m.nconst, m.debut_year, CAST(m.debut_year - any_value(c.birthYear) AS INTEGER) AS debut_age,
       count(DISTINCT c.tconst) AS debut_titles
FROM m JOIN c ON c.nconst = m.nconst AND c.startYear = m.debut_year
GROUP BY m.nconst, m.debut_year
"""
