"""Entry points for the building blocks the catalogue queries are made of.

Each returns the intermediate table a larger query consumes, over whole tables,
so a data team can inspect or reuse a step on its own: the filtered tables,
named counts and co-stars, the per-actor career columns, decades and ages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.columns import REPORT_YEAR, actor_age, birth_decade, list_to_slots, release_decade
from marquee.operators.credits import (
    acting_credits,
    acting_people,
    dated_titles,
    eligible_actor_rows,
    named_acting_titles,
    rated_credit_rows,
)
from marquee.plans.profiles import (
    ACTOR_BASE_SQL,
    ACTOR_FRIENDS_SQL,
    ACTOR_HITS_SQL,
    actor_friends,
    base_from_summary,
    hits_from_summary,
    join_page_parts,
    rating_summary,
)
from marquee.plans.rankings import named_appearances
from marquee.tables import Tables


def run_dated_titles(spark: SparkSession, folder: str) -> DataFrame:
    return dated_titles(Tables(spark, folder).title_basics)


def run_acting_credits(spark: SparkSession, folder: str) -> DataFrame:
    return acting_credits(Tables(spark, folder).title_principals)


def run_acting_people(spark: SparkSession, folder: str) -> DataFrame:
    return acting_people(Tables(spark, folder).name_basics)


def run_named_appearances(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return named_appearances(t.title_principals, t.name_basics).select("nconst", "name", "appearances")


def run_named_costars(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (title, acting person, name) rows: the co-star side of every pair."""
    t = Tables(spark, folder)
    return named_acting_titles(t.name_basics, t.title_principals).select("tconst", "costar", "costar_name")


def career_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per eligible actor with a rated credit: career span, rated credit count and mean rating."""
    t = Tables(spark, folder)
    summary = rating_summary(rated_credit_rows(t.name_basics, t.title_principals, t.title_basics, t.title_ratings))
    return base_from_summary(summary, REPORT_YEAR).select("nconst", "active_years", "titles", "avg_ratings")


def run_career_span(spark: SparkSession, folder: str) -> DataFrame:
    """Last minus first start year of each actor's rated credits (null if all undated)."""
    return career_columns(spark, folder).select("nconst", "active_years")


def run_rated_credit_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rated credit rows per actor (not distinct titles)."""
    return career_columns(spark, folder).select("nconst", "titles")


def run_actor_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean rating of each actor's rated credits, to two places."""
    return career_columns(spark, folder).select("nconst", "avg_ratings")


def run_join_page_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Career figures, co-stars and hits of the actors present in all three, before the peer lists."""
    t = Tables(spark, folder)
    summary = rating_summary(rated_credit_rows(t.name_basics, t.title_principals, t.title_basics, t.title_ratings))
    parts = join_page_parts(
        base_from_summary(summary, REPORT_YEAR), actor_friends(t.name_basics, t.title_principals), hits_from_summary(summary)
    )
    return parts.select("nconst", "decade", "active_years", "titles", "avg_ratings", "friends", "hits")


def run_release_decade(spark: SparkSession, folder: str) -> DataFrame:
    titles = Tables(spark, folder).title_basics
    return titles.select("tconst", "startYear", release_decade("startYear").alias("decade"))


def run_birth_decade(spark: SparkSession, folder: str) -> DataFrame:
    people = Tables(spark, folder).name_basics
    return people.select("nconst", "birthYear", birth_decade("birthYear").alias("decade"))


def run_actor_age(spark: SparkSession, folder: str) -> DataFrame:
    """Age of every eligible actor at the report year (or at death)."""
    people = eligible_actor_rows(Tables(spark, folder).name_basics)
    return people.select("nconst", actor_age("birthYear", "deathYear", REPORT_YEAR).alias("age"))


def run_page_slot_map(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages' ranked lists as position-keyed maps, as the JSON export writes them."""
    pages = Tables(spark, folder).page_store
    return pages.select("nconst", list_to_slots("hits").alias("hits"), list_to_slots("generation").alias("generation"))


DATED_TITLES_SQL = "SELECT * FROM title_basics WHERE startYear IS NOT NULL"

ACTING_CREDITS_SQL = "SELECT * FROM title_principals WHERE category IN ('actor', 'actress')"

ACTING_PEOPLE_SQL = """
SELECT * FROM name_basics
WHERE coalesce(list_contains(primaryProfession, 'actor') OR list_contains(primaryProfession, 'actress'), false)
"""

NAMED_APPEARANCES_SQL = """
SELECT a.nconst, n.primaryName AS name, a.appearances FROM (
  SELECT nconst, count(*) AS appearances FROM title_principals WHERE category IN ('actor', 'actress') GROUP BY nconst
) a JOIN name_basics n ON n.nconst = a.nconst
"""

NAMED_COSTARS_SQL = """
SELECT DISTINCT p.tconst, p.nconst AS costar, n.primaryName AS costar_name
FROM title_principals p JOIN name_basics n ON n.nconst = p.nconst WHERE p.category IN ('actor', 'actress')
"""

RELEASE_DECADE_SQL = """
SELECT tconst, startYear, CAST(startYear - ((startYear % 10) + 10) % 10 AS SMALLINT) AS decade FROM title_basics
"""

BIRTH_DECADE_SQL = "SELECT nconst, birthYear, CAST(birthYear - birthYear % 10 AS SMALLINT) AS decade FROM name_basics"

ACTOR_AGE_SQL = """
SELECT nconst, CAST(coalesce(deathYear, 2021) - birthYear AS SMALLINT) AS age FROM name_basics
WHERE (list_contains(primaryProfession, 'actor') OR list_contains(primaryProfession, 'actress'))
  AND birthYear IS NOT NULL
"""

CAREER_SPAN_SQL = f"SELECT nconst, active_years FROM ({ACTOR_BASE_SQL})"

RATED_CREDIT_COUNT_SQL = f"SELECT nconst, titles FROM ({ACTOR_BASE_SQL})"

ACTOR_MEAN_RATING_SQL = f"SELECT nconst, avg_ratings FROM ({ACTOR_BASE_SQL})"

JOIN_PAGE_PARTS_SQL = f"""
SELECT b.nconst, b.decade, b.active_years, b.titles, b.avg_ratings, f.friends, h.hits
FROM ({ACTOR_BASE_SQL}) b JOIN ({ACTOR_FRIENDS_SQL}) f ON f.nconst = b.nconst JOIN ({ACTOR_HITS_SQL}) h ON h.nconst = b.nconst
"""
