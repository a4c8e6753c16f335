"""Filters and joins over titles, ratings, credits and people.

These are the building blocks every catalogue query is made of. Each takes and
returns DataFrames; only the pair queries count, to find titles with a large cast.

Join order matters at scale: the filtered, smaller side is formed first and the
big credits table meets it once per key. Joins are plain equi-joins, so adaptive
execution may turn one into a broadcast join when the measured side is small, and
splits the partition of a hot key (one person holds a tenth of all credits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import has_acting_profession, is_acting_credit, release_decade
from marquee.operators.casts import measure_casts, pair_by_title


def acting_credits(principals: DataFrame) -> DataFrame:
    """Credits of category exactly 'actor' or 'actress' (a null category is not acting)."""
    return principals.where(is_acting_credit("category"))


def acting_people(people: DataFrame) -> DataFrame:
    """People whose profession list holds the exact item 'actor' or 'actress'."""
    return people.where(has_acting_profession("primaryProfession"))


def eligible_actor_rows(people: DataFrame) -> DataFrame:
    """Acting people with a known birth year: those who may get an actor page."""
    return acting_people(people).where(F.col("birthYear").isNotNull())


def eligible_actors(people: DataFrame) -> DataFrame:
    """One row per eligible actor: nconst, name, birthYear, deathYear."""
    return eligible_actor_rows(people).select(
        "nconst", F.col("primaryName").alias("name"), "birthYear", "deathYear"
    )


def dated_titles(titles: DataFrame) -> DataFrame:
    """Titles that have a start year."""
    return titles.where(F.col("startYear").isNotNull())


def title_genres(titles: DataFrame) -> DataFrame:
    """One row per non-null genre item of each title: tconst, startYear, genre.

    ``explode`` drops titles whose list is null or empty; items repeat as stored.
    """
    return (
        titles.select("tconst", "startYear", F.explode("genres").alias("genre"))
        .where(F.col("genre").isNotNull())
    )


def decade_genres(titles: DataFrame) -> DataFrame:
    """Genre items of dated titles with their release decade: tconst, decade, genre."""
    return title_genres(dated_titles(titles)).select(
        "tconst", release_decade("startYear").alias("decade"), "genre"
    )


def rated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Dated titles joined to their rating: tconst, year, title, rating, votes."""
    t = dated_titles(titles).select("tconst", F.col("startYear").alias("year"), F.col("primaryTitle").alias("title"))
    r = ratings.select("tconst", F.col("averageRating").alias("rating"), F.col("numVotes").alias("votes"))
    return t.join(r, "tconst")


def rated_credit_rows(
    people: DataFrame, principals: DataFrame, titles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Every credit (any category) of an eligible actor on a title that exists and is rated.

    Columns: nconst, name, birthYear, deathYear, tconst, category, startYear, title,
    rating. A repeated credit row gives repeated rows. The eligible filter runs
    first, so only eligible actors' credits reach the title join.
    """
    actors = eligible_actor_rows(people).select(
        "nconst", F.col("primaryName").alias("name"), "birthYear", "deathYear"
    )
    credits = principals.select("tconst", "nconst", "category").join(actors, "nconst")
    rated = titles.select("tconst", "startYear", F.col("primaryTitle").alias("title")).join(
        ratings.select("tconst", F.col("averageRating").alias("rating")), "tconst"
    )
    return credits.join(rated, "tconst")


def rated_credits(people: DataFrame, principals: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated credits of eligible actors with the title's year, name and rating."""
    return rated_credit_rows(people, principals, titles, ratings).select(
        "nconst", "birthYear", "tconst", "category", "startYear", "title", "rating"
    )


def owner_titles(people: DataFrame, principals: DataFrame) -> DataFrame:
    """Distinct (tconst, nconst) of eligible actors' credits of any category.

    Repeats go before the join: after it, they would have to meet by person, and
    adaptive execution could not split the most credited person's partition.
    """
    actors = eligible_actor_rows(people).select("nconst").distinct()
    return principals.select("tconst", "nconst").distinct().join(actors, "nconst")


def named_acting_credits(people: DataFrame, principals: DataFrame) -> DataFrame:
    """(tconst, costar, costar_name) of every acting credit by a person in the people table.

    Not de-duplicated: the pair queries remove repeats after their join, which
    saves a shuffle of the acting credits (exact repeats are rare there).
    """
    names = people.select(F.col("nconst").alias("costar"), F.col("primaryName").alias("costar_name"))
    return acting_credits(principals).select("tconst", F.col("nconst").alias("costar")).join(names, "costar")


def named_acting_titles(people: DataFrame, principals: DataFrame) -> DataFrame:
    """Distinct (tconst, costar, costar_name) of acting credits by people in the people table."""
    names = people.select(F.col("nconst").alias("costar"), F.col("primaryName").alias("costar_name")).distinct()
    return acting_credits(principals).select("tconst", F.col("nconst").alias("costar")).distinct().join(names, "costar").select(
        "tconst", "costar", "costar_name"
    )


def cast_members(people: DataFrame, principals: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Credits with the part they have in pairs of co-stars: tconst, nconst, costar.

    nconst is that of an eligible actor (one of ``only``, if given), else null. costar is a
    (costar, costar_name) of an acting credit by a named person, else null.
    """
    actor = has_acting_profession("primaryProfession") & F.col("birthYear").isNotNull()
    known = people.select("nconst", F.col("primaryName").alias("name"), actor.alias("owner"))
    if only is not None:
        chosen = only.select("nconst", F.lit(True).alias("chosen")).distinct()
        known = known.join(chosen, "nconst", "left").withColumn("owner", F.col("owner") & F.col("chosen").isNotNull())
    credits = principals.select("tconst", "nconst", is_acting_credit("category").alias("acting"))
    credits = credits.join(known.where("owner or name is not null"), "nconst")
    acted = F.col("acting") & F.col("name").isNotNull()
    return credits.select(
        "tconst",
        F.when(F.col("owner"), F.col("nconst")).alias("nconst"),
        F.when(acted, F.struct(F.col("nconst").alias("costar"), F.col("name").alias("costar_name"))).alias("costar"),
    )


def costar_pairs(people: DataFrame, principals: DataFrame) -> DataFrame:
    """Distinct directed pairs (nconst, costar, costar_name) of co-stars on a shared title.

    nconst is an eligible actor with a credit of any category; costar is a different
    person, present in the people table, with an acting credit on the same title.
    The owner side is de-duplicated per (title, person) before the join, since an
    owner often holds several credits on one title; repeats on the co-star side
    are rare and removed with the pairs.
    """
    owners = owner_titles(people, principals)
    costars = named_acting_credits(people, principals)
    casts = measure_casts(principals)
    pairs = pair_by_title(owners, costars, "nconst", "costar", principals, casts).where(F.col("nconst") != F.col("costar"))
    return casts.deal(pairs.select("nconst", "costar", "costar_name"), "nconst", "costar").distinct()
