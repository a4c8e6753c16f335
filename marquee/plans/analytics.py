"""Catalogue analytics: genre and type summaries, careers, casts and collaborations.

All of these aggregate with partial (map-side) aggregation before their shuffle.
Queries about pairs of people build pairs only from the distinct (title, person)
memberships, so repeated credit rows never multiply them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import is_acting_credit
from marquee.functions.ranking import top_k_per_group
from marquee.operators.casts import measure_casts, pair_by_title
from marquee.operators.credits import acting_credits, decade_genres
from marquee.operators.graph import memberships
from marquee.tables import Tables


def genre_decade_stats(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (decade, genre): titles, rated titles, their mean rating and summed votes."""
    r = ratings.where(F.col("averageRating").isNotNull()).select(
        "tconst", F.col("averageRating").alias("_r"), F.col("numVotes").alias("_v")
    )
    rows = decade_genres(titles).join(r, "tconst", "left")
    return rows.groupBy("decade", "genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("_r").alias("rated"),
        F.avg(F.col("_r").cast("double")).alias("avg_rating"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("votes"),
    )


def top_titles_per_genre(titles: DataFrame, ratings: DataFrame, m: int = 1000, k: int = 10) -> DataFrame:
    """Per genre, the ``k`` best titles by vote-weighted rating among titles with >= ``m`` votes.

    score = v/(v+m) * R + m/(v+m) * C, where C is the mean rating over all ratings
    rows with a rating and a vote count. C is one number, computed first.
    """
    usable = ratings.where(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull())
    c = usable.agg(F.avg(F.col("averageRating").cast("double"))).first()[0]
    eligible = usable.where(F.col("numVotes") >= m).select("tconst", "averageRating", "numVotes")
    v = F.col("numVotes").cast("double")
    score = (v / (v + m)) * F.col("averageRating").cast("double") + (F.lit(float(m)) / (v + m)) * F.lit(c)
    # A genre listed twice on one title still gives that title one place in the genre.
    genres = titles.select(
        "tconst", F.col("primaryTitle").alias("title"), F.explode(F.array_distinct("genres")).alias("genre")
    ).where(F.col("genre").isNotNull())
    scored = genres.join(eligible, "tconst").select("genre", "tconst", "title", score.alias("score"))
    best = top_k_per_group(scored, ["genre"], [F.desc("score"), F.asc("tconst")], k)
    return best.select("genre", F.col("rank").cast("int").alias("rank"), "tconst", "title", "score")


def title_type_summary(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title type: counts, year range, mean runtime, adult and rated counts."""
    rated = ratings.where(F.col("averageRating").isNotNull()).select("tconst").distinct().withColumn("_rated", F.lit(1))
    rows = titles.join(rated, "tconst", "left")
    return rows.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("startYear").alias("dated"),
        F.min("startYear").alias("first_year"),
        F.max("startYear").alias("last_year"),
        F.avg(F.col("runtimeMinutes").cast("double")).alias("avg_runtime"),
        F.count(F.when(F.col("isAdult"), F.lit(1))).alias("adult"),
        F.count("_rated").alias("rated"),
    )


def rating_histogram(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles and votes per title type and whole-point rating bucket."""
    r = ratings.where(F.col("averageRating").isNotNull())
    rows = titles.select("tconst", "titleType").join(r, "tconst")
    return rows.groupBy("titleType", F.floor("averageRating").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("titles"), F.coalesce(F.sum("numVotes"), F.lit(0)).cast("bigint").alias("votes")
    )


def actor_career_timeline(principals: DataFrame, titles: DataFrame) -> DataFrame:
    """Acting credits per person and release year (dated titles only)."""
    dated = titles.where(F.col("startYear").isNotNull()).select("tconst", F.col("startYear").alias("year"))
    rows = acting_credits(principals).select("tconst", "nconst").join(dated, "tconst")
    return rows.groupBy("nconst", "year").agg(F.count(F.lit(1)).alias("credits"))


def actor_genre_profile(principals: DataFrame, titles: DataFrame) -> DataFrame:
    """Per person and genre: acting credits on titles of that genre and their share.

    share divides by the person's credits on titles with a genre list, so shares
    sum to at least 1 when titles list several genres. Both aggregates are keyed
    by nconst, so their join needs no further shuffle.
    """
    listed = titles.where(F.col("genres").isNotNull()).select("tconst", F.array_distinct("genres").alias("_g"))
    rows = acting_credits(principals).select("tconst", "nconst").join(listed, "tconst")
    totals = rows.groupBy("nconst").agg(F.count(F.lit(1)).alias("_total"))
    per_genre = (
        rows.select("nconst", F.explode("_g").alias("genre"))
        .where(F.col("genre").isNotNull())
        .groupBy("nconst", "genre")
        .agg(F.count(F.lit(1)).alias("credits"))
    )
    return per_genre.join(totals, "nconst").select(
        "nconst", "genre", "credits", (F.col("credits") / F.col("_total")).alias("share")
    )


def cast_size_per_title(principals: DataFrame, titles: DataFrame) -> DataFrame:
    """Per credited title: credit rows, distinct people, distinct actors, and its type."""
    # One row per person and title first: distinct counts side by side would copy every credit.
    people = principals.groupBy("tconst", "nconst").agg(
        F.count(F.lit(1)).alias("credits"), F.max(F.coalesce(is_acting_credit("category"), F.lit(False))).alias("acts")
    )
    sizes = people.groupBy("tconst").agg(
        F.sum("credits").alias("credits"),
        F.count("nconst").alias("people"),
        F.count(F.when(F.col("acts"), F.col("nconst"))).alias("actors"),
    )
    types = titles.groupBy("tconst").agg(F.first("titleType").alias("titleType"))
    return sizes.join(types, "tconst", "left").select("tconst", "titleType", "credits", "people", "actors")


def shared_title_counts(principals: DataFrame) -> DataFrame:
    """Unordered co-star pairs (nconst_a < nconst_b) with their number of shared titles."""
    m = memberships(principals)
    a = m.select("tconst", F.col("nconst").alias("nconst_a"))
    b = m.select("tconst", F.col("nconst").alias("nconst_b"))
    casts = measure_casts(principals)
    pairs = pair_by_title(a, b, "nconst_a", "nconst_b", principals, casts).where(F.col("nconst_a") < F.col("nconst_b"))
    pairs = casts.deal(pairs.select("nconst_a", "nconst_b"), "nconst_a", "nconst_b")
    return pairs.groupBy("nconst_a", "nconst_b").agg(F.count(F.lit(1)).alias("shared_titles"))


def costar_pair_counts(principals: DataFrame, min_shared: int = 2) -> DataFrame:
    """Co-star pairs sharing at least ``min_shared`` titles."""
    return shared_title_counts(principals).where(F.col("shared_titles") >= min_shared)


def top_collaborators(principals: DataFrame, people: DataFrame, k: int = 5) -> DataFrame:
    """Per acting person, the ``k`` co-stars sharing the most titles, then by id."""
    counts = shared_title_counts(principals)
    both = counts.select(
        F.col("nconst_a").alias("nconst"), F.col("nconst_b").alias("costar"), F.col("shared_titles").alias("shared")
    ).unionByName(
        counts.select(
            F.col("nconst_b").alias("nconst"), F.col("nconst_a").alias("costar"), F.col("shared_titles").alias("shared")
        )
    )
    best = top_k_per_group(both, ["nconst"], [F.desc("shared"), F.asc("costar")], k)
    names = people.groupBy("nconst").agg(F.first("primaryName").alias("costar_name")).withColumnRenamed(
        "nconst", "costar"
    )
    return best.join(names, "costar", "left").select(
        "nconst", F.col("rank").cast("int").alias("rank"), "costar", "costar_name", "shared"
    )


def director_actor_pairs(principals: DataFrame, ratings: DataFrame, min_titles: int = 3) -> DataFrame:
    """(director, actor) pairs on at least ``min_titles`` shared titles, with their mean rating."""
    directors = principals.where(F.col("category") == "director").select("tconst", F.col("nconst").alias("director"))
    actors = acting_credits(principals).select("tconst", F.col("nconst").alias("actor"))
    rated = ratings.groupBy("tconst").agg(F.first("averageRating", ignorenulls=True).alias("_r"))
    pairs = (
        pair_by_title(directors.distinct(), actors.distinct(), "director", "actor", principals)
        .where(F.col("director") != F.col("actor"))
        .join(rated, "tconst", "left")
    )
    agg = pairs.groupBy("director", "actor").agg(
        F.count(F.lit(1)).alias("titles"), F.avg(F.col("_r").cast("double")).alias("avg_rating")
    )
    return agg.where(F.col("titles") >= min_titles)


# Entry points over a folder of tables.


def run_genre_decade_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return genre_decade_stats(t.title_basics, t.title_ratings)


def run_top_titles_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_titles_per_genre(t.title_basics, t.title_ratings)


def run_title_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return title_type_summary(t.title_basics, t.title_ratings)


def run_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rating_histogram(t.title_basics, t.title_ratings)


def run_actor_career_timeline(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return actor_career_timeline(t.title_principals, t.title_basics)


def run_actor_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return actor_genre_profile(t.title_principals, t.title_basics)


def run_cast_size_per_title(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cast_size_per_title(t.title_principals, t.title_basics)


def run_costar_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return costar_pair_counts(Tables(spark, folder).title_principals)


def run_top_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_collaborators(t.title_principals, t.name_basics)


def run_director_actor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return director_actor_pairs(t.title_principals, t.title_ratings)


_DECADE = "CAST({y} - (({y} % 10) + 10) % 10 AS SMALLINT)"

GENRE_DECADE_STATS_SQL = f"""
WITH g AS (
  SELECT tconst, {_DECADE.format(y='startYear')} AS decade, unnest(genres) AS genre
  FROM title_basics WHERE startYear IS NOT NULL AND genres IS NOT NULL
)
SELECT g.decade, g.genre, count(*) AS titles, count(r.averageRating) AS rated,
       avg(CAST(r.averageRating AS DOUBLE)) AS avg_rating,
       CAST(coalesce(sum(r.numVotes) FILTER (WHERE r.averageRating IS NOT NULL), 0) AS BIGINT) AS votes
FROM g LEFT JOIN title_ratings r ON r.tconst = g.tconst
WHERE g.genre IS NOT NULL GROUP BY g.decade, g.genre
"""

TOP_TITLES_PER_GENRE_SQL = """
WITH c AS (
  SELECT avg(CAST(averageRating AS DOUBLE)) AS c FROM title_ratings
  WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
), s AS (
  SELECT g.genre, t.tconst, t.primaryTitle AS title,
         (r.numVotes / (r.numVotes + 1000.0)) * CAST(r.averageRating AS DOUBLE)
         + (1000.0 / (r.numVotes + 1000.0)) * c.c AS score
  FROM (SELECT tconst, primaryTitle, unnest(list_distinct(genres)) AS genre FROM title_basics) g
  JOIN title_basics t ON t.tconst = g.tconst
  JOIN title_ratings r ON r.tconst = g.tconst, c
  WHERE g.genre IS NOT NULL AND r.averageRating IS NOT NULL AND r.numVotes >= 1000
)
SELECT genre, rank, tconst, title, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY score DESC, tconst) AS INTEGER) AS rank FROM s
) WHERE rank <= 10
"""

TITLE_TYPE_SUMMARY_SQL = """
SELECT t.titleType, count(*) AS titles, count(t.startYear) AS dated, min(t.startYear) AS first_year,
       max(t.startYear) AS last_year, avg(CAST(t.runtimeMinutes AS DOUBLE)) AS avg_runtime,
       count(*) FILTER (WHERE t.isAdult) AS adult, count(r.tconst) AS rated
FROM title_basics t
LEFT JOIN (SELECT DISTINCT tconst FROM title_ratings WHERE averageRating IS NOT NULL) r ON r.tconst = t.tconst
GROUP BY t.titleType
"""

RATING_HISTOGRAM_SQL = """
SELECT t.titleType, CAST(floor(r.averageRating) AS INTEGER) AS bucket, count(*) AS titles,
       CAST(coalesce(sum(r.numVotes), 0) AS BIGINT) AS votes
FROM title_basics t JOIN title_ratings r ON r.tconst = t.tconst
WHERE r.averageRating IS NOT NULL GROUP BY 1, 2
"""

ACTOR_CAREER_TIMELINE_SQL = """
SELECT p.nconst, t.startYear AS year, count(*) AS credits
FROM title_principals p JOIN title_basics t ON t.tconst = p.tconst
WHERE p.category IN ('actor', 'actress') AND t.startYear IS NOT NULL GROUP BY 1, 2
"""

ACTOR_GENRE_PROFILE_SQL = """
WITH c AS (
  SELECT p.nconst, list_distinct(t.genres) AS g, t.genres AS raw
  FROM title_principals p JOIN title_basics t ON t.tconst = p.tconst
  WHERE p.category IN ('actor', 'actress') AND t.genres IS NOT NULL
), tot AS (SELECT nconst, count(*) AS total FROM c GROUP BY nconst),
per AS (SELECT nconst, genre, count(*) AS credits FROM (SELECT nconst, unnest(g) AS genre FROM c) WHERE genre IS NOT NULL GROUP BY 1, 2)
SELECT per.nconst, per.genre, per.credits, per.credits / tot.total AS share FROM per JOIN tot USING (nconst)
"""

CAST_SIZE_PER_TITLE_SQL = """
SELECT p.tconst, t.titleType, count(*) AS credits, count(DISTINCT p.nconst) AS people,
       count(DISTINCT p.nconst) FILTER (WHERE p.category IN ('actor', 'actress')) AS actors
FROM title_principals p LEFT JOIN title_basics t ON t.tconst = p.tconst
GROUP BY p.tconst, t.titleType
"""

_PAIRS = """
WITH m AS (SELECT DISTINCT tconst, nconst FROM title_principals WHERE category IN ('actor', 'actress')),
pc AS (SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS shared_titles
       FROM m a JOIN m b ON a.tconst = b.tconst AND a.nconst < b.nconst GROUP BY 1, 2)
"""

COSTAR_PAIR_COUNTS_SQL = _PAIRS + "SELECT nconst_a, nconst_b, shared_titles FROM pc WHERE shared_titles >= 2"

TOP_COLLABORATORS_SQL = _PAIRS + """
, d AS (SELECT nconst_a AS nconst, nconst_b AS costar, shared_titles AS shared FROM pc
        UNION ALL SELECT nconst_b, nconst_a, shared_titles FROM pc),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY nconst ORDER BY shared DESC, costar) AS INTEGER) AS rank FROM d)
SELECT r.nconst, r.rank, r.costar, n.primaryName AS costar_name, r.shared
FROM r LEFT JOIN name_basics n ON n.nconst = r.costar WHERE r.rank <= 5
"""

DIRECTOR_ACTOR_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT tconst, nconst AS director FROM title_principals WHERE category = 'director'),
a AS (SELECT DISTINCT tconst, nconst AS actor FROM title_principals WHERE category IN ('actor', 'actress'))
SELECT director, actor, count(*) AS titles, avg(CAST(r.averageRating AS DOUBLE)) AS avg_rating
FROM d JOIN a USING (tconst) LEFT JOIN title_ratings r USING (tconst)
WHERE director <> actor GROUP BY 1, 2 HAVING count(*) >= 3
"""
