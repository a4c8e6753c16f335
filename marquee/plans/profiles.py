"""Actor profiles: career figures, co-stars, best titles, best peers and the page.

An eligible actor has 'actor' or 'actress' among their professions and a known
birth year. A rated credit is a credit of any category of an eligible actor on a
title that exists and has a rating. Counts are of credit rows, so a repeated
credit counts twice, in means too.

Two choices reproduce the catalogue's long-standing page semantics and are kept
as defaults, with the alternative offered as a parameter:

* ``ties="collapse"``: the top-10 lists hold one entry per distinct rating (or mean);
  equal ratings collapse to the entry with the smallest id or name.
  ``ties="keep"`` gives an ordinary top-10 of distinct titles or people.
* ``identity="name"``: peers are grouped by birth year and name, so namesakes born
  the same year merge. ``identity="id"`` keeps people apart by id.

Means are exact decimals: ``avg`` over decimal(10,1) yields decimal(14,5) rounded
half up, and the page shows that value rounded half up again to two places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import (
    REPORT_YEAR,
    actor_age,
    birth_decade,
    default_active_years,
    round_mean_2,
    weighted_mean_5,
)
from marquee.functions.ranking import collect_in_rank_order, top_k_per_group
from marquee.operators.casts import measure_casts, partners_by_title
from marquee.operators.credits import (
    cast_members,
    costar_pairs,
    eligible_actors,
    rated_credit_rows,
    rated_credits,
)
from marquee.session import checkpoint_dir
from marquee.tables import PAGE_COLUMNS, Tables

BUSY_CREDITS = 10_000
"""Credits above which a person's co-star names are told apart in many tasks before they meet."""


def rating_summary(rated: DataFrame) -> DataFrame:
    """Rated credits folded to one row per (actor, rating).

    Columns: nconst, name, birthYear, deathYear, rating, n (credit rows),
    min_year, max_year and best (the (tconst, title) with the smallest tconst).
    Career figures, hits and peer means all follow from this table, and a
    prolific actor has at most one row per distinct rating.
    """
    return rated.groupBy("nconst", "name", "birthYear", "deathYear", "rating").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("startYear").alias("min_year"),
        F.max("startYear").alias("max_year"),
        F.min(F.struct("tconst", "title")).alias("best"),
    )


def base_from_summary(summary: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Career figures per actor from :func:`rating_summary` rows."""
    # Keyed by nconst alone (name and years follow from it), so the result is already
    # partitioned the way the page joins need it.
    agg = summary.groupBy("nconst").agg(
        F.any_value("name").alias("name"),
        F.any_value("birthYear").alias("birthYear"),
        F.any_value("deathYear").alias("deathYear"),
        (F.max("max_year").cast("int") - F.min("min_year").cast("int")).cast("smallint").alias("active_years"),
        F.sum("n").cast("bigint").alias("titles"),
        weighted_mean_5("rating", "n").alias("_mean5"),
    )
    return agg.select(
        "nconst",
        "name",
        actor_age("birthYear", "deathYear", as_of_year).alias("age"),
        birth_decade("birthYear").alias("decade"),
        "active_years",
        "titles",
        round_mean_2("_mean5").alias("avg_ratings"),
    )


def actor_base(rated: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Per eligible actor with a rated credit: age, decade, active span, count and mean.

    ``rated`` is the output of :func:`rated_credit_rows`.
    """
    return base_from_summary(rating_summary(rated), as_of_year)


def actor_friends(people: DataFrame, principals: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Per eligible actor, the sorted distinct names of people who acted with them.

    Credits meet their people once and their title once, whichever part they have in a pair.
    The names of a title's cast then travel to each actor as one text, which takes two thirds of
    the room of a list. Only for people with very many credits are (actor, name) pairs formed
    and de-duplicated first, in a shuffle keyed by both, which spreads one person's names over
    many tasks. ``only`` (a table with an nconst column) limits the actors whose lists are
    built; co-stars still come from everyone.
    """
    casts = measure_casts(principals)
    members = cast_members(people, principals, only)
    found = partners_by_title(members, None, "nconst", "costar", principals, casts)
    others = F.filter("partners", lambda p: p["costar"] != F.col("nconst"))
    names = F.array_distinct(F.transform(others, lambda p: p["costar_name"]))
    found = found.select("nconst", names.alias("names")).where(F.size("names") > 0)

    checkpoint_dir(people.sparkSession)
    busy = principals.groupBy("nconst").count().where(F.col("count") > BUSY_CREDITS).select("nconst").checkpoint()
    lists = found.join(F.broadcast(busy), "nconst", "left_anti")
    if not busy.isEmpty():
        pairs = found.join(F.broadcast(busy), "nconst", "left_semi").select("nconst", F.explode("names").alias("name"))
        pairs = casts.deal(pairs, "nconst", "name").distinct()
        lists = lists.unionByName(pairs.select("nconst", F.array("name").alias("names")))
    texts = casts.deal(lists.select("nconst", F.to_json("names").alias("names")), "nconst")
    texts = texts.groupBy("nconst").agg(F.collect_list("names").alias("names"))
    every = F.flatten(F.transform("names", lambda text: F.from_json(text, "array<string>")))
    return texts.select("nconst", F.sort_array(F.array_distinct(every)).alias("friends"))


def hits_from_summary(summary: DataFrame, k: int = 10) -> DataFrame:
    """Per actor, one title per distinct rating for the ``k`` best ratings, best first."""
    cand = summary.where(F.col("rating").isNotNull()).select(
        "nconst", "rating", F.col("best.tconst").alias("tconst"), F.col("best.title").alias("title")
    )
    best = top_k_per_group(cand, ["nconst"], [F.desc("rating"), F.asc("tconst")], k)
    return collect_in_rank_order(best, ["nconst"], "rank", "title", "hits")


def actor_hits(rated: DataFrame, k: int = 10, ties: str = "collapse") -> DataFrame:
    """Per eligible actor, up to ``k`` title names, best rating first.

    ``ties="collapse"``: one title per distinct rating (the smallest tconst).
    ``ties="keep"``: distinct titles ordered by rating, then tconst.
    """
    if ties == "collapse":
        return hits_from_summary(rating_summary(rated), k)
    if ties != "keep":
        raise ValueError(f"ties must be 'collapse' or 'keep', not {ties!r}")
    # Dealt out by person and title first, so that the join below can split a hot title.
    cand = rated.where(F.col("rating").isNotNull()).select("nconst", "tconst", "rating", "title")
    cand = cand.repartition("nconst", "tconst").distinct()
    best = top_k_per_group(cand, ["nconst"], [F.desc("rating"), F.asc("tconst")], k)
    return collect_in_rank_order(best, ["nconst"], "rank", "title", "hits")


def peers_from_summary(summary: DataFrame, identity: str = "name") -> DataFrame:
    """Peer mean ratings from :func:`rating_summary` rows.

    ``identity="name"``: one row per (birthYear, name), null names left out.
    ``identity="id"``: one row per actor. Columns: decade, birthYear, name, _key
    (the name or the id), credits, mean_rating.
    """
    usable = summary.where(F.col("rating").isNotNull())
    if identity == "name":
        keys = ["birthYear", "name"]
        usable = usable.where(F.col("name").isNotNull())
    elif identity == "id":
        keys = ["nconst", "name", "birthYear"]
    else:
        raise ValueError(f"identity must be 'name' or 'id', not {identity!r}")
    agg = usable.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("credits"), weighted_mean_5("rating", "n").alias("mean_rating")
    )
    key = F.col("name") if identity == "name" else F.col("nconst")
    return agg.select(
        birth_decade("birthYear").alias("decade"), "birthYear", "name", key.alias("_key"), "credits", "mean_rating"
    )


def peer_mean_rating(rated: DataFrame) -> DataFrame:
    """Mean rating per (birthYear, name) over rated credits, namesakes merged."""
    return peers_from_summary(rating_summary(rated)).select("decade", "birthYear", "name", "credits", "mean_rating")


def generation_from_peers(peers: DataFrame, k: int = 10, ties: str = "collapse", with_ids: bool = False) -> DataFrame:
    """Per decade, up to ``k`` peer names by mean rating, best first.

    ``ties="collapse"`` keeps one name per distinct mean (the smallest key);
    ``ties="keep"`` ranks peers by mean, then key. ``with_ids`` adds the keys.
    """
    if ties == "collapse":
        per_mean = peers.groupBy("decade", "mean_rating").agg(F.min(F.struct("_key", "name")).alias("_best"))
        peers = per_mean.select(
            "decade", "mean_rating", F.col("_best._key").alias("_key"), F.col("_best.name").alias("name")
        )
    elif ties != "keep":
        raise ValueError(f"ties must be 'collapse' or 'keep', not {ties!r}")
    best = top_k_per_group(peers, ["decade"], [F.desc("mean_rating"), F.asc("_key")], k)
    if not with_ids:
        return collect_in_rank_order(best, ["decade"], "rank", "name", "generation")
    both = collect_in_rank_order(best, ["decade"], "rank", F.struct("name", "_key"), "peers")
    return both.select("decade", F.col("peers.name").alias("generation"), F.col("peers._key").alias("ids"))


def generation_top(rated: DataFrame, k: int = 10, ties: str = "collapse", identity: str = "name") -> DataFrame:
    """Per birth decade, up to ``k`` peer names with the best mean rating.

    ``identity="name"`` groups peers by (birthYear, name); ``identity="id"`` by nconst
    and adds an ``ids`` column. ``ties="collapse"`` keeps one name per distinct mean
    (the smallest); ``ties="keep"`` ranks peers by mean, then name or id.
    """
    peers = peers_from_summary(rating_summary(rated), identity)
    return generation_from_peers(peers, k, ties, with_ids=identity == "id")


def actor_pages(
    people: DataFrame,
    principals: DataFrame,
    titles: DataFrame,
    ratings: DataFrame,
    as_of_year: int | None = None,
    k: int = 10,
) -> DataFrame:
    """One page per actor present in the career figures, co-stars and hits.

    The credit joins behind the career figures, hits and peer lists run once:
    their per-(actor, rating) summary is checkpointed and all three read it.
    The three parts are aggregates keyed by nconst and join on that key. The
    generation lists hold at most ``k`` names per birth decade and there are at
    most a few thousand decades in the smallint year range, so that side is
    broadcast: its size is bounded whatever the data volume.
    """
    rated = rated_credit_rows(people, principals, titles, ratings)
    checkpoint_dir(people.sparkSession)
    summary = rating_summary(rated).checkpoint(eager=True)
    base = base_from_summary(summary, as_of_year)
    friends = actor_friends(people, principals)
    hits = hits_from_summary(summary, k)
    generation = generation_from_peers(peers_from_summary(summary), k)
    return attach_generation(join_page_parts(base, friends, hits), generation)


def join_page_parts(base: DataFrame, friends: DataFrame, hits: DataFrame) -> DataFrame:
    """Actors present in all three parts; all are keyed by nconst, so no part is re-shuffled."""
    return base.join(friends, "nconst").join(hits, "nconst")


def attach_generation(parts: DataFrame, generation: DataFrame) -> DataFrame:
    """Each actor's page with their birth decade's peer list (which may include them).

    The peer lists are at most k names per decade, and a smallint year range
    holds a few thousand decades at most: a bounded side, broadcast.
    """
    pages = parts.join(F.broadcast(generation), "decade")
    return pages.select(
        "nconst",
        "name",
        "age",
        default_active_years("active_years").alias("active_years"),
        "titles",
        "avg_ratings",
        "friends",
        "hits",
        "generation",
    ).select(*PAGE_COLUMNS)


# Entry points over a folder of tables; ages are measured at the report year.


def _rated(t: Tables) -> DataFrame:
    return rated_credit_rows(t.name_basics, t.title_principals, t.title_basics, t.title_ratings)


def run_eligible_actors(spark: SparkSession, folder: str) -> DataFrame:
    return eligible_actors(Tables(spark, folder).name_basics)


def run_rated_credits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rated_credits(t.name_basics, t.title_principals, t.title_basics, t.title_ratings)


def run_costar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return costar_pairs(t.name_basics, t.title_principals)


def run_actor_base(spark: SparkSession, folder: str) -> DataFrame:
    return actor_base(_rated(Tables(spark, folder)), REPORT_YEAR)


def run_actor_friends(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return actor_friends(t.name_basics, t.title_principals)


def run_actor_hits(spark: SparkSession, folder: str) -> DataFrame:
    return actor_hits(_rated(Tables(spark, folder)))


def run_actor_hits_keep_ties(spark: SparkSession, folder: str) -> DataFrame:
    return actor_hits(_rated(Tables(spark, folder)), ties="keep")


def run_peer_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    return peer_mean_rating(_rated(Tables(spark, folder)))


def run_generation_top(spark: SparkSession, folder: str) -> DataFrame:
    return generation_top(_rated(Tables(spark, folder)))


def run_generation_top_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return generation_top(_rated(Tables(spark, folder)), ties="keep", identity="id")


def run_actor_pages(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return actor_pages(t.name_basics, t.title_principals, t.title_basics, t.title_ratings, REPORT_YEAR)


# Plain-SQL statements of the profile results over tables of the same names. Means
# are computed on integers (tenths of a point) so the rounding is exact in any
# engine: m5 = round-half-up(10000 * sum(10 * rating) / n) in units of 0.00001.

ELIGIBLE_ACTORS_SQL = """
SELECT nconst, primaryName AS name, birthYear, deathYear FROM name_basics
WHERE (list_contains(primaryProfession, 'actor') OR list_contains(primaryProfession, 'actress'))
  AND birthYear IS NOT NULL
"""

RATED_CREDIT_ROWS_SQL = f"""
SELECT e.nconst, e.name, e.birthYear, e.deathYear, p.tconst, p.category, t.startYear,
       t.primaryTitle AS title, r.averageRating AS rating
FROM ({ELIGIBLE_ACTORS_SQL}) e
JOIN title_principals p ON p.nconst = e.nconst
JOIN title_basics t ON t.tconst = p.tconst
JOIN title_ratings r ON r.tconst = p.tconst
"""

RATED_CREDITS_SQL = f"""
SELECT nconst, birthYear, tconst, category, startYear, title, rating FROM ({RATED_CREDIT_ROWS_SQL})
"""

_M5 = "((2 * sum(CAST(rating * 10 AS BIGINT)) * 10000 + count(rating)) // (2 * count(rating)))"
_DECADE = "CAST({y} - {y} % 10 AS SMALLINT)"

ACTOR_BASE_SQL = f"""
WITH g AS (
  SELECT nconst, name, birthYear, deathYear,
         max(startYear) - min(startYear) AS span, count(*) AS titles,
         CASE WHEN count(rating) = 0 THEN NULL ELSE {_M5} END AS m5
  FROM ({RATED_CREDIT_ROWS_SQL}) GROUP BY nconst, name, birthYear, deathYear
)
SELECT nconst, name, CAST(coalesce(deathYear, 2021) - birthYear AS SMALLINT) AS age,
       {_DECADE.format(y='birthYear')} AS decade, CAST(span AS SMALLINT) AS active_years, titles,
       CAST(CAST((m5 + 500) // 1000 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_ratings
FROM g
"""

COSTAR_PAIRS_SQL = f"""
WITH o AS (
  SELECT DISTINCT p.tconst, p.nconst FROM title_principals p JOIN ({ELIGIBLE_ACTORS_SQL}) e ON e.nconst = p.nconst
), c AS (
  SELECT DISTINCT p.tconst, p.nconst AS costar, n.primaryName AS costar_name
  FROM title_principals p JOIN name_basics n ON n.nconst = p.nconst
  WHERE p.category IN ('actor', 'actress')
)
SELECT DISTINCT o.nconst, c.costar, c.costar_name FROM o JOIN c ON o.tconst = c.tconst WHERE o.nconst <> c.costar
"""

ACTOR_FRIENDS_SQL = f"""
SELECT nconst, list_sort(list(DISTINCT costar_name)) AS friends
FROM ({COSTAR_PAIRS_SQL}) WHERE costar_name IS NOT NULL GROUP BY nconst
"""

ACTOR_HITS_SQL = f"""
WITH pr AS (
  SELECT nconst, rating, min(tconst) AS tconst FROM ({RATED_CREDIT_ROWS_SQL})
  WHERE rating IS NOT NULL GROUP BY nconst, rating
), x AS (
  SELECT pr.nconst, t.primaryTitle AS title,
         row_number() OVER (PARTITION BY pr.nconst ORDER BY pr.rating DESC, pr.tconst) AS rn
  FROM pr JOIN title_basics t ON t.tconst = pr.tconst
)
SELECT nconst, list(title ORDER BY rn) AS hits FROM x WHERE rn <= 10 GROUP BY nconst
"""

ACTOR_HITS_KEEP_TIES_SQL = f"""
WITH d AS (
  SELECT DISTINCT nconst, tconst, rating, title FROM ({RATED_CREDIT_ROWS_SQL}) WHERE rating IS NOT NULL
), x AS (
  SELECT nconst, title, row_number() OVER (PARTITION BY nconst ORDER BY rating DESC, tconst) AS rn FROM d
)
SELECT nconst, list(title ORDER BY rn) AS hits FROM x WHERE rn <= 10 GROUP BY nconst
"""

PEER_MEAN_RATING_SQL = f"""
SELECT {_DECADE.format(y='birthYear')} AS decade, birthYear, name, count(*) AS credits,
       CAST(CAST({_M5} AS DECIMAL(18, 0)) * 0.00001 AS DECIMAL(14, 5)) AS mean_rating
FROM ({RATED_CREDIT_ROWS_SQL}) WHERE rating IS NOT NULL AND name IS NOT NULL GROUP BY birthYear, name
"""

GENERATION_TOP_SQL = f"""
WITH p AS ({PEER_MEAN_RATING_SQL}),
m AS (SELECT decade, mean_rating, min(name) AS name FROM p GROUP BY decade, mean_rating),
x AS (SELECT decade, name, row_number() OVER (PARTITION BY decade ORDER BY mean_rating DESC, name) AS rn FROM m)
SELECT decade, list(name ORDER BY rn) AS generation FROM x WHERE rn <= 10 GROUP BY decade
"""

GENERATION_TOP_BY_ID_SQL = f"""
WITH p AS (
  SELECT nconst, name, {_DECADE.format(y='birthYear')} AS decade, {_M5} AS m5
  FROM ({RATED_CREDIT_ROWS_SQL}) WHERE rating IS NOT NULL GROUP BY nconst, name, birthYear
), x AS (
  SELECT decade, nconst, name, row_number() OVER (PARTITION BY decade ORDER BY m5 DESC, nconst) AS rn FROM p
)
SELECT decade, list(name ORDER BY rn) AS generation, list(nconst ORDER BY rn) AS ids
FROM x WHERE rn <= 10 GROUP BY decade
"""

ACTOR_PAGES_SQL = f"""
SELECT b.nconst, b.name, b.age, coalesce(b.active_years, CAST(0 AS SMALLINT)) AS active_years, b.titles,
       b.avg_ratings, f.friends, h.hits, g.generation
FROM ({ACTOR_BASE_SQL}) b
JOIN ({ACTOR_FRIENDS_SQL}) f ON f.nconst = b.nconst
JOIN ({ACTOR_HITS_SQL}) h ON h.nconst = b.nconst
JOIN ({GENERATION_TOP_SQL}) g ON g.decade = b.decade
"""
