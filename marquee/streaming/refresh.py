"""Streaming page refresh: keep stored actor pages current as rating observations arrive.

The first micro-batch (or a run with no feed at all) builds every page from the
ratings in effect and stores them over the stored pages, since stored pages may
be stale. Later batches are incremental:

1. The batch's newest observations are appended to those of earlier batches (newest
   observed_at, then event_id, wins), so late or replayed rows change nothing.
2. The actors touched are the eligible actors credited on a title the batch
   observed. Their namesakes born the same year share a peer group, so the rated
   credits of every member of a touched group are summarised again.
3. The peer means of the touched groups replace theirs in the peer table, and the
   peer lists of the touched decades are ranked again from that table.
4. Touched actors get a whole new page; other actors of a decade whose peer list
   changed get their stored page with the new list. Both are upserted with the
   batch time; every other page stays as stored.

The peer and peer-list tables are versioned state beside the page table. They are
written after the pages: a batch that stopped in between finds the old lists when
it runs again, sees the same decades change and writes the same pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import REPORT_YEAR, birth_decade
from marquee.operators.credits import eligible_actor_rows, rated_credit_rows
from marquee.plans.feed import latest_observations, merge_rating_feed
from marquee.plans.profiles import (
    actor_friends,
    attach_generation,
    base_from_summary,
    generation_from_peers,
    hits_from_summary,
    join_page_parts,
    peers_from_summary,
    rating_summary,
)
from marquee.session import checkpoint_dir
from marquee.sources.pages import PageTable, merge_built_pages, merge_pages, with_stored_at
from marquee.sources.store import VersionedTable
from marquee.streaming.ratings import append_latest, latest_ratings
from marquee.streaming.source import job_folder, persisted, run_until_caught_up, table_stream
from marquee.tables import STORED_PAGE_COLUMNS, Tables

PEERS = T.StructType(
    [
        T.StructField("decade", T.ShortType()),
        T.StructField("birthYear", T.ShortType()),
        T.StructField("name", T.StringType()),
        T.StructField("_key", T.StringType()),
        T.StructField("credits", T.LongType()),
        T.StructField("mean_rating", T.DecimalType(14, 5)),
    ]
)

GENERATION = T.StructType(
    [T.StructField("decade", T.ShortType()), T.StructField("generation", T.ArrayType(T.StringType()))]
)

BUILT = T.StructType([T.StructField("nconst", T.StringType())])


class PageRefresh:
    """The page table and its state tables under one folder."""

    def __init__(self, spark: SparkSession, tables: Tables, out: str, as_of_year: int | None):
        self.spark = spark
        self.tables = tables
        self.as_of_year = as_of_year
        self.out = out
        self.peers = VersionedTable(spark, f"{out}/peers")
        self.generation = VersionedTable(spark, f"{out}/generation")
        self.built = VersionedTable(spark, f"{out}/built")
        self.pages = PageTable(spark, f"{out}/pages")

    def ratings_in_effect(self) -> DataFrame:
        return merge_rating_feed(self.tables.title_ratings, latest_ratings(self.spark, self.out))

    def _cut(self, df: DataFrame) -> DataFrame:
        checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    def _summary(self, people: DataFrame) -> DataFrame:
        t = self.tables
        rated = rated_credit_rows(people, t.title_principals, t.title_basics, self.ratings_in_effect())
        return self._cut(rating_summary(rated))

    def full_build(self, stamp: Column) -> None:
        """Every page from the ratings in effect, over the stored pages."""
        t = self.tables
        summary = self._summary(t.name_basics)
        peers = peers_from_summary(summary)
        self.peers.write(peers)
        generation = generation_from_peers(self.peers.read(PEERS))
        self.generation.write(generation)
        pages = attach_generation(
            join_page_parts(
                base_from_summary(summary, self.as_of_year),
                actor_friends(t.name_basics, t.title_principals),
                hits_from_summary(summary),
            ),
            self.generation.read(GENERATION),
        )
        stored = self.pages.read() if self.pages.exists() else t.page_store.select(*STORED_PAGE_COLUMNS)
        # The pages are written once, with a mark on the built ones, whose ids are then read back.
        merged = merge_built_pages(stored, with_stored_at(pages, stamp), mark="built")
        self.pages.table.write(merged, sort_by="nconst")
        marked = T.StructType([*BUILT.fields, T.StructField("built", T.BooleanType())])
        self.built.write(self.pages.table.read(marked).where("built").select("nconst"))

    def incremental(self, observed: DataFrame, stamp: Column) -> None:
        """Rebuild what the titles in ``observed`` (a table with tconst) can change."""
        t = self.tables
        eligible = eligible_actor_rows(t.name_basics)
        touched_titles = observed.select("tconst").distinct()
        credited = t.title_principals.join(touched_titles, "tconst", "left_semi").select("nconst").distinct()
        touched = eligible.join(credited, "nconst", "left_semi")
        groups = touched.select(F.col("birthYear").alias("_by"), F.col("primaryName").alias("_nm")).distinct()
        members = eligible.join(
            groups, (F.col("birthYear") == F.col("_by")) & F.col("primaryName").eqNullSafe(F.col("_nm")), "left_semi"
        )
        people = t.name_basics.join(members.select("nconst"), "nconst", "left_semi")
        summary = self._summary(people)

        # Peer groups of the touched actors, then the peer lists of their decades.
        new_peers = peers_from_summary(summary)
        old_peers = self.peers.read(PEERS)
        kept_peers = old_peers.join(
            groups, (F.col("birthYear") == F.col("_by")) & F.col("name").eqNullSafe(F.col("_nm")), "left_anti"
        )
        peers = self._cut(kept_peers.unionByName(new_peers.select(*PEERS.fieldNames())))
        decades = touched.select(birth_decade("birthYear").alias("decade")).distinct()
        old_generation = self.generation.read(GENERATION)
        ranked = self._cut(generation_from_peers(peers.join(decades, "decade", "left_semi")))
        changed = (
            ranked.join(old_generation.withColumnRenamed("generation", "_old"), "decade", "left")
            .where(~F.col("generation").eqNullSafe(F.col("_old")))
            .select("decade")
        )
        generation = self._cut(
            old_generation.join(decades, "decade", "left_anti").unionByName(ranked.select(*GENERATION.fieldNames()))
        )

        # Whole new pages for touched actors; a new peer list for the rest of a changed decade.
        touched_summary = summary.join(touched.select("nconst"), "nconst", "left_semi")
        rebuilt = attach_generation(
            join_page_parts(
                base_from_summary(touched_summary, self.as_of_year),
                actor_friends(t.name_basics, t.title_principals, only=touched),
                hits_from_summary(touched_summary),
            ),
            generation,
        )
        current = self.pages.read()
        decade_of = eligible.select("nconst", birth_decade("birthYear").alias("decade"))
        # Only pages built from the tables get a new peer list; stored-only pages stay as they are.
        built = self.built.read(BUILT)
        relisted = (
            current.join(built, "nconst", "left_semi")
            .join(touched.select("nconst"), "nconst", "left_anti")
            .join(decade_of, "nconst")
            .join(changed, "decade", "left_semi")
            .drop("generation")
            .join(generation, "decade")
            .select(*STORED_PAGE_COLUMNS[:-1])
        )
        rebuilt = self._cut(rebuilt)
        updates = with_stored_at(rebuilt, stamp).unionByName(with_stored_at(relisted, stamp))
        self.pages.table.write(merge_pages(current, updates), sort_by="nconst")
        self.peers.write(peers)
        self.generation.write(generation)
        self.built.write(built.unionByName(rebuilt.select("nconst")).distinct())

    def apply(self, batch: DataFrame) -> None:
        with persisted(batch) as rows:
            observed = latest_observations(rows).select("tconst")
            append_latest(rows, self.out)
            if not (self.pages.exists() and self.peers.exists() and self.generation.exists() and self.built.exists()):
                self.full_build(F.current_timestamp())
            else:
                self.incremental(observed, F.current_timestamp())


def stream_page_refresh(feed: DataFrame, tables: Tables, out: str, as_of_year: int | None = None) -> PageTable:
    """Run the refresh over the streaming ``feed``; the page table lives under ``out``."""
    refresh = PageRefresh(feed.sparkSession, tables, out, as_of_year)
    run_until_caught_up(feed.writeStream.foreachBatch(lambda batch, _id: refresh.apply(batch)), f"{out}/checkpoint")
    if not refresh.pages.exists():
        refresh.full_build(F.current_timestamp())
    return refresh.pages


def run_stream_page_refresh(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "page_refresh", folder)
    tables = Tables(spark, folder)
    pages = stream_page_refresh(table_stream(spark, folder, "rating_feed"), tables, out, REPORT_YEAR)
    return pages.read()
