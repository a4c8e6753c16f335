"""The whole catalogue job: ingest delivered lines, write the rankings, store the pages.

Steps run in order and the first failure stops the run (an exception propagates
before any later step starts). Every step writes with overwrite or a new table
version, so a second run over the same lines gives the same outputs. Nothing is
de-duplicated: a line delivered twice gives two rows, and joins match every copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.columns import REPORT_YEAR
from marquee.plans.ingest import ingest
from marquee.plans.profiles import actor_pages
from marquee.plans.rankings import ranking_lines, write_ranking_report
from marquee.session import store_root
from marquee.sources.delivered import DATASET_FIELDS, lines_from_text_folder
from marquee.sources.pages import PageTable
from marquee.sources.store import stable_name
from marquee.tables import PAGE_COLUMNS, TABLE_OF_DATASET, Tables


def run_catalogue(lines: DataFrame, out: str, as_of_year: int | None = None) -> DataFrame:
    """Ingest ``lines``, write the report and the page table under ``out``; return the pages.

    Layout under ``out``: ``tables/<table>`` for the four typed tables,
    ``report`` for the ranking text and ``pages`` for the versioned page table.
    """
    spark = lines.sparkSession
    typed = {}
    for dataset in DATASET_FIELDS:
        typed[TABLE_OF_DATASET[dataset]] = ingest(lines, dataset, f"{out}/tables/{TABLE_OF_DATASET[dataset]}")
    titles, ratings = typed["title_basics"], typed["title_ratings"]
    principals, people = typed["title_principals"], typed["name_basics"]
    write_ranking_report(ranking_lines(titles, ratings, principals, people), f"{out}/report")
    pages = actor_pages(people, principals, titles, ratings, as_of_year)
    return PageTable(spark, f"{out}/pages").replace(pages).select(*PAGE_COLUMNS)


def run_catalogue_from_text(spark: SparkSession, delivery_folder: str, out: str, as_of_year: int | None = None) -> DataFrame:
    """The catalogue job over a folder of delivered text files (plain or gzip)."""
    return run_catalogue(lines_from_text_folder(spark, delivery_folder), out, as_of_year)


def run_catalogue_run(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue job over the folder's table of delivered lines, ages at the report year."""
    out = f"{store_root(spark)}/catalogue_run/{stable_name(folder)}"
    return run_catalogue(Tables(spark, folder).tsv_lines, out, REPORT_YEAR)
