"""All deliveries merged into one current catalogue, where the last delivered version wins.

The newest line per key is found on the raw lines, by a maximum that is taken in every
task before rows are shuffled; only winning lines are parsed. A maximum does not depend on the order of lines, so
merging the same deliveries again, or late ones, gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.ingest import catalogue_folder, in_one_table
from marquee.sources.delivered import DATASET_FIELDS, data_lines, typed_columns
from marquee.sources.store import VersionedTable
from marquee.tables import TABLE_OF_DATASET, TYPED_SCHEMAS, Tables

KEYS = {
    "title.basics": ["tconst"],
    "title.ratings": ["tconst"],
    "title.principals": ["tconst", "ordering"],
    "name.basics": ["nconst"],
}


def current_rows(lines: DataFrame, dataset: str) -> DataFrame:
    """Typed rows of one dataset, one per key: that of the line loaded last, then with the greatest id.

    The winning line counts as a whole, so its nulls replace older values. Lines with a
    null in their key are left out.
    """
    fields = {f.name: c for f, c in zip(TYPED_SCHEMAS[dataset].fields, typed_columns(dataset, F.col("line")))}
    keys = [fields[name].alias(f"key_{name}") for name in KEYS[dataset]]
    keyed = data_lines(lines, dataset).select(*keys, "loaded_at", "line_id", "line")
    names = [f"key_{name}" for name in KEYS[dataset]]
    newest = keyed.dropna(subset=names).groupBy(*names).agg(F.max_by("line", F.struct("loaded_at", "line_id")).alias("line"))
    return newest.select(*fields.values())


def merge_deliveries(lines: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write the current titles, ratings, credits and people under ``path``; return them as read back."""
    out = {}
    for dataset in DATASET_FIELDS:
        table = VersionedTable(lines.sparkSession, f"{path}/{TABLE_OF_DATASET[dataset]}")
        table.write(current_rows(lines, dataset), sort_by=KEYS[dataset][0])
        out[dataset] = table.read(TYPED_SCHEMAS[dataset])
    return out


def run_merge_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalogue of the folder's deliveries, all four tables in one."""
    lines = Tables(spark, folder).tsv_lines
    return in_one_table(merge_deliveries(lines, f"{catalogue_folder(spark, folder)}/current"))
