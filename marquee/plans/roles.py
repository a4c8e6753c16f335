"""Role names of credits, put together again after loading split them at commas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.quality import dedup_credits
from marquee.session import store_root
from marquee.sources.store import VersionedTable, stable_name
from marquee.tables import Tables

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
# A JSON array of strings only; Spark's own parser also takes numbers and nested values as text.
_STRINGS = rf"\A{_SPACE}\[{_SPACE}(?:{_STRING}{_SPACE}(?:,{_SPACE}{_STRING}{_SPACE})*+)?\]{_SPACE}\z"


def delivered_characters(principals: DataFrame) -> DataFrame:
    """Distinct credits that have characters, with their text as ``delivered`` and whether it is ``readable``."""
    items = F.transform("characters", lambda item: F.coalesce(item, F.lit("")))
    credits = dedup_credits(principals.where("characters is not null"))
    return credits.withColumn("delivered", F.array_join(items, ",")).withColumn("readable", F.col("delivered").rlike(_STRINGS))


def character_roles(principals: DataFrame) -> DataFrame:
    """One row per role played; ``position`` counts a credit's roles from 0.

    Credits whose characters are no array of strings give no row (``unreadable_characters``).
    """
    roles = F.from_json("delivered", "array<string>", {"allowSingleQuotes": "false"})
    return (
        delivered_characters(principals)
        .where("readable")
        .select("tconst", "ordering", "nconst", F.posexplode(roles).alias("position", "role"))
    )


def unreadable_characters(principals: DataFrame) -> DataFrame:
    """Credits whose characters are no array of strings, with the delivered text."""
    return delivered_characters(principals).where("not readable").drop("readable", "characters")


def run_character_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Roles of all credits; unreadable ones are set aside in a table under the store root."""
    principals = Tables(spark, folder).title_principals
    aside = VersionedTable(spark, f"{store_root(spark)}/unreadable_characters/{stable_name(folder)}")
    aside.write(unreadable_characters(principals))
    return character_roles(principals)
