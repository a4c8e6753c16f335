"""Table schemas and the loader for a folder of catalogue tables.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``). Reads are
lazy; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TITLE_BASICS = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("titleType", T.StringType()),
        T.StructField("primaryTitle", T.StringType()),
        T.StructField("originalTitle", T.StringType()),
        T.StructField("isAdult", T.BooleanType()),
        T.StructField("startYear", T.ShortType()),
        T.StructField("endYear", T.ShortType()),
        T.StructField("runtimeMinutes", T.ShortType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

TITLE_RATINGS = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("averageRating", T.DecimalType(10, 1)),
        T.StructField("numVotes", T.IntegerType()),
    ]
)

TITLE_PRINCIPALS = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("ordering", T.ShortType()),
        T.StructField("nconst", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("characters", T.ArrayType(T.StringType())),
    ]
)

NAME_BASICS = T.StructType(
    [
        T.StructField("nconst", T.StringType()),
        T.StructField("primaryName", T.StringType()),
        T.StructField("birthYear", T.ShortType()),
        T.StructField("deathYear", T.ShortType()),
        T.StructField("primaryProfession", T.ArrayType(T.StringType())),
        T.StructField("knownForTitles", T.ArrayType(T.StringType())),
    ]
)

# One actor page, as built and as stored (the store adds stored_at).
PAGE = T.StructType(
    [
        T.StructField("nconst", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.ShortType()),
        T.StructField("active_years", T.ShortType()),
        T.StructField("titles", T.LongType()),
        T.StructField("avg_ratings", T.DecimalType(10, 2)),
        T.StructField("friends", T.ArrayType(T.StringType())),
        T.StructField("hits", T.ArrayType(T.StringType())),
        T.StructField("generation", T.ArrayType(T.StringType())),
    ]
)

STORED_PAGE = T.StructType(PAGE.fields + [T.StructField("stored_at", T.TimestampType())])

PAGE_COLUMNS = [f.name for f in PAGE.fields]
STORED_PAGE_COLUMNS = [f.name for f in STORED_PAGE.fields]

# The four typed catalogue tables by the name of the delivered dataset.
TYPED_SCHEMAS = {
    "title.basics": TITLE_BASICS,
    "title.ratings": TITLE_RATINGS,
    "title.principals": TITLE_PRINCIPALS,
    "name.basics": NAME_BASICS,
}

# Table name of each delivered dataset once typed.
TABLE_OF_DATASET = {
    "title.basics": "title_basics",
    "title.ratings": "title_ratings",
    "title.principals": "title_principals",
    "name.basics": "name_basics",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder, by attribute name.

    ``Tables(spark, folder).title_basics`` reads ``title_basics.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        # One relation per table, so its files are listed once per job.
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.folder, name)
        return self._read[name]

    def register_views(self, *names: str) -> None:
        """Register the named tables as temporary views for SQL use."""
        for name in names:
            read_table(self.spark, self.folder, name).createOrReplaceTempView(name)
