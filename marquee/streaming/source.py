"""File-stream sources and the run-until-caught-up driver loop shared by the stream jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marquee.session import store_root
from marquee.sources.store import is_directory, stable_name


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` as they appear.

    A table written as a folder (``<name>.parquet/part-*.parquet``) is streamed file by
    file as parts land in it; a table kept as one file is streamed together with any
    ``<name>*.parquet`` files added beside it later. Files are taken in arrival order,
    with the table's own schema, however old they are: a late delivery keeps its
    original modification time and still counts.
    """
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _open(reader, spark, folder, name)


def table_so_far(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows that ``table_stream`` would deliver by now, as an ordinary table."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    return _open(spark.read.schema(schema), spark, folder, name)


def _open(reader, spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


# Layout version of stream checkpoints and state tables; a new layout starts afresh
# instead of resuming from state it cannot read.
STATE_LAYOUT = "v5"


def job_folder(spark: SparkSession, job: str, folder: str) -> str:
    """Folder holding one stream job's checkpoint and outputs for one input folder."""
    return f"{store_root(spark)}/streams/{STATE_LAYOUT}/{job}/{stable_name(folder)}"


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every file available now, committing progress to ``checkpoint``, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


@contextmanager
def persisted(batch: DataFrame):
    """A micro-batch kept for the duration of one sink write, so it is computed once."""
    kept = batch.persist()
    try:
        yield kept
    finally:
        kept.unpersist()
