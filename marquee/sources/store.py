"""A versioned Parquet table: every write is a new complete version.

Overwriting a Parquet folder that the same plan reads deletes the input before the
plan has read it, so merges never overwrite in place. Each write goes to a fresh
``version=NNNNNNNN`` folder; Spark's commit protocol writes ``_SUCCESS`` only once
every task has committed, and readers take the newest version that has it. The
previous version therefore stays readable until the new one is complete.

Writers need no lock. Each writes to a folder of its own and then renames it to the
next version, which the file system does for one writer only. A writer that changes
the current content (``update``) starts again from the newer version if another one
came first, so no change is lost, whatever the writers' clocks say and however long
they take. The file system's rename of a folder must be atomic, as on HDFS and local
disks.

File-system calls go through the Hadoop ``FileSystem`` of the session. Object stores
rename a folder file by file, so two writers at once are not safe there.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "version="
_VERSION_RE = re.compile(r"^version=(\d+)$")
ATTEMPT_PREFIX = "_attempt-"


def stable_name(text: str) -> str:
    """A short, stable folder name derived from a path or other text."""
    return hashlib.sha1(text.rstrip("/").encode("utf-8")).hexdigest()[:12]


class _Fs:
    """Minimal file-system access through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)

    def exists(self, name: str | None = None) -> bool:
        return bool(self._fs.exists(self.child(name) if name else self._path))

    def list_names(self) -> list[tuple[str, int]]:
        if not self._fs.exists(self._path):
            return []
        return [(st.getPath().getName(), int(st.getModificationTime())) for st in self._fs.listStatus(self._path)]

    def rename_new(self, name: str, new_name: str) -> bool:
        """Rename a folder in one step; False, with nothing changed, if the new name is taken."""
        files = self._jvm.org.apache.hadoop.fs
        context = files.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        options = self._gateway.new_array(files.Options.Rename, 0)
        try:
            context.rename(self.child(name), self.child(new_name), options)
            return True
        except Py4JJavaError:
            if self.exists(new_name):
                return False
            raise

    def delete_folder(self, name: str) -> None:
        self._fs.delete(self.child(name), True)


class VersionedTable:
    """A table folder holding numbered, complete versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self, sub: str | None = None) -> _Fs:
        return _Fs(self.spark, f"{self.path}/{sub}" if sub else self.path)

    def versions(self) -> list[int]:
        """Numbers of all version folders, complete or not, ascending."""
        found = []
        for name, _ in self._fs().list_names():
            m = _VERSION_RE.match(name)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def committed_versions(self) -> list[int]:
        """Numbers of the complete versions (with ``_SUCCESS``), ascending."""
        return [v for v in self.versions() if self._fs(self._version_dir(v)).exists("_SUCCESS")]

    def latest(self) -> int | None:
        complete = (v for v in reversed(self.versions()) if self._fs(self._version_dir(v)).exists("_SUCCESS"))
        return next(complete, None)

    def exists(self) -> bool:
        return self.latest() is not None

    @staticmethod
    def _version_dir(v: int) -> str:
        return f"{VERSION_PREFIX}{v:08d}"

    def version_path(self, v: int) -> str:
        return f"{self.path}/{self._version_dir(v)}"

    def folders(self, v: int) -> list[str]:
        """Names of the partition folders of version ``v``."""
        return [name for name, _ in self._fs(self._version_dir(v)).list_names() if "=" in name]

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The newest complete version; an empty table of ``schema`` if there is none."""
        v = self.latest()
        if v is None:
            if schema is None:
                raise FileNotFoundError(f"no complete version under {self.path}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(v))

    def write(
        self,
        df: DataFrame,
        sort_by: str | None = None,
        partitions: int | None = None,
        fmt: str = "parquet",
        partition_by: list[str] | None = None,
    ) -> int:
        """Write ``df`` as the next version and return its number.

        With ``sort_by``, each file is sorted by that key and carries a bloom filter on
        it, so a lookup by key reads only the row groups that may hold it. Rows stay in
        the partitions they come in, unless ``partitions`` asks for another number. ``partition_by`` lays the version out in folders by
        those columns. Nothing already written is touched: a version that a failed
        writer left without its commit marker keeps its number unused.
        """
        attempt = self._save(df, sort_by, partitions, fmt, partition_by)
        while True:
            version = self._next()
            if self._fs().rename_new(attempt, self._version_dir(version)):
                return version

    def update(
        self,
        change: Callable[[DataFrame], DataFrame],
        schema: T.StructType,
        sort_by: str | None = None,
        partition_by: list[str] | None = None,
    ) -> int:
        """Write ``change(current content)`` as the next version and return its number.

        If another writer commits in the meantime, the change is made again to what
        that one wrote.
        """
        while True:
            version = self._next()
            attempt = self._save(change(self.read(schema)), sort_by, None, "parquet", partition_by)
            if self._fs().rename_new(attempt, self._version_dir(version)):
                return version
            self._fs().delete_folder(attempt)

    def _next(self) -> int:
        existing = self.versions()
        return existing[-1] + 1 if existing else 1

    def _save(
        self, df: DataFrame, sort_by: str | None, partitions: int | None, fmt: str, partition_by: list[str] | None
    ) -> str:
        """Write ``df`` to a new folder of its own and return the folder's name."""
        attempt = f"{ATTEMPT_PREFIX}{uuid.uuid4().hex}"
        out = df
        if sort_by is not None:
            out = (df.repartition(partitions, sort_by) if partitions else df).sortWithinPartitions(sort_by)
        writer = out.write.mode("errorifexists").format(fmt)
        if sort_by is not None:
            writer = writer.option(f"parquet.bloom.filter.enabled#{sort_by}", "true")
            # Sized by the keys it holds; a filter of the fixed default size takes 1 MB in every file.
            writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.path}/{attempt}")
        return attempt


def upsert_by_key(table: VersionedTable, rows: DataFrame, keys: list[str], schema: T.StructType) -> int:
    """Write a new version holding ``rows`` plus every stored row whose key they do not carry.

    Replaying the same rows gives the same table, which makes it a safe sink for
    micro-batches that may run again after a restart.
    """
    names = schema.fieldNames()

    def merge(current: DataFrame) -> DataFrame:
        kept = current.select(*names).join(rows.select(*keys).distinct(), keys, "left_anti")
        return kept.unionByName(rows.select(*names))

    return table.update(merge, schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the session's file system."""
    return _Fs(spark, path).exists()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written as many files) rather than one file."""
    fs = _Fs(spark, path)
    return fs.exists() and bool(fs._fs.getFileStatus(fs._path).isDirectory())
