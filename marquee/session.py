"""Session settings and the shared folders jobs write to.

Jobs never pick machine-local folders. Lineage cuts go to the folder the cluster
names in ``spark.checkpoint.dir``; written tables go under ``marquee.store.root``
or, when that is unset, under the session's SQL warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

STORE_ROOT_KEY = "marquee.store.root"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "marquee",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the catalogue jobs expect.

    Adaptive execution re-plans joins at run time (broadcast only when the measured
    side is under ``spark.sql.autoBroadcastJoinThreshold``), splits skewed join
    partitions and coalesces small shuffle partitions.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64MB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, naming one only if the session has none.

    The cluster's ``spark.checkpoint.dir`` always wins. Without it (a bare test
    session) the folder is placed under the store root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{store_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def store_root(spark: SparkSession) -> str:
    """Folder under which the catalogue's own tables are written."""
    root = spark.conf.get(STORE_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local[") and sc.master != "local" and not sc.getConf().contains("spark.sql.warehouse.dir"):
        raise ValueError(f"set {STORE_ROOT_KEY} or spark.sql.warehouse.dir to a folder that all machines share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marquee"
