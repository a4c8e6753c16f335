"""Session helpers: the cluster's checkpoint folder wins; the store root follows the setting."""

from __future__ import annotations

from marquee.session import STORE_ROOT_KEY, checkpoint_dir, store_root


def test_checkpoint_folder_is_the_sessions(spark):
    current = spark.sparkContext.getCheckpointDir()
    assert current
    assert checkpoint_dir(spark) == current


def test_store_root_follows_the_setting(spark, scratch):
    old = spark.conf.get(STORE_ROOT_KEY, None)
    try:
        spark.conf.set(STORE_ROOT_KEY, f"{scratch}/elsewhere/")
        assert store_root(spark) == f"{scratch}/elsewhere"
        spark.conf.unset(STORE_ROOT_KEY)
        assert store_root(spark).endswith("/marquee")
        assert store_root(spark).startswith(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"))
    finally:
        if old is not None:
            spark.conf.set(STORE_ROOT_KEY, old)
