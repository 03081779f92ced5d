"""Spark session settings for running the jobs.

On a cluster the session comes from the platform; ``get_session`` only fills
in what is unset. ``checkpoint_dir`` reads ``spark.checkpoint.dir`` from the
session, the shared folder every executor can reach.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Voucher typing is CPU-heavy per byte, so keep coalesced partitions small
    # enough that every core gets work after a shuffle of compact rows.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
}


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "khata", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir() or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured shared checkpoint folder; set ``fallback`` only where none is set."""
    current = checkpoint_dir(spark)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if "://" not in fallback:
        os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def working_dir(spark: SparkSession) -> str:
    """Shared folder for job state: the cluster's checkpoint folder.

    On a local session without one, a fresh folder under the system temporary
    directory is made and registered; on a cluster the setting is required.
    """
    current = checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    import tempfile

    path = tempfile.mkdtemp(prefix="khata-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path
