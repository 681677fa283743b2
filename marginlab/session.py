"""Spark session defaults and the shared working folder.

The settings matter at scale: adaptive execution re-plans joins at run time
(it turns a sort-merge join into a broadcast join only when the measured side
is small, and splits skewed partitions), and the parquet reader keeps
timestamps without zone as ``timestamp_ntz``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "marginlab", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` so a
    partition holds roughly 128-256 MB of shuffled data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Stage outputs and checkpoints go below it.  A local session without the
    setting gets a fresh folder of its own; on a cluster the setting must be
    given, because a machine-local folder is not visible to other executors.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="marginlab-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return _checkpoint_dir(spark).rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder for one run's outputs."""
    return os.path.join(shared_dir(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
