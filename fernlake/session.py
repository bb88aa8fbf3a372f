"""Session settings and the shared work folder.

Jobs compute timestamps in UTC: naive ISO text is read as UTC and every
"local" value is derived with an explicit offset, never from the session
zone.  Stores written by the load jobs live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), which also receives the
checkpoints that cut long lineages in iterative jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "fernlake",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(_DEFAULT_CONF)
    conf["spark.driver.memory"] = driver_memory
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on; safe to call repeatedly.

    Constraint propagation is switched off: the typed-table plans carry
    wide generated expressions (payload extraction, sentinel keys) whose
    inferred constraints grow combinatorially once they meet a join, while
    the filters they would add are already written explicitly.  A JSON
    object that repeats a key is still an object: its last value counts.
    Parsed payloads are staged as they are: each is read once, as a whole, so
    splitting them into columns by a guessed schema costs more than it saves.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.variant.inferShreddingSchema", "false")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent (a bare local session) the session's
    warehouse folder is used and registered as the checkpoint folder, so
    ``DataFrame.checkpoint()`` works as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/fernlake/{purpose}-{uuid.uuid4().hex[:12]}"
