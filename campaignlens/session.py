"""Session settings and shared storage locations.

The library never picks a machine-local scratch folder on its own: durable
state (published tables, stream checkpoints, lineage cuts) goes under the
locations the cluster names in its configuration.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the reports are tuned for: adaptive execution re-plans joins from
# runtime sizes (broadcast only when the measured side is small), splits skewed
# partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # With a generous spark.sql.shuffle.partitions on the cluster, adaptive
    # execution merges small shuffle partitions towards this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "campaignlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (a local session), the warehouse folder is
    used instead, and registered so that ``DataFrame.checkpoint`` works.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = warehouse_root(spark).rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Where published report tables live: ``campaignlens.warehouse`` if set,
    else the session's SQL warehouse folder."""
    root = _conf(spark, "campaignlens.warehouse") or _conf(spark, "spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_id() -> str:
    """A short random id for one run's folders."""
    return uuid.uuid4().hex[:12]
