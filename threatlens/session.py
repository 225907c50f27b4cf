"""Session settings and storage locations shared by all jobs."""

from __future__ import annotations

import os
import sys
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all truncation to hours and days,
# adaptive execution for skewed keys and small shuffles.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Duplicate keys in a decoded JSON object: the last one wins.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def ship_code() -> None:
    """Send this package's Arrow-batched helpers to Python workers by value.

    Workers then need no installed copy of the package: the few functions
    that run inside tasks travel with the task, as closures do.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on to a running session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_code()
    return spark


def build_session(master: str | None = None, app: str = "threatlens", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    Master and number of shuffle partitions are left to ``spark-submit`` unless given.
    """
    builder = (SparkSession.builder.appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    ship_code()
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    ``spark.threatlens.output.dir`` wins; else a folder under the cluster's
    ``spark.checkpoint.dir``; else the SQL warehouse directory, which a
    cluster points at shared storage.
    """
    explicit = spark.conf.get("spark.threatlens.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/threatlens"
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return warehouse.rstrip("/") + "/threatlens"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the output root only where none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (output_root(spark) + "/checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def new_version_path(spark: SparkSession, table: str) -> str:
    """A fresh versioned folder for a table snapshot; never a path being read."""
    return f"{output_root(spark)}/{table}/v={uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
