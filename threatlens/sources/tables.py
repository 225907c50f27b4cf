"""Reading and writing the platform's tables.

Fact tables are stored as Parquet partitioned by the UTC event date ``dt`` and
sorted within partitions by the table's sort key, so a time-range read prunes
whole partitions and row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.timeutil import in_range, to_instant

# The tables of a deployment, one Parquet dataset each.
TABLES = (
    "log_lines", "request_logs", "waf_events", "ip_features", "ip_reputation", "alert_rules",
    "incidents", "analyst_actions", "ip_blocklist", "geo_networks", "metric_samples", "users",
    "waf_signatures", "clean_addresses",
)

# Sort key of each fact table inside its date partitions.
SORT_KEYS = {
    "request_logs": ("site_id", "timestamp", "remote_addr"),
    "waf_events": ("site_id", "timestamp", "severity"),
    "ip_features": ("ip", "hour_bucket"),
    "ip_reputation": ("ip", "computed_at"),
    "dead_letters": ("rejected_at",),
}

# Event-time column of each fact table.
TIME_COLUMNS = {
    "request_logs": "timestamp",
    "waf_events": "timestamp",
    "ip_features": "hour_bucket",
    "ip_reputation": "computed_at",
    "dead_letters": "rejected_at",
    "log_lines": "received_at",
}


def table_path(base: str, name: str) -> str:
    base = base.rstrip("/")
    return f"{base}/{name}.parquet"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a deployment folder holding ``<name>.parquet`` datasets."""
    return spark.read.parquet(table_path(base, name))


def write_facts(df: DataFrame, path: str, table: str, time_col: str | None = None,
                mode: str = "errorifexists") -> str:
    """Append-style write of a fact table, partitioned by date and sorted by its key."""
    time_col = time_col or TIME_COLUMNS.get(table, "timestamp")
    keys = SORT_KEYS.get(table, (time_col,))
    out = df.withColumn("dt", F.to_date(F.col(time_col)))
    # Range partitioning on (dt, sort key) splits a heavy day over several
    # tasks and keeps each output file sorted, so min/max statistics prune well.
    writer = (out.repartitionByRange("dt", *keys)
              .sortWithinPartitions("dt", *keys)
              .write.mode(mode).partitionBy("dt"))
    if mode == "overwrite":
        # Replace only the dates this write holds; other dates stay.
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def read_facts(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a table written by ``write_facts``, also when it holds no rows."""
    from pyspark.sql import types as T
    schema = T.StructType([f for f in like.schema.fields if f.name != "dt"] + [T.StructField("dt", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def read_range(spark: SparkSession, path: str, start=None, end=None, time_col: str = "timestamp") -> DataFrame:
    """Rows of a date-partitioned table with ``start <= time < end``.

    The extra predicate on ``dt`` lets the scan skip whole partitions; the
    predicate on the time column trims the boundary days.
    """
    df = spark.read.parquet(path)
    if start is not None:
        df = df.filter(F.col("dt") >= F.lit(to_instant(start).date()))
    if end is not None:
        df = df.filter(F.col("dt") <= F.lit(to_instant(end).date()))
    return df.filter(in_range(time_col, start, end))
