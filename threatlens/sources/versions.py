"""Tables that jobs carry from run to run: numbered snapshots in a shared folder, the newest complete one counts.

Parquet has no update in place. A job reads the current snapshot, derives the next one and publishes it; a run
that dies while writing leaves a snapshot without its success mark, which readers pass over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _numbers(spark: SparkSession, folder: str, table: str, mark: str = "") -> list[int]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}/v=*{mark}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [int(status.getPath().toString().split("/v=")[-1].split("/")[0]) for status in found]


def _path(folder: str, table: str, number: int) -> str:
    return f"{folder.rstrip('/')}/{table}/v={number:012d}"


def current(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """The newest complete snapshot of a table, or None before the first."""
    complete = _numbers(spark, folder, table, "/_SUCCESS")
    return spark.read.parquet(_path(folder, table, max(complete))) if complete else None


def publish(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Write ``df`` as the table's next snapshot and read it back. Earlier snapshots stay."""
    spark = df.sparkSession
    path = _path(folder, table, max(_numbers(spark, folder, table), default=0) + 1)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
