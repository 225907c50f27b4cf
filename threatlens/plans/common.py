"""Shared plumbing of the jobs: table access and default instants."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.session import new_version_path, prepare
from threatlens.sources.tables import read
from threatlens.timeutil import to_instant


class Tables:
    """Lazy access to the tables of one deployment folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = prepare(spark)
        self.dir = tables_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        # One reader per table and job: the file listing and footer reads happen once.
        if name not in self._frames:
            self._frames[name] = read(self.spark, self.dir, name)
        return self._frames[name]


def end_of_data(df: DataFrame, col: str = "timestamp"):
    """The hour boundary just after the newest row: the report time of a finished history."""
    newest = df.agg(F.max(col).alias("m")).collect()[0]["m"]
    if newest is None:
        return None
    newest = to_instant(newest)
    return newest.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)


def resolve_as_of(as_of, default_fn):
    if as_of is not None:
        return to_instant(as_of)
    value = default_fn()
    return value if value is not None else datetime(1970, 1, 1, tzinfo=timezone.utc)


def write_snapshot(df: DataFrame, table: str) -> DataFrame:
    """Write a new version of a table and read it back, cutting the lineage."""
    spark = df.sparkSession
    path = new_version_path(spark, table)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
