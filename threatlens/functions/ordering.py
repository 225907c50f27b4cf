"""Global positions in a sort order without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.session import ensure_checkpoint_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order`` (which must be a total order).

    The rows are range-partitioned by the sort, each partition is numbered on
    its own, and per-partition offsets (one small row per partition) are added.
    The sorted rows are checkpointed first so both passes see the same
    partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = sorted((r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    if not offsets:
        return tagged.drop("_pid").withColumn(name, F.lit(None).cast("long"))
    offsets_df = spark.createDataFrame(offsets, "_pid int, _offset long")
    numbered = (tagged.join(F.broadcast(offsets_df), "_pid")
                .withColumn(name, (F.col("_offset") + F.row_number().over(
                    Window.partitionBy("_pid").orderBy(*order))).cast("long")))
    return numbered.drop("_pid", "_offset")
