"""Raw log files as line tables, in batch or as a stream.

Each file line becomes one row shaped like the stored ``log_lines`` table:
``line_id`` (in batch from the file and the line's number in it, so it stays when other files come), ``source`` (the shipper's trust class, given by the caller),
``received_at`` (the file's modification time, when the shipper wrote it)
and ``value`` (the line, unchanged). The line tables feed the same ingest
operators as stored lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def placed_lines(files: DataFrame, source: str) -> DataFrame:
    """Lines of a text reader with the file, the part of it that one task reads, and a number that runs within the part."""
    meta = F.col("_metadata")
    return files.select(meta.getField("file_path").alias("file"), meta.getField("file_block_start").alias("part"),
                        F.monotonically_increasing_id().alias("running"), F.lit(source).alias("source"),
                        meta.getField("file_modification_time").alias("received_at"), F.col("value"))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace part and running by ``line``, the number of the line in its file, from 1.

    One row per part says how many lines come before it, so the lines themselves are not sorted.
    """
    parts = lines.groupBy("file", "part").agg(F.min("running").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    line = (F.col("running") - F.col("_first") + F.col("_before") + 1).alias("line")
    return lines.join(parts, ["file", "part"]).select(*[c for c in lines.columns if c not in ("part", "running")], line)


# Spark itself skips files that are over a week older than the newest one.
ANY_AGE = "36500d"


def read_raw_logs(spark: SparkSession, path: str, source: str = "gateway", streaming: bool = False,
                  max_file_age: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newline-delimited log files under ``path`` as (line_id, source, received_at, value).

    Streams take files of any age unless ``max_file_age`` is given, and can cap
    the files taken per micro-batch.
    """
    if streaming:
        reader = spark.readStream.format("text").option("maxFileAge", max_file_age or ANY_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines, place = placed_lines(reader.load(path), source), ("part", "running")
    else:
        lines, place = with_line_numbers(placed_lines(spark.read.format("text").load(path), source)), ("line",)
    return lines.select(F.xxhash64("file", *place).alias("line_id"), "source", "received_at", "value")
