"""Loading of gateway log files: each file once, whatever its age, with a manifest of what was loaded.

A load writes its rows into folders of its own and then publishes the manifest that names them. Readers follow the
manifest, so a load that dies halfway leaves nothing to see, and the next one takes the same files again.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import ingest as ing
from threatlens.session import ensure_checkpoint_dir, prepare
from threatlens.sources.logs import placed_lines, with_line_numbers
from threatlens.sources.tables import read_facts, write_facts
from threatlens.sources.versions import current, publish

FILE_BITS = 36  # a line id is the file's number in the manifest, then the line's number in the file

COUNTS = "lines long, accepted long, malformed long, invalid long, attacks long, first_event timestamp, last_event timestamp"
MANIFEST = f"file_name string, file_number long, load string, loaded_at timestamp, {COUNTS}"


def new_files(spark: SparkSession, folder: str, known: DataFrame, pattern: str) -> list[tuple[str, str, str]]:
    """Name, path and encoded path of the folder's files that no load has taken. File names identify files."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    named = found.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "path", F.col("_metadata.file_path").alias("file"))
    return sorted(tuple(r) for r in named.join(known, "file_name", "left_anti").collect())


def sinks(screened: DataFrame) -> dict[str, DataFrame]:
    """The tables that screened lines become: requests, promoted WAF events, and dead letters with their file."""
    accepted = ing.accepted_requests(screened)
    dead = ing.dead_letters(screened).join(screened.select("line_id", "file_name").filter("reject_reason is not null"), "line_id")
    return {"request_logs": accepted.select(*ing.REQUEST_COLUMNS), "waf_events": ing.promote_waf_events(accepted), "dead_letters": dead}


def load_log_files(spark: SparkSession, folder: str, root: str, pattern: str = "*.log") -> DataFrame:
    """Load the files of ``folder`` that are not in the manifest under ``root`` yet; returns the whole manifest.

    Files must be complete: one that grows after its load is not read again. Empty files are passed over. Requests, WAF events and dead letters
    are read back with ``read_loaded``.
    """
    ensure_checkpoint_dir(prepare(spark))
    manifest = current(spark, root, "manifest")
    if manifest is None:
        manifest = spark.createDataFrame([], MANIFEST)
    files = new_files(spark, folder, manifest.select("file_name"), pattern)
    if not files:
        return manifest
    first = (manifest.agg(F.max("file_number")).first()[0] or 0) + 1
    numbered = spark.createDataFrame([(name, file, first + i) for i, (name, _, file) in enumerate(files)],
                                     "file_name string, file string, file_number long")
    # Names are no patterns, whatever characters they hold.
    paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", path) for _, path, _ in files]
    raw = spark.read.format("text").load(paths)
    screened = with_line_numbers(ing.screen_trusted(placed_lines(raw, "gateway")).checkpoint()).join(numbered, "file")
    screened = screened.withColumn("line_id", F.shiftleft("file_number", FILE_BITS) + F.col("line"))

    load = f"l{uuid.uuid4().hex}"
    for table, rows in sinks(screened).items():
        write_facts(rows, f"{root}/{table}/load={load}", table)
    ok, reason = F.col("reject_reason").isNull(), F.col("reject_reason")
    counts = screened.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(ok).alias("accepted"), F.count_if(reason == "malformed_json").alias("malformed"),
        F.count_if(reason == "invalid_field").alias("invalid"), F.count_if(ok & ing.attack_line()).alias("attacks"),
        F.min(F.when(ok, F.col("event_ts"))).alias("first_event"), F.max(F.when(ok, F.col("event_ts"))).alias("last_event"))
    loaded = numbered.join(counts, "file_name", "left").fillna(0).select(
        "file_name", "file_number", F.lit(load).alias("load"), F.current_timestamp().alias("loaded_at"), *[c.split()[0] for c in COUNTS.split(", ")])
    return publish(manifest.unionByName(loaded), root, "manifest")


def read_loaded(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows that all finished loads wrote to ``request_logs``, ``waf_events`` or ``dead_letters``."""
    no_lines = spark.createDataFrame([], "value string, received_at timestamp, line_id long, file_name string")
    like = sinks(ing.screen_trusted(no_lines))[table]
    rows = read_facts(spark, f"{root}/{table}", like.withColumn("load", F.lit("")))
    manifest = current(spark, root, "manifest")
    loads = manifest.select("load").distinct() if manifest is not None else spark.createDataFrame([], "load string")
    return rows.join(loads, "load", "left_semi").select(*like.columns)
