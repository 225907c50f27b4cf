"""Streaming jobs: each reads a table folder as a stream, runs until caught up, and returns the final rows.

Outputs and checkpoints live at fixed places per input folder, so running a
job again resumes from its checkpoint: lines already processed are neither
lost nor written twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import ingest as ing
from threatlens.operators import sliding as sl
from threatlens.plans.common import Tables
from threatlens.plans.ingestion import signing_key
from threatlens.session import ensure_checkpoint_dir, new_version_path, output_root
from threatlens.sources.tables import read_facts, table_path, write_facts
from threatlens.streaming import streams as st


def _places(spark: SparkSession, name: str, tables_dir: str) -> tuple[str, str]:
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    checkpoints = ensure_checkpoint_dir(spark)
    return f"{output_root(spark)}/streams/{name}/{tag}", f"{checkpoints.rstrip('/')}/streams/{name}/{tag}"


def ingest_log_stream(spark: SparkSession, tables_dir: str, key: str | None = None, max_skew: float = 300,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ingest of the raw lines into requests, WAF events and dead letters."""
    Tables(spark, tables_dir)
    root, ckpt = _places(spark, "ingest", tables_dir)
    lines = st.table_stream(spark, table_path(tables_dir, "log_lines"), max_files_per_trigger)
    st.ingest_stream(lines, root, ckpt, signing_key(spark, key), max_skew).awaitTermination()
    return st.read_ingested(spark, root).select(*ing.REQUEST_COLUMNS)


def ip_feature_stream(spark: SparkSession, tables_dir: str, watermark: str = "2 hours") -> DataFrame:
    """Tumbling hourly features over the requests read as a stream."""
    Tables(spark, tables_dir)
    root, ckpt = _places(spark, "features", tables_dir)
    st.feature_stream(st.table_stream(spark, table_path(tables_dir, "request_logs")), root, ckpt,
                      watermark).awaitTermination()
    features = st.read_features(spark, root)
    # The settled hourly rows, appended to the feature table as one slice.
    path = new_version_path(spark, "ip_features")
    write_facts(features, path, "ip_features", time_col="hour_bucket")
    return read_facts(spark, path, features).drop("dt")


def rollup_stream(spark: SparkSession, tables_dir: str, watermark: str = "1 hour") -> DataFrame:
    """Hourly and daily WAF rollups maintained from the events read as a stream; returns the hourly one."""
    Tables(spark, tables_dir)
    root, ckpt = _places(spark, "rollups", tables_dir)
    for q in st.rollup_streams(st.table_stream(spark, table_path(tables_dir, "waf_events")), root, ckpt, watermark):
        q.awaitTermination()
    hourly = st.latest_per_key(spark, root, "hourly_attacks", ("site_id", "hour", "severity"))
    return hourly.select("site_id", "hour", "severity", F.col("event_count").cast("long").alias("event_count"))


def detect_sliding_stream(spark: SparkSession, tables_dir: str, watermark_seconds: int = 600) -> DataFrame:
    """Every enabled rule on 30-second ticks over the fact streams; candidates are written per tick."""
    t = Tables(spark, tables_dir)
    root, ckpt = _places(spark, "detection", tables_dir)
    req = st.table_stream(spark, table_path(tables_dir, "request_logs"))
    waf = st.table_stream(spark, table_path(tables_dir, "waf_events"))
    rules = t.alert_rules
    st.detection_stream(req, waf, rules, root, ckpt, watermark_seconds).awaitTermination()
    bounds = sl.tick_bounds(t.request_logs, t.waf_events)
    if bounds is not None:
        st.flush_detection(spark, root, rules, bounds[1])
    return st.read_candidates(spark, root).select(
        "as_of", "alert_rule_id", "site_id", "source_ip", "source_country", "group_value", "event_count")


def incident_session_stream(spark: SparkSession, tables_dir: str, watermark: str = "10 minutes", with_stored: bool = True) -> DataFrame:
    """Incidents kept current from stored ones, detection candidates and analysts' closures, all read as streams.

    The candidates are the output of the streaming detector (run first); the
    fold keeps per-(site, attack type) state with event-time timeouts and
    writes every change; the result is the latest state of each incident.
    """
    from threatlens.operators.incidents import rule_attributes
    from threatlens.streaming import incidents as si

    t = Tables(spark, tables_dir)
    detect_sliding_stream(spark, tables_dir)
    det_root, _ = _places(spark, "detection", tables_dir)
    root, ckpt = _places(spark, "incidents", tables_dir)
    cand_path = f"{det_root}/candidates"
    cands = spark.readStream.schema(spark.read.parquet(cand_path).schema).parquet(cand_path)
    actions = st.table_stream(spark, table_path(tables_dir, "analyst_actions"))
    attributes = rule_attributes(t.alert_rules)
    events = si.candidate_events(cands, attributes).unionByName(si.closure_events(actions, t.incidents))
    if with_stored:
        events = events.unionByName(si.stored_events(st.table_stream(spark, table_path(tables_dir, "incidents")), attributes))

    def write(batch: DataFrame, batch_id: int) -> None:
        st._write_batch(batch, root, "changes", batch_id)

    q = (si.incident_updates(events, watermark).writeStream.foreachBatch(write)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    return si.current_incidents(spark.read.schema(si.OUTPUT_SCHEMA + ", batch_id long").parquet(f"{root}/changes"))
