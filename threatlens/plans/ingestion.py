"""Ingest jobs: raw log lines to request facts, WAF events and dead letters, plus fact maintenance."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.ip import canonical_udf, to_ipv4_mapped
from threatlens.operators import ingest as ing
from threatlens.operators import reports as rep
from threatlens.plans.common import Tables, end_of_data, resolve_as_of
from threatlens.session import new_version_path, output_root
from threatlens.sources.tables import read_facts, read_range, write_facts
from threatlens.timeutil import lit_ts, shift

# Signing key of the sample producers; deployments set spark.threatlens.signing.key.
DEV_SIGNING_KEY = "fixture-signing-key"


def signing_key(spark: SparkSession, key: str | None) -> str:
    if key is not None:
        return key
    return spark.conf.get("spark.threatlens.signing.key", None) or DEV_SIGNING_KEY


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = ing.parse_log_lines(_lines(spark, tables_dir))
    return parsed.select("line_id", "source", "is_json", "dialect", "fields")


def parse_access_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = Tables(spark, tables_dir).log_lines
    return ing.parse_access_text(lines.filter(F.col("source") == "text"))


def verify_signatures(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    parsed = ing.parse_log_lines(_lines(spark, tables_dir))
    return ing.verify_signatures(parsed, signing_key(spark, key)).select("line_id", "source", "valid", "reason")


def reject_stale_events(spark: SparkSession, tables_dir: str, max_skew: float = 300) -> DataFrame:
    return ing.reject_stale(ing.parse_log_lines(_lines(spark, tables_dir)), max_skew)


def drop_replayed_nonces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.drop_replayed_nonces(ing.parse_log_lines(_lines(spark, tables_dir)))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).log_lines


def _screened(spark: SparkSession, tables_dir: str, key, max_skew) -> DataFrame:
    return ing.screen_lines(_lines(spark, tables_dir), signing_key(spark, key), max_skew)


def dead_letter_rows(spark: SparkSession, tables_dir: str, key: str | None = None, max_skew: float = 300) -> DataFrame:
    """Rejected lines with their first failing reason, written to a dead-letter table partitioned by day."""
    dead = ing.dead_letters(_screened(spark, tables_dir, key, max_skew))
    path = new_version_path(spark, "dead_letters")
    write_facts(dead, path, "dead_letters")
    return read_facts(spark, path, dead).drop("dt")


def normalize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.normalize_requests(ing.parse_log_lines(_lines(spark, tables_dir)))


def classify_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.classify_requests(Tables(spark, tables_dir).request_logs)


def infer_attack_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.infer_attack_tags(ing.parse_log_lines(_lines(spark, tables_dir)))


def promote_waf_events(spark: SparkSession, tables_dir: str, key: str | None = None,
                       max_skew: float = 300) -> DataFrame:
    """WAF events promoted from accepted lines, appended as a new slice of the WAF-event table."""
    accepted = ing.accepted_requests(_screened(spark, tables_dir, key, max_skew))
    events = ing.promote_waf_events(accepted)
    path = new_version_path(spark, "waf_events_promoted")
    write_facts(events, path, "waf_events")
    return read_facts(spark, path, events).select(
        "line_id", "event_id", "request_id", "site_id", "timestamp", "remote_addr", "country_code", "rule_id",
        "rule_msg", "rule_tag", "severity", "anomaly_score", "action_taken")


def _ingest_root(spark: SparkSession, tables_dir: str) -> str:
    """A fixed output folder per input folder, so re-running overwrites instead of duplicating."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/ingest/{tag}"


def ingest_log_lines(spark: SparkSession, tables_dir: str, key: str | None = None,
                     max_skew: float = 300) -> DataFrame:
    """Batch ingest: every line becomes a stored request row or a dead letter.

    Writes request facts partitioned by event date, promoted WAF events and
    dead letters partitioned by day. Partitions are overwritten dynamically,
    so re-running on the same input writes no duplicates. The screened lines are
    checkpointed once so the three sinks do not re-run the decoding.
    """
    from threatlens.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    screened = _screened(spark, tables_dir, key, max_skew).checkpoint(eager=True)
    accepted = ing.accepted_requests(screened).persist()
    root = _ingest_root(spark, tables_dir)
    requests = accepted.select(*ing.REQUEST_COLUMNS)
    write_facts(requests, f"{root}/request_logs", "request_logs", mode="overwrite")
    write_facts(ing.promote_waf_events(accepted), f"{root}/waf_events", "waf_events", mode="overwrite")
    write_facts(ing.dead_letters(screened), f"{root}/dead_letters", "dead_letters", mode="overwrite")
    accepted.unpersist()
    return read_facts(spark, f"{root}/request_logs", requests).select(*ing.REQUEST_COLUMNS)


def _dead(spark: SparkSession, tables_dir: str, key, max_skew) -> DataFrame:
    return ing.dead_letters(_screened(spark, tables_dir, key, max_skew))


def dead_letters_by_reason(spark: SparkSession, tables_dir: str, as_of=None, key: str | None = None,
                           max_skew: float = 300) -> DataFrame:
    """Rejections per reason over the last day of arrivals (default: the end of the arrivals)."""
    t = Tables(spark, tables_dir)
    dead = _dead(spark, tables_dir, key, max_skew)
    at = resolve_as_of(as_of, lambda: end_of_data(t.log_lines, "received_at"))
    return rep.dead_letters_by_reason(dead, at)


def dead_letters_hourly(spark: SparkSession, tables_dir: str, as_of=None, key: str | None = None,
                        max_skew: float = 300) -> DataFrame:
    t = Tables(spark, tables_dir)
    dead = _dead(spark, tables_dir, key, max_skew)
    at = resolve_as_of(as_of, lambda: end_of_data(t.log_lines, "received_at"))
    return rep.dead_letters_hourly(dead, at)


def backfill_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relabel ``unknown`` rows and rewrite only the date partitions that hold changed rows."""
    req = Tables(spark, tables_dir).request_logs
    relabeled = ing.backfill_labels(req)
    changed_days = (relabeled.filter(F.col("label_before") == "unknown")
                    .select(F.to_date("timestamp").alias("dt")).distinct())
    touched = relabeled.withColumn("dt", F.to_date("timestamp")).join(changed_days, "dt", "left_semi")
    path = new_version_path(spark, "request_logs_relabeled")
    write_facts(touched.drop("label_before", "dt"), path, "request_logs")
    return relabeled.select("request_id", "timestamp", "waf_score", "label_before", "label")


def write_partitioned_facts(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Write the request facts partitioned by date and read back ``[start, end)`` (default: the last day)."""
    req = Tables(spark, tables_dir).request_logs
    path = new_version_path(spark, "request_logs")
    write_facts(req, path, "request_logs")
    end = resolve_as_of(end, lambda: end_of_data(req))
    start = resolve_as_of(start, lambda: shift(end, -86400))
    back = read_range(spark, path, start, end, "timestamp")
    return back.select("request_id", "site_id", "timestamp", "remote_addr", "uri", "status_code", "waf_score",
                       "label", "ingested_at", "dt")


# Retention per fact table: (time column, expiry expression builder).
def _expiry(table: str):
    if table == "request_logs":
        return F.col("timestamp") + F.expr("INTERVAL 365 DAYS")
    if table == "waf_events":
        return F.col("timestamp") + F.expr("INTERVAL 2 YEARS")
    if table == "ip_features":
        return F.col("hour_bucket") + F.expr("INTERVAL 90 DAYS")
    return F.date_trunc("day", F.col("computed_at")) + F.expr("INTERVAL 30 DAYS")


RETAINED_TABLES = ("request_logs", "waf_events", "ip_features", "ip_reputation")


def apply_retention(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Drop expired rows of each fact table, writing the kept rows as a new version.

    Whole expired date partitions are simply not written; the boundary day is
    filtered row by row. Default time: the end of the request history.
    """
    t = Tables(spark, tables_dir)
    at = resolve_as_of(as_of, lambda: end_of_data(t.request_logs))
    reports = []
    for table in RETAINED_TABLES:
        df = getattr(t, table)
        kept_flag = _expiry(table) > lit_ts(at)
        counts = df.agg(F.count_if(kept_flag).alias("kept_rows"),
                        F.count_if(~kept_flag).alias("removed_rows")).collect()[0]
        write_facts(df.filter(kept_flag), new_version_path(spark, table), table)
        reports.append((table, counts["kept_rows"], counts["removed_rows"]))
    return spark.createDataFrame(reports, "table_name string, kept_rows long, removed_rows long")


def migrate_ipv6_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every dotted IPv4 address in IPv4-mapped IPv6 form, in new copies of both fact tables."""
    t = Tables(spark, tables_dir)
    req = t.request_logs.withColumn("remote_addr_v6", to_ipv4_mapped(F.col("remote_addr")))
    waf = t.waf_events.withColumn("remote_addr_v6", to_ipv4_mapped(F.col("remote_addr")))
    write_facts(req.withColumn("remote_addr", F.col("remote_addr_v6")).drop("remote_addr_v6"),
                new_version_path(spark, "request_logs_v6"), "request_logs")
    write_facts(waf.withColumn("remote_addr", F.col("remote_addr_v6")).drop("remote_addr_v6"),
                new_version_path(spark, "waf_events_v6"), "waf_events")
    return (req.select(F.lit("request_logs").alias("source_table"), F.col("request_id").alias("row_id"),
                       "remote_addr", "remote_addr_v6")
            .unionByName(waf.select(F.lit("waf_events").alias("source_table"), F.col("event_id").alias("row_id"),
                                    "remote_addr", "remote_addr_v6")))


def resolve_client_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical client address and family of every distinct stored address string."""
    addrs = Tables(spark, tables_dir).request_logs.select("remote_addr").filter(F.col("remote_addr").isNotNull())
    distinct = addrs.distinct().withColumn("_c", canonical_udf(F.col("remote_addr")))
    return distinct.select("remote_addr", F.col("_c.client_ip").alias("client_ip"), F.col("_c.family").alias("family"))
