"""Detection jobs: single detectors, the rule evaluator and the brute-force slice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import blocklist as bl
from threatlens.operators import detect as d
from threatlens.operators import incidents as inc
from threatlens.plans.common import Tables, resolve_as_of, write_snapshot
from threatlens.timeutil import lit_ts


def detect_block_rate(spark: SparkSession, tables_dir: str, as_of=None, window: int = 60,
                      threshold: float = 50) -> DataFrame:
    """Sources with many WAF blocks in the last minute (default: at the busiest tick)."""
    t = Tables(spark, tables_dir)
    waf = t.waf_events
    as_of = resolve_as_of(as_of, lambda: d.peak_tick(waf.filter(F.col("action_taken") == "block"), window))
    return d.detect_block_rate(waf, as_of, window, threshold)


def detect_brute_force(spark: SparkSession, tables_dir: str, as_of=None, window: int = 300,
                       threshold: float = 20) -> DataFrame:
    """Failed logins per site, address and country, with the endpoints they targeted."""
    t = Tables(spark, tables_dir)
    req = t.request_logs
    as_of = resolve_as_of(as_of, lambda: d.peak_tick(req.filter(d.failed_login_rows(req)), window))
    return d.detect_brute_force(req, as_of, window, threshold)


def detect_rule_tag(spark: SparkSession, tables_dir: str, as_of=None, tag: str = "waf/sqli",
                    min_score: int = 0) -> DataFrame:
    """Hits of one rule tag in the five minutes before ``as_of``."""
    t = Tables(spark, tables_dir)
    waf = t.waf_events
    as_of = resolve_as_of(as_of, lambda: d.peak_tick(
        waf.filter((F.col("rule_tag") == tag) & (F.col("anomaly_score") >= min_score)), 300))
    return d.detect_rule_tag(waf, as_of, tag, min_score)


def detect_traffic_spike(spark: SparkSession, tables_dir: str, as_of=None, window: int = 300,
                         multiplier: float = 3.0) -> DataFrame:
    """Sites whose last-window traffic is a multiple of their hourly baseline."""
    t = Tables(spark, tables_dir)
    req = t.request_logs
    as_of = resolve_as_of(as_of, lambda: d.peak_tick(req, window))
    return d.detect_traffic_spike(req, as_of, window, multiplier)


def detect_cross_site_ip(spark: SparkSession, tables_dir: str, as_of=None, window: int = 600,
                         min_sites: int = 2) -> DataFrame:
    t = Tables(spark, tables_dir)
    waf = t.waf_events
    as_of = resolve_as_of(as_of, lambda: d.peak_tick(waf, window))
    return d.detect_cross_site_ip(waf, as_of, window, min_sites)


def detect_cross_site_ua(spark: SparkSession, tables_dir: str, as_of=None, window: int = 600,
                         min_sites: int = 2) -> DataFrame:
    t = Tables(spark, tables_dir)
    req = t.request_logs
    as_of = resolve_as_of(as_of, lambda: d.peak_tick(req.filter(F.octet_length("user_agent") > 10), window))
    return d.detect_cross_site_ua(req, as_of, window, min_sites)


def evaluate_alert_rules(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every enabled rule at one instant (default: the busiest five minutes of WAF events)."""
    t = Tables(spark, tables_dir)
    waf = t.waf_events
    as_of = resolve_as_of(as_of, lambda: d.peak_tick(waf, 300))
    return d.evaluate_rules(t.alert_rules, t.request_logs, waf, as_of)


def brute_force_to_blocks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Failed-login bursts at one instant become incidents, confidence scores and blocks.

    Writes the new incidents and a new blocklist snapshot with the auto blocks
    merged in, and returns one row per candidate.
    """
    t = Tables(spark, tables_dir)
    req = t.request_logs
    as_of = resolve_as_of(as_of, lambda: d.peak_tick(req.filter(d.failed_login_rows(req)), 300))
    cands = d.detect_brute_force(req, as_of)
    opened = lit_ts(as_of)
    incidents = cands.select(
        inc.incident_id(F.col("site_id"), F.lit("brute_force"), F.col("source_ip"), F.col("source_country"),
                        opened).alias("id"),
        "site_id", F.lit("brute_force").alias("attack_type"), F.lit("HIGH").alias("severity"),
        F.lit("OPEN").alias("status"), "source_ip", "source_country", "event_count", "endpoints_targeted",
        opened.alias("first_seen"), opened.alias("last_seen"), opened.alias("opened_at"))
    live = inc.live_outlier_score(incidents, t.ip_reputation)
    scored = (incidents.join(live, "id", "left")
              .withColumn("confidence_score", inc.confidence(
                  inc.severity_points(F.col("severity")), inc.volume_points(F.col("event_count")),
                  F.when(F.col("source_ip").isNull(), F.lit(0)).otherwise(inc.boost_points(F.col("live_score")))))
              .drop("live_score"))
    decisions = inc.decide_auto_blocks(scored)
    full = scored.join(decisions.drop("source_ip"), "id")
    stored = write_snapshot(full, "incidents")
    blocking = stored.filter(F.col("auto_blocked"))
    write_snapshot(bl.upsert_auto_blocks(t.ip_blocklist, blocking), "ip_blocklist")
    return stored.select("site_id", "source_ip", "source_country", "event_count",
                         F.col("confidence_score").alias("confidence"), "auto_blocked", "block_ttl_seconds")


def detect_sliding_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enabled rule at every 30-second tick over the stored history (the batch twin of the stream)."""
    from threatlens.operators import sliding as sl
    t = Tables(spark, tables_dir)
    return sl.detect_sliding(t.request_logs, t.waf_events, t.alert_rules)
