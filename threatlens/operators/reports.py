"""Dashboard reports, rollups and top-k listings.

All are single-pass grouped aggregations with partial (map-side) aggregation.
Top-k reports sort and cut with ``orderBy().limit()`` (a distributed
take-ordered) and number only the ``k`` surviving rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.timeutil import in_window, seconds_between, slice_window

# Severity rank used to pick the severity of the worst-scoring hit, highest first.
SEVERITY_RANK = ("CRITICAL", "ERROR", "HIGH", "MEDIUM", "WARNING", "NOTICE", "LOW", "INFO")

HIGH_SEVERITIES = ("HIGH", "ERROR")
SITE_HIGH_SEVERITIES = ("CRITICAL", "HIGH", "ERROR")


def _clamp_hours(hours: int) -> int:
    return max(1, min(168, int(hours)))


def _scope(df: DataFrame, as_of, hours: int, site: str | None) -> DataFrame:
    rows = slice_window(df, "timestamp", as_of, _clamp_hours(hours) * 3600)
    if site is not None:
        rows = rows.filter(F.col("site_id") == F.lit(site))
    return rows


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def overview(requests: DataFrame, as_of, hours: int = 24, site: str | None = None,
             exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Headline counts; distinct addresses exact, or HyperLogLog++ for very large ranges."""
    rows = _scope(requests, as_of, hours, site)
    distinct = (F.count_distinct("remote_addr") if exact
                else F.approx_count_distinct("remote_addr", rsd=rsd))
    return rows.agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("waf_score") > 0).alias("waf_hits"),
        F.count_if(F.col("waf_action") == "block").alias("blocked"),
        F.count_if(F.col("status_code") >= 500).alias("server_errors"),
        distinct.cast("long").alias("unique_ips"))


def top_attack_types(waf: DataFrame, as_of, hours: int = 24, site: str | None = None, k: int = 5) -> DataFrame:
    counts = _scope(waf, as_of, hours, site).groupBy("rule_tag").agg(F.count(F.lit(1)).alias("events"))
    return _ranked(counts, [F.col("events").desc(), F.col("rule_tag").asc_nulls_first()], k)


def top_attacking_ips(waf: DataFrame, as_of, hours: int = 24, site: str | None = None, k: int = 10) -> DataFrame:
    counts = _scope(waf, as_of, hours, site).groupBy("remote_addr", "country_code").agg(
        F.count(F.lit(1)).alias("hits"), F.max("anomaly_score").alias("max_score"))
    return _ranked(counts, [F.col("hits").desc(), F.col("remote_addr").asc_nulls_first(),
                            F.col("country_code").asc_nulls_first()], k)


INTERVALS = {"5 minutes": 300, "1 hour": 3600, "1 day": 86400}


def attack_timeline(waf: DataFrame, as_of, hours: int = 24, interval: str = "1 hour", site: str | None = None,
                    high=HIGH_SEVERITIES) -> DataFrame:
    """Events per epoch-aligned bucket with critical and high counts; empty buckets omitted."""
    if interval not in INTERVALS:
        raise ValueError(f"interval must be one of {sorted(INTERVALS)}")
    rows = _scope(waf, as_of, hours, site)
    bucket = F.window("timestamp", interval).start
    return (rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
        F.count_if(F.col("severity").isin(*high)).alias("high"))
        .orderBy("bucket"))


def site_risk(waf: DataFrame, as_of, high=SITE_HIGH_SEVERITIES) -> DataFrame:
    rows = slice_window(waf, "timestamp", as_of, 24 * 3600)
    agg = rows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("severity").isin(*high)).alias("high_events"),
        F.max("timestamp").alias("last_event"))
    risk = (F.when(F.col("high_events") > 100, "CRITICAL").when(F.col("high_events") > 20, "HIGH")
            .when(F.col("high_events") > 0, "MEDIUM").otherwise("CLEAN"))
    return agg.withColumn("risk", risk).orderBy(F.col("high_events").desc(), F.col("site_id"))


def hourly_attacks(waf: DataFrame) -> DataFrame:
    """Event counts per (site, UTC hour, severity): the mergeable hourly rollup."""
    return (waf.groupBy("site_id", F.date_trunc("hour", "timestamp").alias("hour"), "severity")
            .agg(F.count(F.lit(1)).alias("event_count")))


def merge_hourly(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold the rollup of new rows into a stored rollup: counts add up."""
    return (previous.unionByName(delta).groupBy("site_id", "hour", "severity")
            .agg(F.sum("event_count").cast("long").alias("event_count")))


def severity_rank(severity: Column) -> Column:
    """Higher is worse; unknown severities rank lowest."""
    expr = F.lit(0)
    for i, name in enumerate(reversed(SEVERITY_RANK)):
        expr = F.when(severity == name, F.lit(i + 1)).otherwise(expr)
    return expr


def daily_ip_rollup(waf: DataFrame) -> DataFrame:
    """Per (site, day, address): hits, worst score and the severity of the worst-scoring hit.

    The worst hit is ``max(struct(score, severity rank, severity))``, which
    merges exactly, so partial rollups combine without summing maxima.
    """
    worst = F.max(F.struct(F.col("anomaly_score").alias("s"), severity_rank(F.col("severity")).alias("r"),
                           F.col("severity").alias("v")))
    agg = waf.groupBy("site_id", F.to_date("timestamp").alias("day"), "remote_addr").agg(
        F.count(F.lit(1)).alias("hit_count"), worst.alias("_w"))
    return agg.select("site_id", "day", "remote_addr", "hit_count", F.col("_w.s").alias("max_score"),
                      F.col("_w.v").alias("worst_severity"))


def merge_daily_ip(previous: DataFrame, delta: DataFrame) -> DataFrame:
    both = previous.unionByName(delta)
    worst = F.max(F.struct(F.col("max_score").alias("s"), severity_rank(F.col("worst_severity")).alias("r"),
                           F.col("worst_severity").alias("v")))
    agg = both.groupBy("site_id", "day", "remote_addr").agg(
        F.sum("hit_count").cast("long").alias("hit_count"), worst.alias("_w"))
    return agg.select("site_id", "day", "remote_addr", "hit_count", F.col("_w.s").alias("max_score"),
                      F.col("_w.v").alias("worst_severity"))


def dead_letters_by_reason(dead: DataFrame, as_of) -> DataFrame:
    """Rejections per reason over the last day, plus a total row with a NULL reason."""
    rows = dead.filter(in_window("rejected_at", as_of, 24 * 3600))
    return (rows.rollup("reject_reason").agg(F.count(F.lit(1)).alias("rejected"))
            .orderBy(F.col("reject_reason").isNull(), F.col("rejected").desc(), F.col("reject_reason")))


def dead_letters_hourly(dead: DataFrame, as_of) -> DataFrame:
    rows = dead.filter(in_window("rejected_at", as_of, 24 * 3600))
    return (rows.groupBy(F.date_trunc("hour", "rejected_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rejected")).orderBy("hour"))


def ingest_freshness(requests: DataFrame) -> DataFrame:
    agg = requests.groupBy("site_id").agg(F.count(F.lit(1)).alias("rows"),
                                          F.max("timestamp").alias("latest_event"),
                                          F.max("ingested_at").alias("latest_ingest"))
    return agg.withColumn("lag_seconds", seconds_between(F.col("latest_ingest"), F.col("latest_event")))


def severity_breakdown(waf: DataFrame) -> DataFrame:
    return (waf.groupBy("site_id", "severity").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.col("events").desc(), "site_id", "severity"))


def rule_hit_report(waf: DataFrame, site: str, as_of, days: int = 14, k: int = 30) -> DataFrame:
    """False-positive review: hits, distinct addresses and worst score per rule on one site."""
    rows = slice_window(waf, "timestamp", as_of, days * 86400).filter(F.col("site_id") == F.lit(site))
    agg = rows.groupBy("rule_id", "rule_msg", "rule_tag").agg(
        F.count(F.lit(1)).alias("hit_count"), F.count_distinct("remote_addr").alias("ip_count"),
        F.max("anomaly_score").alias("max_score"))
    return agg.orderBy(F.col("hit_count").desc(), F.col("rule_id").asc_nulls_first(),
                       F.col("rule_msg").asc_nulls_first(), F.col("rule_tag").asc_nulls_first()).limit(k)
