"""Windowed detectors and the rule evaluator.

Each detector looks at the half-open window ``[as_of - window, as_of)`` and
returns one row per offending group. Grouping uses partial (map-side)
aggregation, so a flooding address costs one partial count per task rather
than one hot reducer; top-k cuts are ``orderBy().limit()``, which Spark runs
as a distributed take-ordered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.timeutil import lit_ts, shift, slice_window

KEY = ("site_id", "remote_addr", "country_code")

# Substrings of a login-like URI (any case) for the failed-login detector.
LOGIN_MARKERS = ("login", "auth", "signin", "password")


def _key_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in KEY]


def _null_safe(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def _rename_key(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("remote_addr", "source_ip").withColumnRenamed("country_code", "source_country")


def detect_block_rate(waf: DataFrame, as_of, window: int = 60, threshold: float = 50,
                      limit: int = 50) -> DataFrame:
    """Sources with at least ``threshold`` WAF blocks in the window, per (site, address, country)."""
    counts = (slice_window(waf, "timestamp", as_of, window).filter(F.col("action_taken") == "block")
              .groupBy(*KEY).agg(F.count(F.lit(1)).alias("event_count"))
              .filter(F.col("event_count") >= F.lit(threshold)))
    top = counts.orderBy(F.col("event_count").desc(), *_key_order()).limit(limit)
    return _rename_key(top).select("site_id", "source_ip", "source_country", "event_count")


def failed_login_rows(requests: DataFrame) -> Column:
    """Status 401 or 403 on a URI that looks like a login endpoint (case ignored, not decoded)."""
    uri = F.lower(F.col("uri"))
    looks_like_login = None
    for marker in LOGIN_MARKERS:
        hit = uri.contains(marker)
        looks_like_login = hit if looks_like_login is None else looks_like_login | hit
    return F.col("status_code").isin(401, 403) & looks_like_login


def smallest_distinct(rows: DataFrame, keys, value: str, n: int, alias: str) -> DataFrame:
    """Per key, the ``n`` smallest distinct values as a sorted array.

    Distinct values are reduced map-side, and the ``row_number() <= n`` filter
    becomes a window group limit that runs before the shuffle, so a key with
    millions of distinct values never lands whole in one task.
    """
    distinct = rows.select(*keys, value).filter(F.col(value).isNotNull()).distinct()
    rank = Window.partitionBy(*keys).orderBy(F.col(value).asc())
    top = distinct.withColumn("_rn", F.row_number().over(rank)).filter(F.col("_rn") <= n)
    return top.groupBy(*keys).agg(F.array_sort(F.collect_list(value)).alias(alias))


def detect_brute_force(requests: DataFrame, as_of, window: int = 300, threshold: float = 20,
                       limit: int = 50, max_endpoints: int = 5) -> DataFrame:
    """Failed logins per (site, address, country) with up to five targeted endpoints."""
    rows = slice_window(requests, "timestamp", as_of, window).filter(failed_login_rows(requests))
    counts = (rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("event_count"))
              .filter(F.col("event_count") >= F.lit(threshold))
              .orderBy(F.col("event_count").desc(), *_key_order()).limit(limit))
    # At most ``limit`` keys: a bounded broadcast side.
    chosen = F.broadcast(counts.select(*KEY))
    targeted = rows.join(chosen, _null_safe(rows, chosen, KEY), "left_semi")
    endpoints = smallest_distinct(targeted, KEY, "uri", max_endpoints, "endpoints_targeted")
    joined = counts.alias("c").join(endpoints.alias("e"), _null_safe(counts, endpoints, KEY), "left")
    out = joined.select(
        *[F.col(f"c.{c}") for c in KEY], F.col("c.event_count"),
        F.coalesce(F.col("e.endpoints_targeted"), F.array().cast("array<string>")).alias("endpoints_targeted"))
    return _rename_key(out).select("site_id", "source_ip", "source_country", "event_count", "endpoints_targeted")


def detect_rule_tag(waf: DataFrame, as_of, tag: str, min_score: int = 0, limit: int = 50,
                    window: int = 300) -> DataFrame:
    """Hits of one rule tag in a fixed five-minute window, ranked by worst score."""
    rows = slice_window(waf, "timestamp", as_of, window).filter(
        (F.col("rule_tag") == F.lit(tag)) & (F.col("anomaly_score") >= F.lit(min_score)))
    agg = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("event_count"),
                                 F.max("anomaly_score").alias("max_score"))
    top = agg.orderBy(F.col("max_score").desc(), F.col("event_count").desc(), *_key_order()).limit(limit)
    return _rename_key(top).select("site_id", "source_ip", "source_country", "event_count", "max_score")


def detect_traffic_spike(requests: DataFrame, as_of, window: int = 300, multiplier: float = 3.0,
                         baseline_seconds: int = 3600) -> DataFrame:
    """Sites whose count in the window is ``multiplier`` times their hourly baseline.

    One scan with two conditional counts replaces a self-join of the two periods.
    """
    split = lit_ts(shift(as_of, -window))
    rows = slice_window(requests, "timestamp", as_of, baseline_seconds)
    agg = rows.groupBy("site_id").agg(
        F.count_if(F.col("timestamp") >= split).alias("event_count"),
        F.count_if(F.col("timestamp") < split).alias("previous"))
    periods = F.lit(float(baseline_seconds) / float(window))
    out = (agg.filter((F.col("event_count") > 0) & (F.col("previous") > 0))
           .withColumn("baseline", F.col("previous") / periods)
           .withColumn("ratio", F.col("event_count") / F.greatest(F.col("baseline"), F.lit(1.0)))
           .filter(F.col("ratio") >= F.lit(multiplier)))
    return out.select("site_id", "event_count", "baseline", "ratio")


def detect_cross_site_ip(waf: DataFrame, as_of, window: int = 600, min_sites: int = 2,
                         limit: int = 25) -> DataFrame:
    """Addresses with WAF events on at least ``min_sites`` distinct sites."""
    pairs = slice_window(waf, "timestamp", as_of, window).select("remote_addr", "site_id").distinct()
    agg = pairs.groupBy("remote_addr").agg(F.array_sort(F.collect_list("site_id")).alias("sites"))
    out = (agg.withColumn("event_count", F.size("sites").cast("long"))
           .filter(F.col("event_count") >= min_sites)
           .orderBy(F.col("event_count").desc(), F.col("remote_addr").asc_nulls_first()).limit(limit))
    return out.select(F.col("remote_addr").alias("source_ip"), "event_count", "sites")


def detect_cross_site_ua(requests: DataFrame, as_of, window: int = 600, min_sites: int = 2,
                         limit: int = 25, min_bytes: int = 10, evidence_chars: int = 256) -> DataFrame:
    """User agents longer than ``min_bytes`` bytes seen on several sites, over all requests."""
    rows = slice_window(requests, "timestamp", as_of, window).filter(F.octet_length("user_agent") > min_bytes)
    pairs = rows.select("user_agent", "site_id").distinct()
    agg = pairs.groupBy("user_agent").agg(F.array_sort(F.collect_list("site_id")).alias("sites"))
    out = (agg.withColumn("event_count", F.size("sites").cast("long"))
           .filter(F.col("event_count") >= min_sites)
           .orderBy(F.col("event_count").desc(), F.col("user_agent").asc()).limit(limit))
    return out.select("user_agent", F.substring("user_agent", 1, evidence_chars).alias("agent_evidence"),
                      "event_count", "sites")


# ---------------------------------------------------------------------------
# Rule evaluation

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("as_of", T.TimestampType()),
    T.StructField("alert_rule_id", T.LongType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("dedup_window_seconds", T.IntegerType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("attack_type", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("source_country", T.StringType()),
    T.StructField("group_value", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("endpoints_targeted", T.ArrayType(T.StringType())),
    T.StructField("evidence", T.StructType([
        T.StructField("site_id", T.StringType()),
        T.StructField("remote_addr", T.StringType()),
        T.StructField("rule_tag", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("sites", T.ArrayType(T.StringType())),
        T.StructField("metric", T.StringType()),
        T.StructField("ratio", T.DoubleType()),
    ])),
])

CANDIDATE_COLUMNS = [f.name for f in CANDIDATE_SCHEMA.fields if f.name != "evidence"]


def _evidence(site=None, ip=None, tag=None, agent=None, sites=None, metric=None, ratio=None) -> Column:
    def s(v):
        return v if isinstance(v, Column) else F.lit(v).cast("string")
    return F.struct(
        s(site).alias("site_id"), s(ip).alias("remote_addr"), s(tag).alias("rule_tag"),
        s(agent).alias("user_agent"),
        (sites if isinstance(sites, Column) else F.lit(None).cast("array<string>")).alias("sites"),
        s(metric).alias("metric"),
        (ratio if isinstance(ratio, Column) else F.lit(None).cast("double")).alias("ratio"))


def _candidates(df: DataFrame, rule: dict, as_of, site, ip, country, group_value, endpoints,
                evidence, attack_type=None) -> DataFrame:
    return df.select(
        lit_ts(as_of).alias("as_of"),
        F.lit(rule["id"]).cast("long").alias("alert_rule_id"),
        F.lit(rule["name"]).cast("string").alias("rule_name"),
        F.lit(rule["dedup_window_seconds"]).cast("int").alias("dedup_window_seconds"),
        site.cast("string").alias("site_id"),
        F.lit(rule["incident_severity"]).cast("string").alias("severity"),
        F.lit(attack_type or rule["attack_type"]).cast("string").alias("attack_type"),
        ip.cast("string").alias("source_ip"),
        country.cast("string").alias("source_country"),
        group_value.cast("string").alias("group_value"),
        F.col("event_count").cast("long").alias("event_count"),
        endpoints.alias("endpoints_targeted"),
        evidence.alias("evidence"))


def _empty() -> Column:
    return F.array().cast("array<string>")


def _null() -> Column:
    return F.lit(None).cast("string")


def _run_block_rate(rule, c, requests, waf, as_of):
    d = detect_block_rate(waf, as_of, window=c.get("window_seconds") or 60,
                          threshold=c["threshold"] if c.get("threshold") is not None else 50)
    return _candidates(d, rule, as_of, F.col("site_id"), F.col("source_ip"), F.col("source_country"),
                       F.col("source_ip"), _empty(),
                       _evidence(site=F.col("site_id"), ip=F.col("source_ip"), metric="waf_block_rate"))


def _run_brute_force(rule, c, requests, waf, as_of):
    d = detect_brute_force(requests, as_of, window=c.get("window_seconds") or 300,
                           threshold=c["threshold"] if c.get("threshold") is not None else 20)
    return _candidates(d, rule, as_of, F.col("site_id"), F.col("source_ip"), F.col("source_country"),
                       F.col("source_ip"), F.col("endpoints_targeted"),
                       _evidence(site=F.col("site_id"), ip=F.col("source_ip"), metric="auth_failure_rate"),
                       attack_type="brute_force")


def _run_spike(rule, c, requests, waf, as_of):
    d = detect_traffic_spike(requests, as_of, window=c.get("window_seconds") or 300,
                             multiplier=c["threshold"] if c.get("threshold") is not None else 3.0)
    return _candidates(d, rule, as_of, F.col("site_id"), _null(), _null(), F.col("site_id"), _empty(),
                       _evidence(site=F.col("site_id"), metric="traffic_spike", ratio=F.col("ratio")))


def _run_cross_ip(rule, c, requests, waf, as_of):
    d = detect_cross_site_ip(waf, as_of, window=c.get("window_seconds") or 600,
                             min_sites=c.get("min_sites") or 2)
    return _candidates(d, rule, as_of, F.lit("multi"), F.col("source_ip"), _null(), F.col("source_ip"),
                       _empty(), _evidence(ip=F.col("source_ip"), sites=F.col("sites"), metric="cross_site_ip"))


def _run_cross_ua(rule, c, requests, waf, as_of):
    d = detect_cross_site_ua(requests, as_of, window=c.get("window_seconds") or 600,
                             min_sites=c.get("min_sites") or 2)
    return _candidates(d, rule, as_of, F.lit("multi"), _null(), _null(), F.col("user_agent"), _empty(),
                       _evidence(agent=F.col("agent_evidence"), sites=F.col("sites"), metric="cross_site_ua"))


def _run_rule_tag(rule, c, requests, waf, as_of):
    d = detect_rule_tag(waf, as_of, tag=c["rule_tag"], min_score=c.get("min_anomaly_score") or 0)
    return _candidates(d, rule, as_of, F.col("site_id"), F.col("source_ip"), F.col("source_country"),
                       F.col("source_ip"), _empty(),
                       _evidence(site=F.col("site_id"), ip=F.col("source_ip"), tag=c["rule_tag"]))


# Detector registry: a rule's ``conditions.metric`` picks the detector.
DETECTORS: dict[str, Callable] = {
    "waf_block_rate": _run_block_rate,
    "auth_failure_rate": _run_brute_force,
    "traffic_spike": _run_spike,
    "cross_site_ip": _run_cross_ip,
    "cross_site_ua": _run_cross_ua,
}


def enabled_rules(rules: DataFrame) -> list[dict]:
    """The enabled rules in id order. The rule table is small and fixed in size."""
    rows = rules.filter(F.col("enabled")).orderBy("id").collect()
    out = []
    for r in rows:
        d = r.asDict(recursive=True)
        d["conditions"] = d.get("conditions") or {}
        out.append(d)
    return out


def evaluate_rules(rules: DataFrame, requests: DataFrame, waf: DataFrame, as_of,
                   detectors: dict[str, Callable] | None = None, with_evidence: bool = False) -> DataFrame:
    """Run every enabled rule at ``as_of`` and union the candidates.

    The detector is ``conditions.metric``; with no metric but a ``rule_tag`` the
    rule-tag detector runs. Rules naming an unknown metric are skipped.
    """
    registry = detectors or DETECTORS
    spark = requests.sparkSession
    parts = []
    for rule in enabled_rules(rules):
        cond = rule["conditions"]
        metric = cond.get("metric")
        if metric is None:
            if not cond.get("rule_tag"):
                continue
            runner = _run_rule_tag
        else:
            runner = registry.get(metric)
            if runner is None:
                continue
        parts.append(runner(rule, cond, requests, waf, as_of))
    if not parts:
        out = spark.createDataFrame([], CANDIDATE_SCHEMA)
    else:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
    return out if with_evidence else out.select(*CANDIDATE_COLUMNS)


def peak_tick(rows: DataFrame, window: int, ts_col: str = "timestamp", tick: int = 30):
    """The detection tick (a multiple of ``tick`` seconds) whose window holds the most rows.

    Rows are first counted per ``tick``-second pane (map-side reduced), and only
    the pane counts are spread over the ``window / tick`` ticks that see them,
    so the spread never touches raw rows. Ties go to the earliest tick.
    Returns None when there are no rows.
    """
    pane_us = tick * 1_000_000
    panes = (rows.select((F.floor(F.unix_micros(ts_col) / F.lit(pane_us))).cast("long").alias("pane"))
             .groupBy("pane").agg(F.count(F.lit(1)).alias("n")))
    steps = max(1, window // tick)
    spread = panes.select(F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + steps)).alias("t_pane"), "n")
    best = (spread.groupBy("t_pane").agg(F.sum("n").alias("n"))
            .orderBy(F.col("n").desc(), F.col("t_pane").asc()).limit(1).collect())
    if not best:
        return None
    from datetime import datetime, timezone
    return datetime.fromtimestamp(best[0]["t_pane"] * tick, tz=timezone.utc)
