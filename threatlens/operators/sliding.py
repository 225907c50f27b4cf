"""Sliding-window detection on 30-second ticks.

Every rule is evaluated at every tick ``t`` (a multiple of 30 s) over its
window ``[t - W, t)``. Rows are first reduced to *pane facts*: counts per
30-second pane and detector key. A pane reaches a run of consecutive ticks,
so each pane becomes two delta events (+n where its reach starts, -n after it
ends); a running sum per key over tick indexes then gives segments of ticks
with a constant count, and only segments that pass a rule's threshold are
expanded into ticks. Work grows with keys and active panes, not with the
window length (the spike rule's hour-long baseline costs the same as a
minute). Distinct-site counts use the same construction twice: per
(group, site) activity intervals, then their overlap count per group. The
rule-tag detector needs a windowed maximum, so its (already filtered) panes
are spread over the ten ticks they reach. The same pane facts are maintained
incrementally by the streaming detector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.operators.detect import enabled_rules, failed_login_rows

TICK = 30
TICK_US = TICK * 1_000_000

def pane_of(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(TICK_US)).cast("long")


def _facts(df: DataFrame, kind: str, site=None, ip=None, country=None, tag=None, score=None, text=None) -> DataFrame:
    def c(v, t="string"):
        return F.col(v) if isinstance(v, str) else (v if isinstance(v, Column) else F.lit(None).cast(t))
    return df.select(F.lit(kind).alias("kind"), pane_of(F.col("timestamp")).alias("pane"), F.col("timestamp"),
                     c(site).alias("site_id"), c(ip).alias("ip"), c(country).alias("country"), c(tag).alias("tag"),
                     c(score, "int").cast("int").alias("score"), c(text).alias("text"))


def pane_rows(requests: DataFrame, waf: DataFrame) -> DataFrame:
    """Raw rows tagged with the detector kinds they feed, before pane aggregation."""
    r = requests
    w = waf
    return (_facts(r, "req", site="site_id")
            .unionByName(_facts(r.filter(failed_login_rows(r)), "login", "site_id", "remote_addr", "country_code",
                                text="uri"))
            .unionByName(_facts(r.filter(F.octet_length("user_agent") > 10), "ua", "site_id", text="user_agent"))
            .unionByName(_facts(w.filter(F.col("action_taken") == "block"), "block", "site_id", "remote_addr",
                                "country_code"))
            .unionByName(_facts(w, "tag", "site_id", "remote_addr", "country_code", tag="rule_tag",
                                score="anomaly_score"))
            .unionByName(_facts(w, "waf", "site_id", "remote_addr")))


PANE_KEY = ("kind", "pane", "site_id", "ip", "country", "tag", "score", "text")


def pane_facts(requests: DataFrame, waf: DataFrame) -> DataFrame:
    """Counts per (kind, pane, key): the mergeable state of sliding detection."""
    return pane_rows(requests, waf).groupBy(*PANE_KEY).agg(F.count(F.lit(1)).alias("n"))


def _spread(panes: DataFrame, first: int, last: int) -> DataFrame:
    """Each pane copied to ticks ``pane + first .. pane + last`` (tick index = end of window / 30 s)."""
    return panes.withColumn("t", F.explode(F.sequence(F.col("pane") + first, F.col("pane") + last)))


def _segments(events: DataFrame, keys, values) -> DataFrame:
    """Running sums of delta events per key: rows ``[start, end)`` of tick indexes with constant sums.

    The deltas are pre-summed per (key, index) and the running sum is a window
    per key over indexes; a key has at most two rows per active pane, so the
    work grows with time span and keys, not with raw rows.
    """
    agg = events.groupBy(*keys, "idx").agg(*[F.sum(v).alias(v) for v in values])
    w = Window.partitionBy(*keys).orderBy("idx")
    run = agg.select(*keys, F.col("idx").alias("start"), F.lead("idx").over(w).alias("end"),
                     *[F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(v) for v in values])
    return run.filter(F.col("end").isNotNull())


def _ticks(segments: DataFrame, bounds) -> DataFrame:
    """One row per tick index of each segment, clamped to the tick bounds."""
    lo, hi = bounds
    first = F.col("start") if lo is None else F.greatest(F.col("start"), F.lit(lo))
    last = F.col("end") - 1 if hi is None else F.least(F.col("end") - 1, F.lit(hi))
    seg = segments.withColumn("_a", first).withColumn("_b", last).filter(F.col("_a") <= F.col("_b"))
    return seg.withColumn("t", F.explode(F.sequence("_a", "_b"))).drop("_a", "_b", "start", "end")


def _deltas(rows: DataFrame, keys, first: int, last: int, value: Column, name: str, others=()) -> DataFrame:
    """+value at ``pane + first`` and -value at ``pane + last + 1``: a pane's reach over ticks as deltas."""
    zeros = [F.lit(0).cast("long").alias(o) for o in others]
    up = rows.select(*keys, (F.col("pane") + first).alias("idx"), value.cast("long").alias(name), *zeros)
    down = rows.select(*keys, (F.col("pane") + last + 1).alias("idx"), (-value).cast("long").alias(name), *zeros)
    return up.unionByName(down)


def _top_per_tick(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """At most ``k`` rows per tick; the rank filter runs as a window group limit before the shuffle."""
    w = Window.partitionBy("t").orderBy(*order)
    return df.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= k).drop("_rk")


KEY3 = ("site_id", "ip", "country")


def _key_order():
    return [F.col(c).asc_nulls_first() for c in KEY3]


def _counted(p, kind, window, threshold, bounds):
    rows = p.filter(F.col("kind") == kind)
    # A key with fewer rows in its whole history cannot reach the threshold in any window.
    enough = rows.groupBy(*KEY3).agg(F.sum("n").alias("_all")).filter(F.col("_all") >= threshold)
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}")) for c in KEY3]
    rows = rows.alias("r").join(enough.alias("e"), same, "left_semi")
    ev = _deltas(rows, KEY3, 1, window // TICK, F.col("n"), "event_count")
    seg = _segments(ev, KEY3, ["event_count"]).filter(F.col("event_count") >= threshold)
    return _top_per_tick(_ticks(seg, bounds), [F.col("event_count").desc(), *_key_order()], 50)


def _block_rate(p, window, threshold, bounds):
    return _counted(p, "block", window, threshold, bounds)


def _brute(p, window, threshold, bounds):
    return _counted(p, "login", window, threshold, bounds)


def _rule_tag(p, tag, min_score, bounds, window=300):
    # The worst score in a window is not a running sum; tag panes are spread over the ten ticks they reach.
    s = _spread(p.filter((F.col("kind") == "tag") & (F.col("tag") == tag) & (F.col("score") >= min_score)),
                1, window // TICK)
    lo, hi = bounds
    if lo is not None:
        s = s.filter(F.col("t") >= lo)
    if hi is not None:
        s = s.filter(F.col("t") <= hi)
    agg = s.groupBy("t", *KEY3).agg(F.sum("n").alias("event_count"), F.max("score").alias("max_score"))
    return _top_per_tick(agg, [F.col("max_score").desc(), F.col("event_count").desc(), *_key_order()], 50)


def _spike(p, window, multiplier, bounds, baseline=3600):
    cur, base = window // TICK, baseline // TICK
    rows = p.filter(F.col("kind") == "req").groupBy("site_id", "pane").agg(F.sum("n").alias("n"))
    ev = (_deltas(rows, ["site_id"], 1, cur, F.col("n"), "event_count", ["previous"])
          .unionByName(_deltas(rows, ["site_id"], cur + 1, base, F.col("n"), "previous", ["event_count"])))
    seg = _segments(ev, ["site_id"], ["event_count", "previous"])
    ratio = F.col("event_count") / F.greatest(F.col("previous") / F.lit(float(baseline) / float(window)), F.lit(1.0))
    seg = seg.filter((F.col("event_count") > 0) & (F.col("previous") > 0) & (ratio >= multiplier))
    return _ticks(seg, bounds)


def _cross(p, kind, group_col, window, min_sites, bounds, k=25):
    # A site counts from the tick after a pane until the pane's reach ends, unless a neighbouring pane's reach joins on.
    reach = window // TICK
    w = Window.partitionBy(group_col, "site_id").orderBy("pane")
    near = p.filter(F.col("kind") == kind).select(
        group_col, "pane", (F.col("pane") - F.lag("pane").over(w)).alias("_before"), (F.lead("pane").over(w) - F.col("pane")).alias("_after"))

    def edge(gap: str, idx: Column, change: int) -> Column:
        return F.when(F.coalesce(F.col(gap) > reach, F.lit(True)),
                      F.struct(idx.alias("idx"), F.lit(change).cast("long").alias("event_count")))

    edges = F.array_compact(F.array(edge("_before", F.col("pane") + 1, 1), edge("_after", F.col("pane") + reach + 1, -1)))
    ev = near.select(group_col, F.inline(edges))
    seg = _segments(ev, [group_col], ["event_count"]).filter(F.col("event_count") >= min_sites)
    return _top_per_tick(_ticks(seg, bounds), [F.col("event_count").desc(), F.col(group_col).asc_nulls_first()], k)


def _shape(df, rule, site, ip, country, group) -> DataFrame:
    return df.select(F.timestamp_micros(F.col("t") * F.lit(TICK_US)).alias("as_of"),
                     F.lit(rule["id"]).cast("long").alias("alert_rule_id"), site.cast("string").alias("site_id"),
                     ip.cast("string").alias("source_ip"), country.cast("string").alias("source_country"),
                     group.cast("string").alias("group_value"), F.col("event_count").cast("long").alias("event_count"))


def sliding_candidates(panes: DataFrame, rules: DataFrame, first_tick: int | None = None,
                       last_tick: int | None = None) -> DataFrame:
    """Candidates of every enabled rule at every tick index in ``[first_tick, last_tick]``."""
    spark = panes.sparkSession
    null = F.lit(None).cast("string")
    bounds = (first_tick, last_tick)
    parts = []
    for rule in enabled_rules(rules):
        c = rule["conditions"]
        metric = c.get("metric")
        thr = c.get("threshold")
        if metric == "waf_block_rate":
            d = _block_rate(panes, c.get("window_seconds") or 60, thr if thr is not None else 50, bounds)
            parts.append(_shape(d, rule, F.col("site_id"), F.col("ip"), F.col("country"), F.col("ip")))
        elif metric == "auth_failure_rate":
            d = _brute(panes, c.get("window_seconds") or 300, thr if thr is not None else 20, bounds)
            parts.append(_shape(d, rule, F.col("site_id"), F.col("ip"), F.col("country"), F.col("ip")))
        elif metric == "traffic_spike":
            d = _spike(panes, c.get("window_seconds") or 300, thr if thr is not None else 3.0, bounds)
            parts.append(_shape(d, rule, F.col("site_id"), null, null, F.col("site_id")))
        elif metric == "cross_site_ip":
            d = _cross(panes, "waf", "ip", c.get("window_seconds") or 600, c.get("min_sites") or 2, bounds)
            parts.append(_shape(d, rule, F.lit("multi"), F.col("ip"), null, F.col("ip")))
        elif metric == "cross_site_ua":
            d = _cross(panes.withColumnRenamed("text", "agent"), "ua", "agent", c.get("window_seconds") or 600,
                       c.get("min_sites") or 2, bounds)
            parts.append(_shape(d, rule, F.lit("multi"), null, null, F.col("agent")))
        elif metric is None and c.get("rule_tag"):
            d = _rule_tag(panes, c["rule_tag"], c.get("min_anomaly_score") or 0, bounds)
            parts.append(_shape(d, rule, F.col("site_id"), F.col("ip"), F.col("country"), F.col("ip")))
    if not parts:
        return spark.createDataFrame([], "as_of timestamp, alert_rule_id long, site_id string, source_ip string, "
                                         "source_country string, group_value string, event_count long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    t_idx = F.floor(F.unix_micros("as_of") / F.lit(TICK_US))
    if first_tick is not None:
        out = out.filter(t_idx >= first_tick)
    if last_tick is not None:
        out = out.filter(t_idx <= last_tick)
    return out


def tick_bounds(requests: DataFrame, waf: DataFrame) -> tuple[int, int] | None:
    """Tick indexes with ``min(timestamp) < t <= max(timestamp) + 30 s`` over both tables."""
    both = requests.select("timestamp").unionByName(waf.select("timestamp"))
    r = both.agg(F.min(F.unix_micros("timestamp")).alias("lo"), F.max(F.unix_micros("timestamp")).alias("hi")).collect()[0]
    if r["lo"] is None:
        return None
    return r["lo"] // TICK_US + 1, (r["hi"] + TICK_US) // TICK_US


def detect_sliding(requests: DataFrame, waf: DataFrame, rules: DataFrame) -> DataFrame:
    """Batch sliding detection over the whole history: every rule at every tick."""
    bounds = tick_bounds(requests, waf)
    if bounds is None:
        return sliding_candidates(pane_facts(requests, waf).limit(0), rules)
    return sliding_candidates(pane_facts(requests, waf), rules, *bounds)
