"""Sliding detection at every tick equals evaluating the rules at that tick."""

import os
import random
from datetime import timezone

from pyspark.sql import functions as F

from threatlens.operators import detect, sliding

COLS = ["as_of", "alert_rule_id", "site_id", "source_ip", "source_country", "group_value", "event_count"]


def test_sliding_equals_per_tick_evaluation(spark, sf0001):
    req = spark.read.parquet(os.path.join(sf0001, "request_logs.parquet"))
    waf = spark.read.parquet(os.path.join(sf0001, "waf_events.parquet"))
    rules = spark.read.parquet(os.path.join(sf0001, "alert_rules.parquet"))
    slid = sliding.detect_sliding(req, waf, rules).cache()
    ticks = sorted(r[0] for r in slid.select("as_of").distinct().collect())
    assert ticks
    lo, hi = sliding.tick_bounds(req, waf)
    assert all(lo * 30 <= t.replace(tzinfo=timezone.utc).timestamp() <= hi * 30 for t in ticks)
    rng = random.Random(4)
    for t in rng.sample(ticks, 4) + [ticks[0], ticks[-1]]:
        got = sorted(map(tuple, slid.filter(F.col("as_of") == F.lit(t)).select(*COLS).collect()), key=repr)
        want = sorted(map(tuple, detect.evaluate_rules(rules, req, waf, t).select(*COLS).collect()), key=repr)
        assert got == want, t
    slid.unpersist()


def test_sites_of_an_address_are_counted_with_one_aggregation(spark):
    # Site s is active in touching, overlapping and distant panes; t overlaps it twice.
    active = {"s": [0, 2, 5, 40], "t": [6, 41], None: [100]}
    panes = spark.createDataFrame([("waf", "a", s, p) for s, ps in active.items() for p in ps], "kind string, ip string, site_id string, pane long")
    found = sliding._cross(panes, "waf", "ip", 90, 2, (None, None))
    want = {t for t in range(200) if sum(any(p < t <= p + 3 for p in ps) for ps in active.values()) >= 2}
    assert sorted((r.t, r.event_count) for r in found.collect()) == [(t, 2) for t in sorted(want)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
