"""Detector boundaries on small hand-built request and WAF rows."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from threatlens.operators import detect as d

AS_OF = datetime(2026, 3, 10, 12, 0, tzinfo=timezone.utc)

REQ_SCHEMA = ("request_id string, site_id string, timestamp timestamp, remote_addr string, country_code string, "
              "uri string, status_code int, user_agent string, waf_score int")
WAF_SCHEMA = ("event_id string, site_id string, timestamp timestamp, remote_addr string, country_code string, "
              "rule_tag string, anomaly_score int, action_taken string")


def ago(seconds):
    return AS_OF - timedelta(seconds=seconds)


def req(spark, rows):
    return spark.createDataFrame(rows, REQ_SCHEMA)


def waf(spark, rows):
    return spark.createDataFrame(rows, WAF_SCHEMA)


def test_brute_force_threshold_null_country_and_endpoints(spark):
    rows = []
    uris = ["/b/login", "/a/LOGIN", "/c/auth", "/d/signin", "/e/password", "/f/login", "/g/login"]
    for i in range(21):
        rows.append((f"r{i}", "s1", ago(10 + i), "1.1.1.1", None, uris[i % len(uris)], 401, "ua", 0))
    for i in range(19):
        rows.append((f"q{i}", "s1", ago(10 + i), "2.2.2.2", "FR", "/login", 403, "ua", 0))
    # outside the window, wrong status, not a login URI
    rows.append(("x1", "s1", ago(301), "2.2.2.2", "FR", "/login", 403, "ua", 0))
    rows.append(("x2", "s1", ago(5), "2.2.2.2", "FR", "/login", 200, "ua", 0))
    rows.append(("x3", "s1", ago(5), "2.2.2.2", "FR", "/home", 401, "ua", 0))
    out = d.detect_brute_force(req(spark, rows), AS_OF).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.site_id, r.source_ip, r.source_country, r.event_count) == ("s1", "1.1.1.1", None, 21)
    assert r.endpoints_targeted == ["/a/LOGIN", "/b/login", "/c/auth", "/d/signin", "/e/password"]


def test_traffic_spike_ratio_boundary(spark):
    def site_rows(site, current):
        rows = [(f"{site}p{i}", site, ago(400 + i * 20), "9.9.9.9", "", "/", 200, "ua", 0) for i in range(120)]
        rows += [(f"{site}c{i}", site, ago(1 + i * 5), "9.9.9.9", "", "/", 200, "ua", 0) for i in range(current)]
        return rows
    out = d.detect_traffic_spike(req(spark, site_rows("kept", 30) + site_rows("dropped", 29)), AS_OF).collect()
    assert [(r.site_id, r.event_count, r.baseline, r.ratio) for r in out] == [("kept", 30, 10.0, 3.0)]


def test_cross_site_agent_needs_more_than_ten_bytes(spark):
    rows = []
    for site in ("s1", "s2"):
        rows.append((f"a{site}", site, ago(30), "1.1.1.1", "", "/", 200, "x" * 10, 0))
        rows.append((f"b{site}", site, ago(30), "1.1.1.1", "", "/", 200, "y" * 11, 0))
    out = d.detect_cross_site_ua(req(spark, rows), AS_OF).collect()
    assert [(r.user_agent, r.event_count, r.sites) for r in out] == [("y" * 11, 2, ["s1", "s2"])]


def test_block_rate_and_rule_tag(spark):
    rows = [(f"e{i}", "s1", ago(1 + i % 50), "7.7.7.7", "DE", "waf/sqli", 20 + i % 3, "block") for i in range(50)]
    rows += [("n1", "s1", ago(100), "7.7.7.7", "DE", "waf/sqli", 50, "block")]
    rows += [("t1", "s2", ago(10), "8.8.8.8", None, "waf/sqli", 19, "detect")]
    w = waf(spark, rows)
    blocks = d.detect_block_rate(w, AS_OF).collect()
    assert [(r.source_ip, r.event_count) for r in blocks] == [("7.7.7.7", 50)]
    tags = d.detect_rule_tag(w, AS_OF, "waf/sqli", min_score=20).collect()
    assert [(r.source_ip, r.event_count, r.max_score) for r in tags] == [("7.7.7.7", 51, 50)]
    assert d.detect_rule_tag(w, AS_OF, "waf/SQLI").count() == 0


def test_cross_site_ip_counts_sites_not_rows(spark):
    rows = [(f"e{i}", f"s{i % 3}", ago(5 + i), "5.5.5.5", "", "waf/xss", 5, "detect") for i in range(30)]
    out = d.detect_cross_site_ip(waf(spark, rows), AS_OF).collect()
    assert [(r.source_ip, r.event_count, r.sites) for r in out] == [("5.5.5.5", 3, ["s0", "s1", "s2"])]


def test_peak_tick_is_the_busiest_window(spark):
    rows = [(f"r{i}", "s", ago(1000 + i), "1.1.1.1", "", "/", 200, "ua", 0) for i in range(5)]
    rows += [(f"q{i}", "s", ago(100 + i), "1.1.1.1", "", "/", 200, "ua", 0) for i in range(9)]
    df = req(spark, rows)
    t = d.peak_tick(df, 300)
    n = df.filter((F.col("timestamp") >= F.lit(t - timedelta(seconds=300))) & (F.col("timestamp") < F.lit(t))).count()
    assert n == 9 and int(t.timestamp()) % 30 == 0
