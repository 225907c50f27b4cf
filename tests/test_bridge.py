"""The WAF bridge: which scored requests become events, their severity scale, and unique ids for copies."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from threatlens.operators import enrich as en

AS_OF = datetime(2026, 3, 5, 12, 0, tzinfo=timezone.utc)
REQ = ("request_id string, site_id string, server_id string, timestamp timestamp, remote_addr string, "
       "country_code string, uri string, waf_score int, ingested_at timestamp")
WAF = "request_id string, timestamp timestamp, rule_tag string"


def test_bridge_rules_and_copies(spark, tmp_path):
    t = AS_OF - timedelta(minutes=5)
    rows = [("a", "s", "e", t, "1.1.1.1", "", "/x", 4, t), ("a", "s", "e", t, "1.1.1.1", "", "/x", 4, t),
            ("b", "s", "e", t, "1.1.1.1", "", "/y", 5, t), ("c", "s", "e", t, "1.1.1.1", "", "/z", 10, t),
            ("d", "s", "e", t, "1.1.1.1", "", "/w", 7, t), ("z", "s", "e", t, "1.1.1.1", "", "/q", 0, t),
            ("old", "s", "e", AS_OF - timedelta(hours=3), "1.1.1.1", "", "/o", 9, t)]
    req = spark.createDataFrame(rows, REQ)
    waf = spark.createDataFrame([("d", t, "waf/sqli"), ("c", t, "nginx_waf")], WAF)
    out = sorted((r.request_id, r.severity, r.action_taken) for r in en.bridge_waf_events(req, waf, AS_OF).collect())
    assert out == [("a", "MEDIUM", "detect"), ("a", "MEDIUM", "detect"), ("b", "HIGH", "block")]
    only = sorted(r.request_id for r in en.bridge_waf_events(req, waf, AS_OF, match="bridge_only").collect())
    assert only == ["a", "a", "b", "d"]
    path = str(tmp_path / "req")
    req.coalesce(1).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_row_key", F.concat_ws(
        ":", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string")))
    for frame in (req, stored):
        ids = [r.event_id for r in en.bridge_waf_events(frame, waf, AS_OF).collect()]
        assert len(ids) == len(set(ids)) == 3
