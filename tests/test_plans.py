"""Physical plans: time predicates reach the scan, date partitions are pruned, no row-at-a-time Python."""

import os
from datetime import datetime, timezone

from threatlens.operators import detect, enrich, ingest, reports
from threatlens.sources.tables import write_facts

AS_OF = datetime(2026, 3, 10, 16, 10, tzinfo=timezone.utc)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filters_reach_the_scan_and_prune_dates(spark, sf0001, tmp_path):
    req = spark.read.parquet(os.path.join(sf0001, "request_logs.parquet"))
    plan = plan_of(detect.detect_brute_force(req, AS_OF))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(timestamp" in plan
    path = str(tmp_path / "facts")
    write_facts(req, path, "request_logs")
    stored = spark.read.parquet(path)
    plan = plan_of(detect.detect_brute_force(stored, AS_OF))
    assert "PartitionFilters: [isnotnull(dt" in plan and "dt#" in plan
    # Only the six columns the detector needs are read (the plan text cuts the schema short).
    assert "ReadSchema: struct<site_id:string,timestamp:timestamp,remote_addr:string,country_code:string,uri" in plan


def test_no_row_at_a_time_python(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "log_lines.parquet"))
    waf = spark.read.parquet(os.path.join(sf0001, "waf_events.parquet"))
    nets = spark.read.parquet(os.path.join(sf0001, "geo_networks.parquet"))
    plans = [plan_of(ingest.accepted_requests(ingest.screen_lines(lines, "k"))),
             plan_of(enrich.attacks_by_country(waf, nets, AS_OF)),
             plan_of(reports.daily_ip_rollup(waf))]
    assert all("BatchEvalPython" not in p for p in plans)
    assert "ArrowEvalPython" in plans[0]


def test_range_reads_prune_date_partitions(spark, sf0001, tmp_path):
    from threatlens.sources.tables import read_range

    req = spark.read.parquet(os.path.join(sf0001, "request_logs.parquet"))
    path = str(tmp_path / "ranged")
    write_facts(req, path, "request_logs")
    start, end = datetime(2026, 3, 3, 6, tzinfo=timezone.utc), datetime(2026, 3, 4, 6, tzinfo=timezone.utc)
    back = read_range(spark, path, start, end)
    plan = plan_of(back)
    assert "PartitionFilters: [isnotnull(dt" in plan
    want = req.filter((req.timestamp >= start) & (req.timestamp < end)).count()
    assert back.count() == want
    assert ">= 2026-03-03)" in plan and "<= 2026-03-04)" in plan
