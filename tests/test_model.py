"""Features, moments and the isolation forest."""

import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np

from pyspark.sql import functions as F

from threatlens.operators import features as fe
from threatlens.operators import quality as qa
from threatlens.operators.iforest import IsolationForest, IsolationForestModel, average_path
from threatlens.plans import analytics

T0 = datetime(2026, 3, 5, 9, 0, tzinfo=timezone.utc)
REQ = "request_id string, timestamp timestamp, remote_addr string, uri string, status_code int, waf_score int, " \
      "user_agent string"


def test_features_need_five_requests(spark):
    rows = [(f"a{i}", T0 + timedelta(minutes=i), "1.1.1.1", f"/p{i % 2}", 404 if i == 0 else 200, 0, None)
            for i in range(5)]
    rows += [(f"b{i}", T0 + timedelta(minutes=i), "2.2.2.2", "/", 200, 0, "ua") for i in range(4)]
    out = fe.backfill_ip_features(spark.createDataFrame(rows, REQ)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.ip, r.request_count, r.unique_endpoints, r.ua_count) == ("1.1.1.1", 5, 2, 0)
    assert math.isclose(r.request_rate, 5 / 60) and math.isclose(r.error_rate, 0.2)
    assert r.hour_bucket == datetime(2026, 3, 5, 10, 0) and r.hour_of_day == 10


def test_sample_moments(spark):
    feats = spark.createDataFrame(
        [(f"ip{i}", T0, float(v), 1, T0) for i, v in enumerate([1, 2, 3, 4, 10])],
        "ip string, hour_bucket timestamp, request_rate double, unique_endpoints long, computed_at timestamp")
    for c, v in (("request_count", 1), ("error_rate", 0.0), ("attack_pct", 0.0), ("hour_of_day", 9), ("ua_count", 1)):
        feats = feats.withColumn(c, F.lit(v))
    r = qa.check_distribution(feats).collect()[0]
    assert math.isclose(r.variance, 12.5) and round(r.skewness, 6) == 0.814587 and round(r.kurtosis, 5) == 1.78432
    assert r.passed


def _vectors(spark, n=300, planted=6, seed=3):
    rng = random.Random(seed)
    rows = [(f"n{i}", rng.uniform(0, 1), rng.uniform(0, 0.1), float(rng.randint(1, 5)), rng.uniform(0, 0.05), 1)
            for i in range(n)]
    rows += [(f"z{i}", 50 + rng.uniform(0, 5), 0.9, 40.0, 0.95, 1) for i in range(planted)]
    return spark.createDataFrame(rows, "ip string, request_rate double, error_rate double, unique_endpoints double, "
                                       "attack_pct double, rows long")


def test_forest_ranks_planted_outliers_and_round_trips(spark, tmp_path):
    vec = _vectors(spark)
    model = IsolationForest(fe.FEATURES, trees=50, seed=42).fit(vec)
    scored = model.transform(vec).collect()
    top = sorted(scored, key=lambda r: -r.anomaly_score)[: math.ceil(0.05 * len(scored))]
    assert all(r.ip in {x.ip for x in top} for r in scored if r.ip.startswith("z"))
    # Strictly above the interpolated 97th percentile: at most ceil(0.03 * (n - 1)) rows when scores are distinct.
    assert sum(r.is_outlier for r in scored) <= math.ceil(0.03 * (len(scored) - 1))
    assert all(0 < r.anomaly_score < 1 for r in scored)
    path = str(tmp_path / "model")
    model.save(spark, path)
    again = IsolationForestModel.load(spark, path).transform(vec.repartition(7)).collect()
    assert sorted((r.ip, r.anomaly_score, r.is_outlier) for r in again) == sorted(
        (r.ip, r.anomaly_score, r.is_outlier) for r in scored)


def test_forest_does_not_depend_on_partitioning(spark):
    vec = _vectors(spark, n=120, planted=3, seed=9)
    a = IsolationForest(fe.FEATURES, trees=20, seed=1).fit(vec.coalesce(1))
    b = IsolationForest(fe.FEATURES, trees=20, seed=1).fit(vec.repartition(5))
    assert math.isclose(a.threshold, b.threshold)
    assert np.allclose(a._forest.split, b._forest.split)


def test_average_path_constants():
    assert average_path(1) == 0 and average_path(2) == 1
    assert math.isclose(average_path(256), 2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_hits_on_verified_addresses_hold_enforcement_back(spark, tmp_path):
    requests = [(T0 + timedelta(days=d), site, "10.0.0.1", "attack", 9) for d in range(14) for site in ("a", "b")]
    waf = [(T0, "a", "10.0.0.1", "r1", 60), (T0, "b", "10.0.0.2", "r1", 60), (T0, "b", "10.0.0.3", "r1", 60)]
    clean = [("::ffff:10.0.0.1", T0), ("10.0.0.3", T0 + timedelta(days=90))]
    for name, rows, schema in (
            ("request_logs", requests, "timestamp timestamp, site_id string, remote_addr string, label string, waf_score int"),
            ("waf_events", waf, "timestamp timestamp, site_id string, remote_addr string, rule_id string, anomaly_score int"),
            ("clean_addresses", clean, "ip string, verified_at timestamp")):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = analytics.enforcement_readiness(spark, str(tmp_path), T0 + timedelta(days=30)).collect()
    assert {r.site_id: (r.false_positives, r.ready) for r in found} == {"a": (1, False), "b": (0, True)}
