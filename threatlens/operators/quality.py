"""Data-quality and rollout gates over requests and features.

Each gate is one global aggregation (partial aggregation per task, one row at
the end); combined reports assemble their few scalar results on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.operators.features import latest_ip_features
from threatlens.timeutil import in_range, lit_ts, shift


def check_volume(requests: DataFrame, start=None, end=None) -> DataFrame:
    rows = requests.filter(in_range("timestamp", start, end))
    agg = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("remote_addr").alias("distinct_ips"),
                   F.count_distinct("label").alias("distinct_labels"))
    return agg.withColumn("passed", (F.col("rows") >= 200) & (F.col("distinct_ips") >= 10)
                          & (F.col("distinct_labels") >= 2))


def sample_moments(col: str) -> list[Column]:
    """n, sample variance, and skewness and kurtosis over the sample variance (kurtosis not excess).

    Spark's ``skewness`` and ``kurtosis`` divide by the population variance
    (and ``kurtosis`` is excess), so they are rescaled by powers of (n-1)/n.
    """
    n = F.count(col)
    ratio = (n - F.lit(1)) / n
    var = F.var_samp(col)
    skew = F.skewness(col) * F.pow(ratio, 1.5)
    kurt = (F.kurtosis(col) + F.lit(3.0)) * F.pow(ratio, 2.0)
    undefined = (n < 2) | var.isNull() | (var == 0)
    return [n.alias("n"), F.when(~undefined, var).alias("variance"),
            F.when(~undefined, skew).alias("skewness"), F.when(~undefined, kurt).alias("kurtosis")]


def check_distribution(features: DataFrame, start=None, end=None) -> DataFrame:
    rows = latest_ip_features(features)
    if start is not None:
        rows = rows.filter(F.col("computed_at") >= lit_ts(start))
    if end is not None:
        rows = rows.filter(F.col("computed_at") <= lit_ts(end))
    agg = rows.agg(*sample_moments("request_rate"), F.avg("unique_endpoints").alias("mean_endpoints"))
    passed = F.coalesce((F.col("variance") > 0.0001) & (F.abs(F.col("skewness")) > 0.01), F.lit(False))
    return agg.withColumn("passed", passed)


def check_drift(features: DataFrame, as_of, floor: float | None = None) -> DataFrame:
    """Relative change of the mean rate from the previous hour bucket to the current one."""
    cur = F.date_trunc("hour", lit_ts(as_of))
    prev = cur - F.expr("INTERVAL 1 HOUR")
    rows = latest_ip_features(features)
    agg = rows.agg(F.avg(F.when(F.col("hour_bucket") == cur, F.col("request_rate"))).alias("cur_mean"),
                   F.avg(F.when(F.col("hour_bucket") == prev, F.col("request_rate"))).alias("prev_mean"))
    divisor = F.col("prev_mean") if floor is None else F.greatest(F.col("prev_mean"), F.lit(floor))
    drift = F.when(F.col("cur_mean").isNotNull() & F.col("prev_mean").isNotNull() & (divisor != 0),
                   F.abs(F.col("cur_mean") - F.col("prev_mean")) / divisor)
    return agg.withColumn("drift", drift).withColumn("passed", F.col("drift") < 0.5)


def training_readiness(requests: DataFrame, features: DataFrame, as_of) -> DataFrame:
    spark = requests.sparkSession
    vol = check_volume(requests, shift(as_of, -86400), as_of).collect()[0]["passed"]
    dist = check_distribution(features, shift(as_of, -12 * 3600), as_of).collect()[0]["passed"]
    drift = check_drift(features, as_of, floor=0.001).collect()[0]["passed"]
    drift_ok = bool(drift) if drift is not None else False
    has_features = len(features.limit(1).collect()) > 0
    score = 30 * bool(vol) + 30 * bool(dist) + 20 * drift_ok + 20 * has_features
    status = "READY" if score >= 80 and dist else "HARDENING"
    return spark.createDataFrame([(bool(vol), bool(dist), drift_ok, has_features, score, status)],
                                 "volume_ok boolean, distribution_ok boolean, drift_ok boolean, "
                                 "features_ok boolean, score int, status string")


def quality_report(requests: DataFrame, features: DataFrame, as_of) -> DataFrame:
    spark = requests.sparkSession
    vol = check_volume(requests).collect()[0]
    dist = check_distribution(features).collect()[0]
    drift = check_drift(features, as_of).collect()[0]
    rows = []
    rows.append(("volume", float(vol["rows"]), "PASS" if vol["passed"] else "FAIL"))
    var, skew, kurt = dist["variance"], dist["skewness"], dist["kurtosis"]
    rows.append(("variance", var, "FAIL" if var is None or var <= 0.001 else "PASS"))
    rows.append(("skewness", skew, "WARN" if skew is None or abs(skew) <= 0.01 else "PASS"))
    rows.append(("kurtosis", kurt, "INFO"))
    d = drift["drift"]
    if d is None:
        status = "PASS" if vol["rows"] >= 200 else "WAIT"
    else:
        status = "WARN" if d >= 0.5 else "PASS"
    rows.append(("drift", d, status))
    ready = all(s == "PASS" for _, _, s in rows if s != "INFO")
    return spark.createDataFrame([(c, v, s, ready) for c, v, s in rows],
                                 "check string, value double, status string, ready boolean")


def rollout_guard(requests: DataFrame, switched_at) -> DataFrame:
    """Canary and rollback verdicts per site around the switch to blocking."""
    t = lit_ts(switched_at)
    before = (F.col("timestamp") >= lit_ts(shift(switched_at, -48 * 3600))) & (F.col("timestamp") < t)
    after = (F.col("timestamp") >= t) & (F.col("timestamp") < lit_ts(shift(switched_at, 48 * 3600)))
    early = (F.col("timestamp") >= t) & (F.col("timestamp") < lit_ts(shift(switched_at, 2 * 3600)))
    block = F.col("waf_action") == "block"
    err = F.col("status_code") >= 500

    def share(period: Column, cond: Column, name: str):
        return (F.count_if(period & cond) / F.nullif(F.count_if(period), F.lit(0))).alias(name)

    rows = requests.filter(before | after)
    agg = rows.groupBy("site_id").agg(
        share(after, block, "block_after"), share(before, err, "err_before"), share(after, err, "err_after"),
        share(early, block, "block_early"), share(early, err, "err_early"))
    canary = F.coalesce((F.col("block_after") < 0.005) & (F.col("err_after") <= F.col("err_before")), F.lit(False))
    rollback = F.coalesce(F.col("block_early") > 0.05, F.lit(False)) | F.coalesce(
        F.col("err_early") > F.col("err_before") + 0.02, F.lit(False))
    return agg.withColumn("canary_pass", canary).withColumn("rollback", rollback)


def enforcement_readiness(requests: DataFrame, waf: DataFrame, clean_ips: DataFrame, as_of,
                          min_days: int = 14, fp_share: float = 0.01, noisy_daily_hits: int = 100,
                          review_score: int = 50) -> DataFrame:
    """Per site: enough history, few false positives, no noisy rule against known-clean addresses.

    False positives are WAF hits from addresses listed in ``clean_ips``; a rule
    is noisy when it hits clean addresses more than ``noisy_daily_hits`` times
    on one day. Hits scoring above ``review_score`` are counted for review.
    """
    t = lit_ts(as_of)
    req = requests.filter(F.col("timestamp") < t)
    history = req.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(F.to_date("timestamp")).alias("days_of_data"))
    hits = waf.filter(F.col("timestamp") < t)
    clean = clean_ips.select(F.col("ip").alias("remote_addr")).distinct()
    fp = hits.join(clean, "remote_addr", "left_semi")
    fp_site = fp.groupBy("site_id").agg(F.count(F.lit(1)).alias("false_positives"))
    daily = fp.groupBy("site_id", "rule_id", F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    noisy = daily.filter(F.col("n") > noisy_daily_hits).groupBy("site_id").agg(
        F.count_distinct("rule_id").alias("noisy_rules"))
    review = hits.filter(F.col("anomaly_score") > review_score).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("hits_for_review"))
    out = (history.join(fp_site, "site_id", "left").join(noisy, "site_id", "left").join(review, "site_id", "left")
           .fillna(0, ["false_positives", "noisy_rules", "hits_for_review"]))
    share = F.col("false_positives") / F.col("requests")
    return (out.withColumn("fp_share", share)
            .withColumn("ready", (F.col("days_of_data") >= min_days) & (share < fp_share)
                        & (F.col("noisy_rules") == 0)))
