"""Per-address behaviour features, newest-version views, training vectors and model summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.timeutil import lit_ts, shift

FEATURES = ("request_rate", "error_rate", "unique_endpoints", "attack_pct")

FEATURE_COLUMNS = ("ip", "hour_bucket", "request_count", "request_rate", "unique_endpoints", "error_rate",
                   "attack_pct", "hour_of_day", "ua_count", "computed_at")


def _feature_aggs() -> list[Column]:
    n = F.count(F.lit(1))
    return [
        n.alias("request_count"),
        F.count_distinct("uri").alias("unique_endpoints"),
        (F.count_if(F.col("status_code") >= 400) / n).alias("error_rate"),
        (F.count_if(F.col("waf_score") > 0) / n).alias("attack_pct"),
        F.count_distinct("user_agent").alias("ua_count"),
    ]


def _finish(agg: DataFrame, min_requests: int) -> DataFrame:
    return (agg.filter(F.col("request_count") >= min_requests)
            .withColumn("request_rate", F.col("request_count") / F.lit(60.0))
            .withColumn("hour_of_day", F.hour("hour_bucket").cast("int"))
            .withColumn("computed_at", F.col("hour_bucket"))
            .select(*FEATURE_COLUMNS))


def build_ip_features(requests: DataFrame, as_of, min_requests: int = 5) -> DataFrame:
    """Features of the hour before ``as_of`` per stored address; ``hour_bucket`` is ``as_of`` on the hour."""
    rows = requests.filter((F.col("timestamp") >= lit_ts(shift(as_of, -3600))) & (F.col("timestamp") < lit_ts(as_of)))
    agg = rows.groupBy(F.col("remote_addr").alias("ip")).agg(*_feature_aggs())
    bucket = F.date_trunc("hour", lit_ts(as_of))
    return _finish(agg.withColumn("hour_bucket", bucket), min_requests).withColumn("computed_at", lit_ts(as_of))


def backfill_ip_features(requests: DataFrame, min_requests: int = 5, start=None, end=None) -> DataFrame:
    """The hourly runs over the whole history in one pass.

    A run at a whole hour ``h`` covers ``[h - 1 h, h)``, so every row belongs to
    exactly one run, the one at the end of its clock hour: one grouped
    aggregation over (address, hour end) replaces one job per hour. ``start``
    and ``end`` limit the runs to ``start < h <= end``.
    """
    hour_end = F.date_trunc("hour", "timestamp") + F.expr("INTERVAL 1 HOUR")
    rows = requests.withColumn("hour_bucket", hour_end)
    if start is not None:
        rows = rows.filter(F.col("hour_bucket") > lit_ts(start))
    if end is not None:
        rows = rows.filter(F.col("hour_bucket") <= lit_ts(end))
    agg = rows.groupBy(F.col("remote_addr").alias("ip"), "hour_bucket").agg(*_feature_aggs())
    return _finish(agg, min_requests)


def latest_ip_features(features: DataFrame) -> DataFrame:
    """Newest version per (ip, hour): greatest computed_at, then request_count, error_rate, attack_pct.

    ``max(struct)`` is a mergeable aggregate, so a much-revised key costs no
    more than a count.
    """
    rest = [c for c in FEATURE_COLUMNS if c not in ("ip", "hour_bucket", "computed_at", "request_count",
                                                    "error_rate", "attack_pct")]
    best = F.max(F.struct("computed_at", "request_count", "error_rate", "attack_pct", *rest)).alias("_b")
    agg = features.groupBy("ip", "hour_bucket").agg(best)
    return agg.select("ip", "hour_bucket", *[F.col(f"_b.{c}").alias(c) for c in FEATURE_COLUMNS
                                              if c not in ("ip", "hour_bucket")]).select(*FEATURE_COLUMNS)


def latest_ip_scores(reputation: DataFrame) -> DataFrame:
    """Newest score per address: greatest computed_at, then outliers first, then higher score (NaN lowest)."""
    score_key = F.when(F.isnan("anomaly_score"), F.lit(float("-inf"))).otherwise(F.col("anomaly_score"))
    best = F.max(F.struct(F.col("computed_at").alias("t"), F.col("is_outlier").alias("o"), score_key.alias("k"),
                          F.col("anomaly_score").alias("s"))).alias("_b")
    agg = reputation.groupBy("ip").agg(best)
    return agg.select("ip", F.col("_b.s").alias("anomaly_score"), F.col("_b.o").alias("is_outlier"),
                      F.col("_b.t").alias("computed_at"))


def recent_latest_features(features: DataFrame, as_of, hours: int = 48) -> DataFrame:
    """Newest feature versions whose ``computed_at`` lies in ``[as_of - hours, as_of]``.

    The newest version is taken first, as a reader of the deduplicated table
    sees it, and then the time filter applies.
    """
    latest = latest_ip_features(features)
    return latest.filter((F.col("computed_at") >= lit_ts(shift(as_of, -hours * 3600)))
                         & (F.col("computed_at") <= lit_ts(as_of)))


def training_vectors(feature_rows: DataFrame, min_ips: int = 50) -> DataFrame:
    """Per-address plain means of the four model features; empty under ``min_ips`` addresses."""
    vec = feature_rows.groupBy("ip").agg(*[F.avg(c).cast("double").alias(c) for c in FEATURES],
                                         F.count(F.lit(1)).alias("rows"))
    if min_ips > 0:
        n = vec.count()
        if n < min_ips:
            return vec.limit(0)
    return vec


def training_set(features: DataFrame, as_of, hours: int = 48, min_ips: int = 50) -> DataFrame:
    return training_vectors(recent_latest_features(features, as_of, hours), min_ips)


def active_outliers(reputation: DataFrame, as_of, ttl: int = 3600, k: int | None = 10) -> DataFrame:
    """Live outlier scores per address, strongest first; ``k=None`` keeps them all."""
    t = lit_ts(as_of)
    live = reputation.filter(F.col("is_outlier") & ~F.isnan("anomaly_score")
                             & (F.col("computed_at") > lit_ts(shift(as_of, -ttl))) & (F.col("computed_at") <= t))
    best = live.groupBy("ip").agg(F.max(F.struct("computed_at", "anomaly_score")).alias("_b")).select(
        "ip", F.col("_b.computed_at").alias("computed_at"), F.col("_b.anomaly_score").alias("raw"))
    out = best.select(
        "ip", "raw", F.bround("raw", 4).alias("score"),
        F.floor((F.unix_micros("computed_at") + F.lit(ttl * 1_000_000) - F.unix_micros(t)) / F.lit(1_000_000))
        .cast("long").alias("seconds_left"),
        F.when(F.col("raw") > 0.7, "critical").when(F.col("raw") > 0.5, "high").otherwise("medium").alias("band"))
    if k is None:
        return out.drop("raw")
    order = [F.col("raw").desc(), F.col("ip").asc()]
    from pyspark.sql import Window
    top = out.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).drop("raw")


def _clean(c: Column) -> Column:
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def model_stats(reputation: DataFrame, as_of, hours: int = 2) -> DataFrame:
    rows = reputation.filter((F.col("computed_at") >= lit_ts(shift(as_of, -hours * 3600)))
                             & (F.col("computed_at") <= lit_ts(as_of)))
    latest = latest_ip_scores(rows)
    ok = ~F.isnan("anomaly_score")
    agg = latest.agg(
        F.max("computed_at").alias("last_trained_at"), F.count(F.lit(1)).alias("ips_scored"),
        F.count_if(F.col("is_outlier")).alias("outliers"),
        F.avg(F.when(ok, F.col("anomaly_score"))).alias("_mean"), F.max(F.when(ok, F.col("anomaly_score"))).alias("_max"))
    return agg.select(
        "last_trained_at", "ips_scored", "outliers",
        _clean(F.bround("_mean", 4)).alias("mean_score"), _clean(F.bround("_max", 4)).alias("max_score"),
        _clean(F.bround(F.lit(100.0) * F.col("outliers") / F.greatest(F.col("ips_scored"), F.lit(1)), 2))
        .alias("outlier_pct"))


def training_stats(features: DataFrame, as_of, hours: int = 48) -> DataFrame:
    rows = recent_latest_features(features, as_of, hours)
    agg = rows.agg(F.count(F.lit(1)).alias("feature_rows"), F.count_if(F.col("attack_pct") > 0).alias("attack_rows"),
                   F.avg("attack_pct").alias("_m"))
    return agg.select("feature_rows", "attack_rows",
                      F.coalesce(F.bround(F.col("_m") * 100.0, 1), F.lit(0.0)).alias("mean_attack_pct"))


def model_health(reputation: DataFrame, features: DataFrame, as_of) -> DataFrame:
    """NOT_TRAINED, WARMING_UP, HEALTHY or DEGRADED, and whether the confidence boost is live."""
    stats = model_stats(reputation, as_of).collect()[0]
    trained = training_stats(features, as_of).collect()[0]
    cached = active_outliers(reputation, as_of, k=None).count()
    if stats["last_trained_at"] is None:
        status = "NOT_TRAINED"
    elif trained["feature_rows"] < 50:
        status = "WARMING_UP"
    elif stats["ips_scored"] > 0:
        status = "HEALTHY"
    else:
        status = "DEGRADED"
    boost = stats["last_trained_at"] is not None and cached > 0
    spark = reputation.sparkSession
    return spark.createDataFrame(
        [(status, boost, stats["ips_scored"], trained["feature_rows"], cached)],
        "status string, boost_active boolean, ips_scored long, feature_rows long, cached_outliers long")
