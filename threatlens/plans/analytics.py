"""Enrichment, feature, model and quality-gate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import blocklist as bl
from threatlens.operators import enrich as en
from threatlens.operators import features as fe
from threatlens.operators import quality as qa
from threatlens.operators.iforest import IsolationForest, IsolationForestModel
from threatlens.plans.common import Tables, end_of_data, resolve_as_of, write_snapshot
from threatlens.session import ensure_checkpoint_dir, new_version_path
from threatlens.sources.tables import read_facts, write_facts
from threatlens.timeutil import lit_ts, shift


def _req_end(t: Tables, as_of):
    return resolve_as_of(as_of, lambda: end_of_data(t.request_logs))


# ---------------------------------------------------------------------------
# Enrichment

def pending_geo_ips(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 1) -> DataFrame:
    t = Tables(spark, tables_dir)
    return en.pending_geo_ips(t.request_logs, _req_end(t, as_of), hours)


def lookup_ip_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest-prefix country and ASN of every distinct canonical client address."""
    t = Tables(spark, tables_dir)
    canon = en.canonical_addresses(t.request_logs, "remote_addr")
    addrs = canon.filter(F.col("client_ip") != "0.0.0.0").select("client_ip", "family", "hi", "lo").distinct()
    return en.lookup_geo(addrs, t.geo_networks)


def enrich_request_geo(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 1) -> DataFrame:
    """Enrich recent rows lacking a country and write them back as a new version of their partitions."""
    t = Tables(spark, tables_dir)
    enriched = en.enrich_geo(t.request_logs, t.geo_networks, _req_end(t, as_of), hours)
    path = new_version_path(spark, "request_logs_enriched")
    write_facts(enriched.drop("enriched"), path, "request_logs")
    return enriched.select("request_id", "timestamp", "remote_addr", "country_code", "asn", "asn_org", "enriched")


def attacks_by_country(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24) -> DataFrame:
    t = Tables(spark, tables_dir)
    waf = t.waf_events
    return en.attacks_by_country(waf, t.geo_networks, resolve_as_of(as_of, lambda: end_of_data(waf)), hours)


def bridge_waf_events(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 2,
                      match: str = "any") -> DataFrame:
    """Bridge scored requests without WAF events and append them as a new WAF-event slice."""
    t = Tables(spark, tables_dir)
    req = t.request_logs.withColumn("_row_key", F.concat_ws(
        ":", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string")))
    bridged = en.bridge_waf_events(req, t.waf_events, _req_end(t, as_of), hours, match)
    path = new_version_path(spark, "waf_events_bridged")
    write_facts(bridged, path, "waf_events")
    return read_facts(spark, path, bridged).drop("dt")


def ip_threat_profile(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    at = _req_end(t, as_of)
    rep = t.ip_reputation
    scores = fe.latest_ip_scores(rep.filter(F.col("computed_at") <= F.lit(at)))
    active = bl.active_blocks(t.ip_blocklist, at)
    return en.ip_threat_profile(t.request_logs, t.waf_events, scores, active)


# ---------------------------------------------------------------------------
# Features and model

def build_ip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill hourly features over the whole request history and append them to a feature table."""
    t = Tables(spark, tables_dir)
    feats = fe.backfill_ip_features(t.request_logs)
    path = new_version_path(spark, "ip_features")
    write_facts(feats, path, "ip_features", time_col="hour_bucket")
    return read_facts(spark, path, feats).select(*fe.FEATURE_COLUMNS)


def latest_ip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.latest_ip_features(Tables(spark, tables_dir).ip_features)


def latest_ip_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.latest_ip_scores(Tables(spark, tables_dir).ip_reputation)


def _feat_end(t: Tables, as_of):
    """Default model time: the newest feature computation."""
    def newest():
        m = t.ip_features.agg(F.max("computed_at")).collect()[0][0]
        return m
    return resolve_as_of(as_of, newest)


def anomaly_training_set(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 48,
                         min_ips: int = 50) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fe.training_set(t.ip_features, _feat_end(t, as_of), hours, min_ips)


def _fit(spark: SparkSession, vectors: DataFrame) -> IsolationForestModel | None:
    ensure_checkpoint_dir(spark)
    return IsolationForest(fe.FEATURES, trees=100, contamination=0.03, seed=42).fit(vectors)


def train_isolation_forest(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Fit the forest on the training set and save it as a model table."""
    t = Tables(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    vectors = fe.training_set(t.ip_features, _feat_end(t, as_of)).checkpoint(eager=True)
    model = _fit(spark, vectors)
    if model is None:
        return spark.createDataFrame([], "trees int, sample_size int, features array<string>, threshold double, "
                                         "outlier_share double")
    model.save(spark, new_version_path(spark, "iforest_model"))
    return model.summary(spark)


def score_ip_anomalies(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Score the training addresses, append to the reputation table, publish outliers with a 1 h expiry."""
    t = Tables(spark, tables_dir)
    at = _feat_end(t, as_of)
    ensure_checkpoint_dir(spark)
    vectors = fe.training_set(t.ip_features, at).checkpoint(eager=True)
    model = _fit(spark, vectors)
    if model is None:
        return spark.createDataFrame([], "ip string, anomaly_score double, is_outlier boolean, computed_at timestamp")
    scored = model.transform(vectors, computed_at=at).select("ip", "anomaly_score", "is_outlier", "computed_at")
    stored = write_snapshot(scored, "ip_reputation")
    outliers = stored.filter(F.col("is_outlier")).withColumn(
        "expires_at", F.col("computed_at") + F.expr("INTERVAL 1 HOUR"))
    write_snapshot(outliers, "outlier_cache")
    return stored


def score_with_saved_model(spark: SparkSession, tables_dir: str, train_as_of=None, score_as_of=None) -> DataFrame:
    """Train at one time, save and reload the forest, and score another time's vectors with it."""
    t = Tables(spark, tables_dir)
    train_at = _feat_end(t, train_as_of)
    score_at = resolve_as_of(score_as_of, lambda: shift(train_at, -24 * 3600))
    ensure_checkpoint_dir(spark)
    model = _fit(spark, fe.training_set(t.ip_features, train_at).checkpoint(eager=True))
    if model is None:
        return spark.createDataFrame([], "ip string, anomaly_score double, is_outlier boolean, computed_at timestamp")
    path = model.save(spark, new_version_path(spark, "iforest_model"))
    loaded = IsolationForestModel.load(spark, path)
    vectors = fe.training_set(t.ip_features, score_at, min_ips=0)
    return loaded.transform(vectors, computed_at=score_at).select("ip", "anomaly_score", "is_outlier", "computed_at")


def anomaly_scoring_cycle(spark: SparkSession, tables_dir: str, as_of=None, min_ips: int = 50) -> DataFrame:
    """Features from raw requests, training vectors, forest fit, and scores for every training address."""
    t = Tables(spark, tables_dir)
    at = _req_end(t, as_of)
    ensure_checkpoint_dir(spark)
    feats = fe.backfill_ip_features(t.request_logs, start=shift(at, -48 * 3600), end=at)
    feat_path = new_version_path(spark, "ip_features")
    write_facts(feats, feat_path, "ip_features", time_col="hour_bucket")
    stored = read_facts(spark, feat_path, feats)
    vectors = fe.training_vectors(stored, min_ips).checkpoint(eager=True)
    model = _fit(spark, vectors)
    if model is None:
        return spark.createDataFrame([], "ip string, anomaly_score double, is_outlier boolean, computed_at timestamp")
    model.save(spark, new_version_path(spark, "iforest_model"))
    scored = model.transform(vectors, computed_at=at).select("ip", "anomaly_score", "is_outlier", "computed_at")
    return write_snapshot(scored, "ip_reputation")


def _rep_end(t: Tables, as_of):
    return resolve_as_of(as_of, lambda: end_of_data(t.ip_reputation, "computed_at"))


def active_outliers(spark: SparkSession, tables_dir: str, as_of=None, ttl: int = 3600, k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fe.active_outliers(t.ip_reputation, _rep_end(t, as_of), ttl, k)


def model_stats(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 2) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fe.model_stats(t.ip_reputation, _rep_end(t, as_of), hours)


def training_stats(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 48) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fe.training_stats(t.ip_features, _feat_end(t, as_of), hours)


def model_health(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fe.model_health(t.ip_reputation, t.ip_features, _rep_end(t, as_of))


# ---------------------------------------------------------------------------
# Gates

def check_volume(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return qa.check_volume(Tables(spark, tables_dir).request_logs, start, end)


def check_distribution(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return qa.check_distribution(Tables(spark, tables_dir).ip_features, start, end)


def check_drift(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return qa.check_drift(t.ip_features, _feat_end(t, as_of))


def training_readiness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return qa.training_readiness(t.request_logs, t.ip_features, _feat_end(t, as_of))


def quality_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return qa.quality_report(t.request_logs, t.ip_features, _feat_end(t, as_of))


def rollout_guard(spark: SparkSession, tables_dir: str, switched_at=None) -> DataFrame:
    """Verdicts around a switch to blocking (default: the middle of the request history)."""
    t = Tables(spark, tables_dir)
    req = t.request_logs

    def middle():
        r = req.agg(F.min("timestamp"), F.max("timestamp")).collect()[0]
        if r[0] is None:
            return None
        mid = r[0] + (r[1] - r[0]) / 2
        return mid.replace(minute=0, second=0, microsecond=0)
    return qa.rollout_guard(req, resolve_as_of(switched_at, middle))


def known_clean_addresses(verified: DataFrame, waf: DataFrame, as_of) -> DataFrame:
    """Addresses that staff had verified as harmless by ``as_of``, in every spelling that ``waf`` has of them."""
    known = verified.filter(F.coalesce(F.col("verified_at") < lit_ts(as_of), F.lit(True)))
    clean = en.canonical_addresses(known, "ip").select("client_ip")
    return en.canonical_addresses(waf, "remote_addr").join(clean, "client_ip", "left_semi").select(F.col("remote_addr").alias("ip"))


def enforcement_readiness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    end = _req_end(t, as_of)
    return qa.enforcement_readiness(t.request_logs, t.waf_events, known_clean_addresses(t.clean_addresses, t.waf_events, end), end)
