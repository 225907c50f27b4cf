"""Gateway policy audits over the stored requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatlens.operators import policy as pol
from threatlens.operators import signatures as sig
from threatlens.plans.common import Tables


def classify_user_agents(spark: SparkSession, tables_dir: str, health_token: str = "HealthCheck") -> DataFrame:
    return pol.classify_user_agents(Tables(spark, tables_dir).request_logs, health_token)


def audit_request_policy(spark: SparkSession, tables_dir: str, health_token: str = "HealthCheck") -> DataFrame:
    return pol.audit_request_policy(Tables(spark, tables_dir).request_logs, health_token)


def audit_rate_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pol.audit_rate_limits(pol.audit_request_policy(Tables(spark, tables_dir).request_logs))


def audit_concurrency(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    return pol.audit_concurrency(Tables(spark, tables_dir).request_logs, limit)


def audit_login_quotas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pol.audit_login_quotas(Tables(spark, tables_dir).request_logs)


def match_signatures(spark: SparkSession, tables_dir: str, threshold: int = 25, built_in: bool = False) -> DataFrame:
    """Score requests against the signature table, or against the gateway's built-in patterns."""
    t = Tables(spark, tables_dir)
    if built_in:
        return pol.match_signatures(t.request_logs, threshold)
    return sig.match_phrases(t.request_logs, t.waf_signatures, threshold)
