"""Incident and blocklist jobs: confidence, decisions, workflow replay, block state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import blocklist as bl
from threatlens.operators import correlation as cor
from threatlens.operators import incidents as inc
from threatlens.plans.common import Tables, end_of_data, resolve_as_of, write_snapshot
from threatlens.session import ensure_checkpoint_dir
from threatlens.sources.versions import current, publish


def _now(t: Tables, as_of):
    """Default instant for block state: the end of the stored request history."""
    return resolve_as_of(as_of, lambda: end_of_data(t.request_logs))


def incident_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inc.score_confidence(t.incidents, t.ip_reputation)


def auto_block_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.decide_auto_blocks(Tables(spark, tables_dir).incidents)


def upsert_auto_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the stored incidents' block decisions into a new blocklist snapshot."""
    t = Tables(spark, tables_dir)
    incidents = t.incidents
    decisions = inc.decide_auto_blocks(incidents).filter(F.col("auto_blocked"))
    detail = incidents.select("id", "attack_type", "confidence_score", "opened_at")
    merged = bl.upsert_auto_blocks(t.ip_blocklist, decisions.join(detail, "id"))
    return write_snapshot(merged, "ip_blocklist")


def upsert_manual_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply analysts' block requests to a new blocklist snapshot."""
    t = Tables(spark, tables_dir)
    return write_snapshot(bl.upsert_manual_blocks(t.ip_blocklist, t.analyst_actions), "ip_blocklist")


def expire_blocks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return bl.expire_blocks(t.ip_blocklist, _now(t, as_of))


def active_blocks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return bl.active_blocks(t.ip_blocklist, _now(t, as_of))


def blocklist_sync_changes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return bl.blocklist_changes(t.ip_blocklist, _now(t, as_of))


def list_blocks(spark: SparkSession, tables_dir: str, active_only: bool = True, origin: str | None = None) -> DataFrame:
    return bl.list_blocks(Tables(spark, tables_dir).ip_blocklist, active_only, origin)


def export_denylist(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Render the enforced addresses as gateway configuration and write the text file."""
    t = Tables(spark, tables_dir)
    lines = bl.export_denylist(bl.active_blocks(t.ip_blocklist, _now(t, as_of)))
    stored = write_snapshot(lines, "denylist_lines")
    from threatlens.session import new_version_path
    stored.orderBy("line_no").select("line").coalesce(1).write.text(new_version_path(spark, "denylist_conf"))
    return stored


def requests_while_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return bl.flag_blocked_requests(t.request_logs, t.ip_blocklist)


def incident_timeline_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inc.incident_timeline(t.incidents, t.analyst_actions, t.alert_rules)


def apply_incident_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay analysts' updates and write the resulting incident snapshot as a new version."""
    t = Tables(spark, tables_dir)
    return write_snapshot(inc.apply_incident_actions(t.incidents, t.analyst_actions), "incident_state")


def invalid_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inc.invalid_transitions(inc.incident_timeline(t.incidents, t.analyst_actions, t.alert_rules))


def list_incidents_page(spark: SparkSession, tables_dir: str, site: str | None = None, status: str | None = None,
                        severity: str | None = None, page: int = 1, page_size: int = 25) -> DataFrame:
    return inc.list_incidents(Tables(spark, tables_dir).incidents, site, status, severity, page, page_size)


def incident_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    timeline = inc.incident_timeline(t.incidents, t.analyst_actions, t.alert_rules)
    return inc.incident_detail(t.incidents, timeline)


def notification_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications for CRITICAL and HIGH incidents, written to an outbox table."""
    t = Tables(spark, tables_dir)
    return write_snapshot(inc.notification_outbox(t.incidents, t.alert_rules), "notification_outbox")


def first_analyst(users: DataFrame) -> str | None:
    row = (users.filter(F.col("is_active") & (F.col("role") != "admin")).orderBy("username")
           .select("username").limit(1).collect())
    return row[0][0] if row else None


def scope_to_user(spark: SparkSession, tables_dir: str, username: str | None = None) -> DataFrame:
    """Incidents one user may see (default: the first active non-admin user by name)."""
    t = Tables(spark, tables_dir)
    users = t.users
    return inc.scope_to_user(t.incidents, users, username if username is not None else first_analyst(users))


def incident_evidence_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw requests and WAF events that each incident rests on."""
    t = Tables(spark, tables_dir)
    return inc.incident_evidence(t.incidents, t.request_logs, t.waf_events, t.alert_rules)


def _history_candidates(t: Tables) -> DataFrame:
    """Candidates of every enabled rule at every 30-second tick of the stored facts, with their rule's attributes."""
    from threatlens.operators import sliding as sl
    cands = sl.detect_sliding(t.request_logs, t.waf_events, t.alert_rules)
    attrs = F.broadcast(inc.rule_attributes(t.alert_rules))
    return cands.join(attrs, "alert_rule_id").withColumn("endpoints_targeted", F.array().cast("array<string>"))


def correlate_incidents(spark: SparkSession, tables_dir: str, with_stored: bool = True) -> DataFrame:
    """Fold the candidates of every 30-second tick over the history into the stored incidents, or into none.

    Candidates come from sliding detection over the stored facts. Returns the incidents that they
    opened or extended, with their counts, time span and targeted endpoints.
    """
    t = Tables(spark, tables_dir)
    candidates = _history_candidates(t)
    if not with_stored:
        return inc.correlate_incidents(candidates)
    ensure_checkpoint_dir(spark)
    folded = cor.fold_into_stored(candidates, t.incidents).checkpoint()
    return cor.with_endpoints(folded, t.request_logs, t.alert_rules)


def backtest_auto_blocking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay detection and automatic blocking over the stored history: who would have been blocked, and what stopped."""
    t = Tables(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    # An incident is judged as it stands when it opens, before later candidates add their events.
    opened = inc.correlate_incidents(_history_candidates(t)).withColumn("event_count", F.col("opening_count"))
    scores = inc.score_confidence(opened, t.ip_reputation).select("id", F.col("confidence").alias("confidence_score"))
    decided = inc.decide_auto_blocks(opened.join(scores, "id")).filter("auto_blocked")
    decisions = decided.join(opened.select("id", "opened_at"), "id").select("source_ip", "opened_at", "expires_at").checkpoint()
    return bl.replay_blocks(decisions, t.request_logs)


def detection_cycle(spark: SparkSession, tables_dir: str, as_of=None, state_dir: str | None = None) -> DataFrame:
    """One detection tick end to end.

    Evaluates every enabled rule at ``as_of`` (default: the busiest five
    minutes of WAF events), folds candidates into the stored open incidents
    or opens new ones, scores new incidents, decides and merges auto blocks,
    and writes the incident snapshot, blocklist snapshot, timeline entries and
    notifications. Returns one row per changed incident.

    With ``state_dir``, a shared folder, successive ticks build on each other:
    incidents and blocklist are read from their newest snapshots there (from
    ``tables_dir`` at first) and published there again.
    """
    from threatlens.operators import detect as d
    t = Tables(spark, tables_dir)

    def stored_table(name: str) -> DataFrame:
        newest = current(spark, state_dir, name) if state_dir else None
        return newest if newest is not None else getattr(t, name)

    def store(df: DataFrame, name: str) -> DataFrame:
        return publish(df, state_dir, name) if state_dir else write_snapshot(df, name)

    waf, rules = t.waf_events, t.alert_rules
    at = resolve_as_of(as_of, lambda: d.peak_tick(waf, 300))
    cands = d.evaluate_rules(rules, t.request_logs, waf, at, with_evidence=True)
    incidents, blocklist = stored_table("incidents"), stored_table("ip_blocklist")
    ensure_checkpoint_dir(spark)
    # The tick's candidates feed both the updates and the new incidents: evaluate the rules once.
    matched = inc.match_open_incidents(cands, incidents).checkpoint(eager=True)
    opened = inc.open_incidents(matched.filter(F.col("matched_id").isNull()))
    live = inc.live_outlier_score(opened, t.ip_reputation)
    scored = (opened.join(live, "id", "left").withColumn("confidence_score", inc.confidence(
        inc.severity_points(F.col("severity")), inc.volume_points(F.col("event_count")),
        F.when(F.col("source_ip").isNull(), F.lit(0)).otherwise(inc.boost_points(F.col("live_score")))))
        .drop("live_score"))
    fresh = scored.join(inc.decide_auto_blocks(scored).drop("source_ip"), "id").checkpoint(eager=True)
    extended = inc.extend_incidents(incidents, matched).checkpoint(eager=True)

    # Blocks first: a run that dies before the incidents are published repeats both without harm.
    store(bl.upsert_auto_blocks(blocklist, fresh.filter(F.col("auto_blocked"))), "ip_blocklist")
    no_actions = t.analyst_actions.limit(0)
    write_snapshot(inc.incident_timeline(fresh, no_actions, rules), "incident_timeline")
    write_snapshot(inc.notification_outbox(fresh, rules), "notification_outbox")
    store(extended.drop("extended").unionByName(fresh.drop("expires_at"), allowMissingColumns=True), "incidents")

    shown = ["id", "site_id", "attack_type", "severity", "source_ip", "event_count",
             F.col("confidence_score").alias("confidence"), "auto_blocked", "block_ttl_seconds"]
    return (fresh.select(*shown, F.lit("opened").alias("change"))
            .unionByName(extended.filter("extended").select(*shown, F.lit("updated").alias("change"))))
