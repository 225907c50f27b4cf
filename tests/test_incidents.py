"""Incident scoring, workflow replay and correlation against small sequential models."""

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from threatlens.operators import blocklist as bl
from threatlens.operators import incidents as inc

T0 = datetime(2026, 3, 5, 9, 0, tzinfo=timezone.utc)
INC = ("id string, site_id string, attack_type string, severity string, status string, source_ip string, "
       "event_count long, opened_at timestamp, confidence_score int, rule_id long")
REP = "ip string, anomaly_score double, is_outlier boolean, computed_at timestamp"


def test_confidence_examples(spark):
    incidents = spark.createDataFrame([
        ("sqli", "s1", "sqli", "HIGH", "OPEN", "1.1.1.1", 1, T0, 0, 1),
        ("boost", "s1", "sqli", "HIGH", "OPEN", "2.2.2.2", 1, T0, 0, 1),
        ("xss", "s1", "xss", "MEDIUM", "OPEN", "3.3.3.3", 1, T0, 0, 1),
        ("brute", "s2", "brute_force", "HIGH", "OPEN", "4.4.4.4", 25, T0, 0, 2),
        ("multi", "multi", "unknown", "CRITICAL", "OPEN", None, 3, T0, 0, 7),
        ("stale", "s1", "sqli", "HIGH", "OPEN", "5.5.5.5", 1, T0, 0, 1),
    ], INC)
    rep = spark.createDataFrame([
        ("2.2.2.2", 0.6, True, T0 - timedelta(minutes=5)),
        ("2.2.2.2", 0.9, False, T0 - timedelta(minutes=1)),
        ("5.5.5.5", 0.9, True, T0 - timedelta(seconds=3600)),
        ("3.3.3.3", float("nan"), True, T0),
    ], REP)
    out = {r.id: (r.boost, r.confidence, r.band) for r in inc.score_confidence(incidents, rep).collect()}
    assert out == {"sqli": (0, 70, "alert"), "boost": (12, 82, "block"), "xss": (0, 50, "alert"),
                   "brute": (0, 80, "block"), "multi": (0, 85, "block"), "stale": (0, 70, "alert")}
    scored = incidents.join(inc.score_confidence(incidents, rep).select("id", "confidence"), "id").drop(
        "confidence_score").withColumnRenamed("confidence", "confidence_score")
    blocks = {r.id: (r.auto_blocked, r.block_ttl_seconds) for r in inc.decide_auto_blocks(scored).collect()}
    assert blocks["boost"] == (True, 3600) and blocks["brute"] == (True, 3600)
    assert blocks["multi"] == (False, None) and blocks["sqli"] == (False, None)


ACTIONS = ("action_id long, ts timestamp, actor string, kind string, incident_id string, status string, "
           "assigned_to string, notes string, resolution string, ip string, reason string, expires_hours int")


def test_actions_replay_and_timeline(spark):
    incidents = spark.createDataFrame([("i1", "s1", "sqli", "HIGH", "OPEN", "1.1.1.1", 1, T0, 70, 1)], INC).select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("acknowledged_at", "timestamp"), ("resolved_at", "timestamp"), ("assigned_to", "string"),
            ("notes", "string"), ("resolution", "string"), ("updated_at", "timestamp"))])
    t = [T0 + timedelta(minutes=i) for i in range(6)]
    naive = [x.replace(tzinfo=None) for x in t]
    actions = spark.createDataFrame([
        (1, t[1], "kim", "update_incident", "i1", "ACKNOWLEDGED", "kim", None, None, None, None, None),
        (2, t[2], "kim", "update_incident", "i1", "resolved", "bob", "x", None, None, None, None),
        (3, t[3], "kim", "update_incident", "i1", "", "", "", None, None, None, None),
        (4, t[4], "kim", "update_incident", "i1", "RESOLVED", None, None, "fixed", None, None, None),
        (5, t[5], "kim", "update_incident", "nope", "OPEN", None, None, None, None, None, None),
    ], ACTIONS)
    state = inc.apply_incident_actions(incidents, actions).collect()[0]
    assert (state.status, state.acknowledged_at, state.resolved_at) == ("RESOLVED", naive[1], naive[4])
    assert (state.assigned_to, state.notes, state.resolution, state.updated_at) == ("kim", "", "fixed", naive[4])
    rules = spark.createDataFrame([(1, "sql_injection_attempt")], "id long, name string")
    tl = sorted(inc.incident_timeline(incidents, actions, rules).collect(), key=lambda r: r.seq)
    assert [(r.seq, r.from_status, r.to_status) for r in tl] == [
        (0, None, "OPEN"), (1, "OPEN", "ACKNOWLEDGED"), (2, "ACKNOWLEDGED", "RESOLVED")]
    assert tl[0].detail == "Auto-detected by rule: sql_injection_attempt | confidence=70"
    bad = inc.invalid_transitions(inc.incident_timeline(incidents, actions, rules)).collect()
    assert [(r.from_status, r.to_status) for r in bad] == [("ACKNOWLEDGED", "RESOLVED")]


CANDS = ("as_of timestamp, alert_rule_id long, rule_name string, dedup_window_seconds int, site_id string, "
         "severity string, attack_type string, source_ip string, source_country string, group_value string, "
         "event_count long, endpoints_targeted array<string>")


def sequential_fold(cands):
    """Reference model: fold candidates in time order into open incidents of the same key."""
    incidents = []
    for c in sorted(cands, key=lambda c: (c[0], c[1], c[9])):
        key = (c[4], c[6], c[7])
        match = [i for i in incidents if i["key"] == key and i["last"] >= c[0] - timedelta(seconds=c[3])]
        if match:
            m = max(match, key=lambda i: i["opened"])
            m["count"] += c[10]
            m["last"] = c[0]
        else:
            incidents.append({"key": key, "opened": c[0], "last": c[0], "count": c[10]})
    return sorted((i["key"], i["opened"], i["last"], i["count"]) for i in incidents)


@given(st.lists(st.tuples(st.integers(0, 40), st.sampled_from(["a", "b"]), st.integers(1, 9)), min_size=1,
                max_size=25), st.sampled_from([30, 60, 120]))
@settings(max_examples=15, deadline=None)
def test_gap_sessions_match_sequential_fold(spark, events, dedup):
    cands = [(T0 + timedelta(seconds=30 * tick), 1, "r", dedup, "s1", "HIGH", "sqli", ip, None, ip, n, [])
             for tick, ip, n in events]
    got = inc.correlate_incidents(spark.createDataFrame(cands, CANDS)).collect()
    model = sequential_fold(cands)
    assert sorted(((r.site_id, r.attack_type, r.source_ip), r.first_seen.replace(tzinfo=timezone.utc),
                   r.last_seen.replace(tzinfo=timezone.utc), r.event_count) for r in got) == model


BL = ("ip string, reason string, source string, incident_id string, blocked_by string, blocked_at timestamp, "
      "expires_at timestamp, unblocked_at timestamp, is_active boolean")


def test_block_expiry_and_manual_upserts(spark):
    blocks = spark.createDataFrame([
        ("1.1.1.1", "r", "auto", "i1", "correlation_engine", T0, T0 + timedelta(hours=1), None, True),
        ("2.2.2.2", "r", "manual", None, "kim", T0, None, None, True),
        ("3.3.3.3", "r", "AUTO", None, "x", T0, T0 + timedelta(hours=2), None, True),
    ], BL)
    at = T0 + timedelta(hours=1)
    exp = {r.ip: (r.is_active, r.expired_now) for r in bl.expire_blocks(blocks, at).collect()}
    assert exp == {"1.1.1.1": (False, True), "2.2.2.2": (True, False), "3.3.3.3": (True, False)}
    act = {r.ip: r.ttl_seconds for r in bl.active_blocks(blocks, at).collect()}
    assert act == {"2.2.2.2": 2592000, "3.3.3.3": 3600}
    actions = spark.createDataFrame([
        (1, T0, "kim", "block_ip", None, None, None, None, None, "3.3.3.3", "again", 0),
        (2, T0, "kim", "block_ip", "i9", None, None, None, None, "9.9.9.9", "new", 2),
        (3, T0 + timedelta(minutes=1), "bob", "block_ip", None, None, None, None, None, "9.9.9.9", "newer", None),
    ], ACTIONS)
    up = {r.ip: r for r in bl.upsert_manual_blocks(blocks, actions).collect()}
    assert up["3.3.3.3"].expires_at is None and up["3.3.3.3"].source == "AUTO" and up["3.3.3.3"].reason == "again"
    assert (up["9.9.9.9"].reason, up["9.9.9.9"].blocked_by, up["9.9.9.9"].incident_id, up["9.9.9.9"].source,
            up["9.9.9.9"].expires_at) == ("newer", "bob", "i9", "manual", None)
    assert len(up) == 4
