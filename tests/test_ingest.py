"""Ingest checks on made-up raw lines, and the accept-or-reject invariant on the stored sample."""

import hashlib
import hmac
import json
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from threatlens.functions.signing import canonical_payload, sign
from threatlens.operators import ingest as ing

KEY = "test-key"
T0 = datetime(2026, 3, 1, 12, 0, tzinfo=timezone.utc)
LINES = "line_id long, source string, received_at timestamp, value string"


def signed(obj, key=KEY):
    # A made-up producer event, signed the way producers sign.
    body = json.dumps(obj, sort_keys=True)
    return json.dumps({**obj, "hmac": hmac.new(key.encode(), body.encode(), hashlib.sha256).hexdigest()})


def test_known_signature_vector():
    payload = canonical_payload('{"uri": "/\\u00e9", "status": 200, "request_time": 1.0, "hmac": "x"}')
    assert payload == '{"request_time": 1.0, "status": 200, "uri": "/\\u00e9"}'
    assert sign(payload, KEY) == "84d6d308643604f83db199a0f479298dfdaa4d0a6f3e8323a7409e2562a4b212"


def test_parse_flags_non_objects_and_keeps_last_duplicate(spark):
    rows = [(1, "gateway", T0, '{"a": 1, "a": 2, "b": null, "c": {"d": [1, 2]}}'), (2, "gateway", T0, "[]"),
            (3, "gateway", T0, "null"), (4, "producer", T0, '{"truncated": '), (5, "gateway", T0, ""),
            (6, "text", T0, '{"x": 1}')]
    out = {r.line_id: r for r in ing.parse_log_lines(spark.createDataFrame(rows, LINES)).collect()}
    assert out[1].is_json and out[1].fields["a"] == "2" and out[1].fields["b"] is None
    assert json.loads(out[1].fields["c"]) == {"d": [1, 2]}
    assert [out[i].is_json for i in (2, 3, 4, 5, 6)] == [False] * 5


def test_first_failing_reason_in_order(spark):
    ev = {"request_id": "r1", "site_id": "s1", "timestamp": "2026-03-01T12:00:00+00:00", "remote_addr": "1.2.3.4",
          "request_method": "GET", "request_uri": "/", "status": 200, "nonce": "n1"}
    rows = [
        (1, "producer", T0, "{broken"),
        (2, "producer", T0, signed(ev, "wrong-key")),
        (3, "producer", T0, signed({**ev, "nonce": "n2", "status": "abc"})),
        (4, "producer", T0, signed({**ev, "nonce": "n3", "timestamp": "2026-03-01T11:00:00+00:00"})),
        (5, "producer", T0, signed(ev)),
        (6, "producer", datetime(2026, 3, 1, 12, 0, 5, tzinfo=timezone.utc), signed(ev)),
        (7, "gateway", T0, json.dumps({"timestamp": "2026-03-01T12:00:00+00:00", "status_code": 403,
                                       "uri": "/.env", "remote_addr": "10.0.0.1, 10.0.0.2", "waf_score": 0})),
    ]
    screened = ing.screen_lines(spark.createDataFrame(rows, LINES), KEY)
    reasons = {r.line_id: r.reject_reason for r in screened.collect()}
    assert reasons == {1: "malformed_json", 2: "invalid_hmac", 3: "invalid_field", 4: "stale_timestamp",
                       5: None, 6: "replayed_nonce", 7: None}
    acc = {r.line_id: r for r in ing.accepted_requests(screened).collect()}
    assert acc[7].waf_score == 5 and acc[7].label == "attack" and acc[7].waf_action == "block"
    assert acc[7].remote_addr == "10.0.0.1"
    waf = ing.promote_waf_events(ing.accepted_requests(screened)).collect()
    assert [(w.line_id, w.rule_tag, w.severity, w.action_taken) for w in waf] == [(7, "waf/scanner", "HIGH", "block")]


def test_tag_inference_is_literal_and_first_match(spark):
    def line(i, uri):
        return (i, "gateway", T0, json.dumps({"status_code": 403, "uri": uri}))
    rows = [line(1, "/select/../x"), line(2, "/%3Cscript"), line(3, "/etc/passwd"), line(4, "/?q=' OR 1=1")]
    out = {r.line_id: (r.rule_tag, r.rule_msg) for r in ing.infer_attack_tags(
        ing.parse_log_lines(spark.createDataFrame(rows, LINES))).collect()}
    assert out[1][0] == "waf/sqli" and out[2] == ("waf/generic", "Inferred from status 403")
    assert out[3][0] == "waf/lfi" and out[4][0] == "waf/sqli"


def test_access_text_parsing(spark):
    # Made-up access-log lines.
    ok = '10.0.0.1 - - [01/Mar/2026:13:00:00 +0100] "GET /a?b=1 HTTP/1.1" 404 12 "-" "Mozilla/5.0" "203.0.113.9, 1.1.1.1"'
    odd = '10.0.0.1 - bob [01/Mar/2026:12:00:00 +0000] "GARBAGE" 200 0 "-" "x" "-"'
    bad = '10.0.0.1 - - [01/Mar/2026:12:00:00 +0000] "GET / HTTP/1.1" 200'
    rows = [(1, "text", T0, ok), (2, "text", T0, odd), (3, "text", T0, bad)]
    out = {r.line_id: r for r in ing.parse_access_text(spark.createDataFrame(rows, LINES)).collect()}
    assert out[1].ok and out[1].ts == datetime(2026, 3, 1, 12, 0) and out[1].uri == "/a?b=1" and out[1].status == 404
    assert out[2].ok and out[2].method is None and out[2].remote_user == "bob"
    assert not out[3].ok and out[3].peer is None


def test_every_line_is_accepted_or_rejected_once(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "log_lines.parquet"))
    screened = ing.screen_lines(lines, "fixture-signing-key").cache()
    accepted = ing.accepted_requests(screened).select("line_id")
    dead = ing.dead_letters(screened).select("line_id")
    total = lines.count()
    assert accepted.count() + dead.count() == total
    assert accepted.union(dead).distinct().count() == total
    assert set(r[0] for r in dead.join(screened, "line_id").select("reject_reason").distinct().collect()) <= set(
        ing.REJECT_REASONS)
    assert screened.filter(F.col("reject_reason").isNull()).count() == accepted.count()


def test_raw_log_files_feed_the_same_screening(spark, tmp_path):
    from threatlens.sources.logs import read_raw_logs

    folder = tmp_path / "logs"
    folder.mkdir()
    # Made-up gateway lines: one good event, one truncated line.
    good = json.dumps({"timestamp": datetime.now(timezone.utc).isoformat(), "status_code": 200, "uri": "/"})
    (folder / "a.log").write_text(good + "\n" + '{"status_code": 2' + "\n")
    lines = read_raw_logs(spark, str(folder))
    screened = {r.value: r.reject_reason for r in ing.screen_lines(lines, KEY).collect()}
    assert screened == {good: None, '{"status_code": 2': "malformed_json"}
    assert lines.select("line_id").distinct().count() == 2


def test_ingest_job_rerun_writes_no_duplicates(spark, sf0001):
    from threatlens.plans import ingestion

    first = ingestion.ingest_log_lines(spark, sf0001).count()
    again = ingestion.ingest_log_lines(spark, sf0001)
    assert again.count() == first and again.select("line_id").distinct().count() == first
