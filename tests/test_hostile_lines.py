"""Log lines made up to break ingest, and reruns that must not count twice."""

import datetime as dt

from threatlens.functions.signing import text_fields
from threatlens.operators import ingest, policy

NOW = dt.datetime(2026, 3, 1, 12)


def test_strict_objects_keep_number_spelling():
    assert text_fields(' {"a": 1.50, "b": [1.0, {"c": null}], "d": null, "e": true, "a": "é"}\n') == (
        '{"a": "é", "b": "[1.0,{\\"c\\":null}]", "d": null, "e": "true"}')
    assert text_fields('{"n": 1.50}') == '{"n": "1.50"}'
    for line in ('{"a":1}{"b":2}', '{"a":1} x}', "{'a':1}", '{"a":"\\ud800"}', '{"a":NaN}', "[]", "null", "", None, '{"a":' + "[" * 100_000):
        assert text_fields(line) is None


def test_hostile_lines_become_dead_letters(spark):
    long_uri = '1.2.3.4 - - [01/Mar/2026:12:00:00 +0000] "GET /{} HTTP/1.1" 200 5 "-" "a" "-"'.format("x" * 100_000)
    rows = [(1, "text", long_uri), (2, "producer", '{"log_type":"access","hmac":"ünïcode"}'), (3, "gateway", '{"status_code":200,"hmac":"ü"}'),
            (4, "producer", '{"hmac":"00","a":' + "[" * 600 + "]" * 600 + "}"), (5, "gateway", "{'a':1}")]
    lines = spark.createDataFrame([(i, s, NOW, v) for i, s, v in rows], "line_id long, source string, received_at timestamp, value string")
    found = {r.line_id: r.reject_reason for r in ingest.screen_lines(lines, "key").select("line_id", "reject_reason").collect()}
    assert found == {1: None, 2: "invalid_hmac", 3: None, 4: "invalid_hmac", 5: "malformed_json"}


def test_signatures_see_through_odd_query_strings(spark):
    attack = "union%20select%201"
    uris = ["/a?x=?" + attack + "?b", "/a?x=%zz&y=" + attack, "/a?" + "&".join(f"p{i}={attack}" for i in range(5)), "/union select 1", None]
    rows = [(str(i), NOW, "ip", "site", u, None) for i, u in enumerate(uris)]
    requests = spark.createDataFrame(rows, "request_id string, timestamp timestamp, remote_addr string, site_id string, uri string, user_agent string")
    found = {r.request_id: (r.score, r.blocked) for r in policy.match_signatures(requests).collect()}
    assert found == {"0": (5, False), "1": (5, False), "2": (25, True), "3": (0, False), "4": (0, False)}
