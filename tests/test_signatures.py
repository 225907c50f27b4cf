"""Signature phrases against plain search."""

import random
from urllib.parse import quote_plus, unquote_plus

from threatlens.operators import signatures
from threatlens.plans import gateway

REQUESTS = "request_id string, timestamp timestamp, remote_addr string, site_id string, uri string, user_agent string, score string"
TABLE = "signature_id long, rule_tag string, target string, phrase string, severity string, score int, enabled boolean"


def plain(requests, table):
    for r in requests:
        uri, agent = r[4] or "", r[5] or ""
        texts = {"uri": [uri], "user_agent": [agent], "args": [unquote_plus(a) for a in uri.partition("?")[2].split("&")]}
        hits = [s for s in sorted(table) if s[6] and s[3] and any(s[3].lower() in t.lower() for t in texts.get(s[2], []))]
        score = sum(s[5] or 0 for s in hits)
        yield r[0], [f"{s[0]}:{s[1]}" for s in hits], score, score >= 6


def test_phrases_are_found_as_by_plain_search(spark, monkeypatch):
    # Attack phrases and requests made up for the test.
    draw = random.Random(2)
    phrases = [" or ", "' OR", "or 1=1", "1=1", "../", "..%2F", "<Script", "a", "aa", "É", "&", "%zz", "+"]
    table = [(i, f"waf/{i % 3}", ("args", "uri", "user_agent")[i // len(phrases)], phrases[i % len(phrases)], "HIGH", i % 4, i % 7 > 0) for i in range(3 * len(phrases))]
    table += [(90, "t", "args", "", "LOW", 9, True), (91, "t", "args", None, "LOW", 9, True), (92, "t", "body", "a", "LOW", 9, True), (93, "t", "args", "or 1=1", "LOW", None, True)]
    pieces = [*phrases, "x", "y=", "?", "&", "%", "é", quote_plus("' or 1=1")]
    requests = [(str(i), None, "ip", "s", "".join(draw.choices(pieces, k=6)), "".join(draw.choices(pieces, k=3)), "x") for i in range(400)]
    requests += [("none", None, None, None, None, None, None), ("empty", None, "", "", "", "", ""), ("long", None, "", "", "/?q=" + "aab" * 50_000, "", ""), requests[0]]
    frames = spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(table, TABLE)
    for block in (signatures.BLOCK, 4):
        monkeypatch.setattr(signatures, "BLOCK", block)
        found = signatures.match_phrases(*frames, threshold=6).select("request_id", "matched_rules", "score", "blocked").collect()
        assert sorted(map(tuple, found)) == sorted(plain(requests, [s for s in table if s[3] is not None]))
    assert {r.score for r in signatures.match_phrases(frames[0], frames[1].limit(0)).collect()} == {0}


def test_stored_requests_are_matched_whole(spark, sf0001):
    found = gateway.match_signatures(spark, sf0001)
    assert found.count() == spark.read.parquet(f"{sf0001}/request_logs.parquet").count() and found.filter("score > 0").count()
