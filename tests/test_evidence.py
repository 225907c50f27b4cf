"""Evidence of incidents equals a nested loop over small tables made up for the test."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from threatlens.operators import incidents as inc

T0 = datetime(2026, 3, 5, 9, 0, tzinfo=timezone.utc)
WINDOWS = {1: 60, 2: 7200, 3: 300, None: 600}


def test_evidence_equals_a_nested_loop(spark):
    draw = random.Random(7)
    when = lambda: T0 + timedelta(seconds=draw.randrange(0, 6 * 3600, 30))
    ips, sites, agents = ["1.1.1.1", "2.2.2.2", None], ["s1", "s2"], ["probe " * 60, "curl", None]
    requests = [(f"r{i}", draw.choice(sites), when(), draw.choice(ips), draw.choice(agents), "/a") for i in range(400)]
    waf = [(f"w{i}", draw.choice(sites), when(), draw.choice(ips), draw.choice(["waf/sqli", "waf/xss", None])) for i in range(400)]
    incidents = []
    for i in range(60):
        first, ip, agent = when(), draw.choice(ips), draw.choice(agents)
        last = first + timedelta(seconds=draw.choice([0, 600, 9000]))
        evidence = (agent[:256] if agent else None, draw.choice(["waf/sqli", None]))
        incidents.append((f"i{i}", draw.choice([*sites, "multi"]), ip, draw.choice(list(WINDOWS)), first, last, evidence))
    incidents += [("no times", "s1", "1.1.1.1", 1, None, None, (None, None)),
                  ("ends first", "s1", "1.1.1.1", 1, T0 + timedelta(hours=3), T0, (None, None))]
    rules = [(1, ("waf_block_rate", 60, None)), (2, ("auth_failure_rate", 7200, None)), (3, (None, None, "waf/sqli"))]

    expected = Counter()
    for name, site, ip, rule, first, last, (agent, tag) in incidents:
        if first is None:
            continue
        inside = lambda t: first - timedelta(seconds=WINDOWS[rule]) <= t <= last
        for row_id, row_site, t, row_ip, row_agent, _ in requests:
            if ip:
                same = row_ip == ip and site in ("multi", row_site)
            elif agent:
                same = (row_agent or "")[:256] == agent
            else:
                same = row_site == site
            expected[name, "request_logs", row_id] += same and inside(t)
        for row_id, row_site, t, row_ip, row_tag in waf:
            same = ip and row_ip == ip and site in ("multi", row_site) and tag in (None, row_tag)
            expected[name, "waf_events", row_id] += bool(same and inside(t))

    found = inc.incident_evidence(
        spark.createDataFrame(incidents, "id string, site_id string, source_ip string, rule_id long, first_seen timestamp, "
                                         "last_seen timestamp, evidence struct<user_agent: string, rule_tag: string>"),
        spark.createDataFrame(requests, "request_id string, site_id string, timestamp timestamp, remote_addr string, "
                                        "user_agent string, uri string"),
        spark.createDataFrame(waf, "event_id string, site_id string, timestamp timestamp, remote_addr string, rule_tag string"),
        spark.createDataFrame(rules, "id long, conditions struct<metric: string, window_seconds: int, rule_tag: string>"))
    assert Counter((r.incident_id, r.source_table, r.row_id) for r in found.collect()) == +expected
    assert len(+expected) > 100
