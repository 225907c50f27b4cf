"""The replay of automatic blocks against a plain timeline."""

import random
from datetime import datetime, timedelta

from threatlens.operators.blocklist import replay_blocks

T0 = datetime(2026, 3, 1)


def test_blocks_replace_each_other(spark):
    draw = random.Random(4)
    at = lambda minutes: T0 + timedelta(minutes=minutes)
    # Addresses, decisions and requests made up for the test; a later decision may end earlier.
    decisions = [(f"10.0.0.{draw.randrange(6)}", at(t := draw.randrange(600)), at(t + draw.choice((5, 60, 1440)))) for _ in range(60)]
    decisions += [decisions[0], ("10.0.0.99", at(3), at(63))]
    requests = [(f"10.0.0.{draw.randrange(8)}", at(draw.randrange(2200)), draw.choice(("normal", "attack", "Normal"))) for _ in range(3000)]
    requests += [(ip, t, "normal") for ip, start, end in decisions[:20] for t in (start, end)] + requests[:9]
    found = replay_blocks(spark.createDataFrame(decisions, "source_ip string, opened_at timestamp, expires_at timestamp"),
                          spark.createDataFrame(requests, "remote_addr string, timestamp timestamp, label string")).collect()

    want = []
    for ip in {d[0] for d in decisions}:
        own = [(start, end) for i, start, end in decisions if i == ip]
        sent = [(t, label) for i, t, label in requests if i == ip]
        stopped = [label for t, label in sent if (past := [d for d in own if d[0] <= t]) and max(past)[1] > t]
        want.append((ip, len(own), min(own)[0], max(own)[1], len(sent), len(stopped), stopped.count("normal")))
    assert sorted(map(tuple, found)) == sorted(want)
