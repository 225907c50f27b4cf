"""Gateway limits against sequential models, and metric series on small made-up samples."""

import math
import random
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from threatlens.operators import policy as pol

T0 = datetime(2026, 3, 5, 9, 0, tzinfo=timezone.utc)


def bucket_model(rows):
    """Leaky bucket replayed row by row per (address, zone)."""
    state, out = {}, {}
    for rid, ts, addr, zone in sorted(rows, key=lambda r: (r[2], r[3], r[1], r[0])):
        rate, burst = pol.RATE_ZONES[zone]
        if (addr, zone) not in state:
            state[(addr, zone)] = (0.0, ts)
            out[rid] = (0.0, False)
            continue
        excess, last = state[(addr, zone)]
        e = max(0.0, excess - rate * (ts - last).total_seconds() + 1)
        if e > burst:
            out[rid] = (excess, True)
        else:
            state[(addr, zone)] = (e, ts)
            out[rid] = (e, False)
    return out


@given(st.lists(st.tuples(st.integers(0, 3000), st.sampled_from(["a", "b"]), st.sampled_from(["login", "global"])),
                min_size=1, max_size=60))
@settings(max_examples=10, deadline=None)
def test_leaky_bucket_matches_model(spark, events):
    rows = [(f"r{i:03d}", T0 + timedelta(milliseconds=10 * t), a, z) for i, (t, a, z) in enumerate(events)]
    df = spark.createDataFrame(rows, "request_id string, timestamp timestamp, remote_addr string, zone string")
    got = {r.request_id: (r.excess, r.limited) for r in pol.audit_rate_limits(df).collect()}
    want = bucket_model(rows)
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k][0], want[k][0], abs_tol=1e-9) and got[k][1] == want[k][1]


def test_leaky_bucket_across_pauses_and_chunks(spark):
    rng = random.Random(2)
    rows, t = [], T0
    for i in range(400):
        t = t + timedelta(milliseconds=rng.choice([1, 5, 20, 2500, 70000, 200000]))
        rows.append((f"r{i:04d}", t, rng.choice(["a", "b"]), rng.choice(["login", "global", "api"])))
    df = spark.createDataFrame(rows, "request_id string, timestamp timestamp, remote_addr string, zone string")
    got = {r.request_id: (r.excess, r.limited) for r in pol.audit_rate_limits(df).collect()}
    want = bucket_model(rows)
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k][0], want[k][0], abs_tol=1e-9) and got[k][1] == want[k][1], k


def test_concurrency_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(150):
        end = T0 + timedelta(seconds=rng.randint(0, 400), milliseconds=rng.randint(0, 999))
        rows.append((f"r{i}", end, rng.choice(["a", "b", "c"]), float(rng.choice([0, 500, 2000, 61000, -5]))))
    df = spark.createDataFrame(rows, "request_id string, timestamp timestamp, remote_addr string, "
                                     "request_time_ms double")
    got = {r.remote_addr: (r.peak, r.peak_at) for r in pol.audit_concurrency(df, limit=3).collect()}
    for addr in "abc":
        iv = [(ts - timedelta(milliseconds=max(ms, 0)), ts) for _, ts, a, ms in rows if a == addr]
        best = max((sum(1 for s2, e2 in iv if s2 <= s <= e2), -s.timestamp(), s) for s, _ in iv)
        assert got[addr][0] == best[0]
        assert got[addr][1].replace(tzinfo=timezone.utc) == best[2]


SAMPLES = "metric string, labels map<string,string>, ts timestamp, value double"


def test_login_quotas_number_copies(spark):
    t = T0 + timedelta(seconds=5)
    rows = [(f"r{i}", t + timedelta(milliseconds=i), "a", "POST", "/api/auth/token?x=1", ) for i in range(4)]
    rows += [("copy", t + timedelta(seconds=1), "a", "POST", "/api/auth/token")] * 5
    rows += [("m1", t, "a", "POST", "/api/auth/mfa/verify")] * 4 + [("g", t, "a", "GET", "/api/auth/token")] * 9
    df = spark.createDataFrame(rows, "request_id string, timestamp timestamp, remote_addr string, method string, "
                                     "uri string")
    got = sorted((r.request_id, r.route, r.attempt) for r in pol.audit_login_quotas(df, block=2).collect())
    assert got == [("copy", "token", 6), ("copy", "token", 7), ("copy", "token", 8), ("copy", "token", 9),
                   ("m1", "mfa_verify", 4)]
