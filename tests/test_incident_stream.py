"""The incident stream beside stored incidents, over several batches."""

from datetime import datetime, timedelta
from types import SimpleNamespace

import pandas as pd

from threatlens.streaming import incidents as si

T0 = datetime(2026, 3, 1)
STORED = ("id string, site_id string, attack_type string, source_ip string, status string, severity string, rule_id long, event_count long, "
          "opened_at timestamp, last_seen timestamp, resolved_at timestamp, updated_at timestamp")
CANDIDATES = "alert_rule_id long, as_of timestamp, site_id string, source_ip string, event_count long"
ACTIONS = "incident_id string, ts timestamp, kind string, status string"
RULES = "alert_rule_id long, rule_name string, dedup_window_seconds int, severity string, attack_type string"


def at(minutes: int) -> datetime:
    return T0 + timedelta(minutes=minutes)


def test_changes_of_many_addresses_come_in_pieces():
    # Detections made up for the test: each address is seen twice within the window, and once long after it.
    n = 20_000
    ips = [f"a{i}" for i in range(n)]
    seconds = [*range(n), *(i + 60 for i in range(n)), *(i + 10 * n for i in range(n))]
    ts = pd.Timestamp(T0) + pd.to_timedelta(seconds, unit="s")
    events = pd.DataFrame({"site_id": "x", "attack_type": "sqli", "kind": "candidate", "ts": ts, "source_ip": ips * 3, "event_count": 1,
                           "dedup_window_seconds": 600, "severity": "HIGH", "alert_rule_id": 1, "incident_id": None, "status": None,
                           "last_seen": ts, "reach": 600})
    kept = []
    state = SimpleNamespace(exists=False, hasTimedOut=False, update=kept.extend, setTimeoutTimestamp=kept.append)
    pieces = list(si.fold(("x", "sqli"), iter([events[:n], events[n:]]), state))
    assert max(map(len, pieces)) <= 50_000
    changes = pd.concat(pieces)
    assert changes["change"].value_counts().to_dict() == {"opened": 2 * n, "updated": n}
    last = changes.groupby("id")["event_count"].max()
    assert (last == 2).sum() == (last == 1).sum() == n
