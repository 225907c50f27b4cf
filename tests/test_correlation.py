"""Folding a history of detections into stored incidents, against a model that takes one candidate after the other."""

import random
from datetime import datetime, timedelta

from threatlens.operators import correlation

T0 = datetime(2026, 3, 1)
CANDIDATES = ("as_of timestamp, alert_rule_id long, group_value string, site_id string, attack_type string, source_ip string, source_country string, "
              "event_count long, dedup_window_seconds int, severity string, rule_name string")
STORED = ("id string, site_id string, attack_type string, source_ip string, status string, severity string, source_country string, rule_id long, event_count long, "
          "opened_at timestamp, last_seen timestamp, resolved_at timestamp, updated_at timestamp")


def one_by_one(candidates, stored):
    known = [dict(site=(i[1], i[2]), ip=i[3], id=i[0], opened=i[9], last=i[10], seen=i[10], closed=(i[11] or i[12]) if i[4] == "RESOLVED" else None,
                  count=i[8], change=None) for i in stored]
    for at, rule, _, site, kind, ip, _, n, dedup, *_ in sorted(candidates, key=lambda c: (c[0], c[1], c[2])):
        fits = [i for i in known if i["site"] == (site, kind) and i["ip"] in (ip, None) and i["opened"] <= at and i["last"] >= at - timedelta(seconds=dedup)
                and (i["closed"] is None or at < i["closed"])]
        if not fits:
            known.append(dict(site=(site, kind), ip=ip, id="", opened=at, last=at, seen=None, closed=None, count=n, change="opened"))
            continue
        best = max(fits, key=lambda i: (i["opened"], i["id"]))
        if best["seen"] is None or at > best["seen"]:
            best.update(count=best["count"] + n, last=max(best["last"], at), change=best["change"] or "extended")
    return sorted((str(i["site"]), str(i["ip"]), i["opened"], i["last"], i["count"], i["change"]) for i in known if i["change"])


def test_history_folds_as_one_candidate_after_the_other(spark):
    draw = random.Random(6)
    at = lambda half_minutes: T0 + timedelta(seconds=30 * half_minutes)
    # Detections and incidents made up for the test, with long pauses, closures and missing addresses.
    ips = ["a", "b", None]
    candidates = [(at(draw.choice((0, 300, 900)) + draw.randrange(90)), r := draw.randrange(3), str(i), draw.choice("xy"), "bot", draw.choice(ips), "DE",
                   draw.randrange(1, 9), (60, 300, 600)[r], "HIGH", "rule") for i in range(700)]
    stored = []
    for i in range(24):
        first = draw.randrange(900)
        last = first + draw.randrange(60)
        closed = draw.choice((None, last + draw.randrange(9)))
        stored.append((f"s{i:02d}", draw.choice("xyz"), "bot", draw.choice(ips), "RESOLVED" if closed else "OPEN", "LOW", None, 1, 100, at(first), at(last),
                       closed and at(closed), at(last)))
    frames = spark.createDataFrame(candidates, CANDIDATES), spark.createDataFrame(stored, STORED)
    for some in (stored, []):
        found = correlation.fold_into_stored(frames[0], frames[1] if some else frames[1].limit(0)).collect()
        assert sorted((str((r.site_id, r.attack_type)), str(r.source_ip), r.opened_at, r.last_seen, r.event_count, r.change) for r in found) == one_by_one(candidates, some)
        assert len({r.id for r in found}) == len(found)
