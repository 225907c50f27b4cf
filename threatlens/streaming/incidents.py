"""Stateful incident folding on a stream of detection candidates and analyst closures.

State is kept per (site, attack type) with ``applyInPandasWithState``: the
open incidents of that pair, each with its address, first and last tick,
count, severity and dedup window. Candidates fold into the most recently
opened matching incident (same address, or an incident without one, seen
within the dedup window) or open a new one; closures remove an incident.
Stored incidents enter the stream as events of their own, so candidates join
them and closing one ends it here too.
An event-time timeout drops incidents that can no longer absorb anything
once the watermark has passed their last tick plus the longest dedup window
of their attack type.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from threatlens.operators.incidents import CLOSED

EVENT_COLUMNS = ("site_id", "attack_type", "kind", "ts", "source_ip", "event_count", "dedup_window_seconds",
                 "severity", "alert_rule_id", "incident_id", "status", "last_seen", "reach")

OUTPUT_SCHEMA = ("id string, site_id string, attack_type string, source_ip string, severity string, "
                 "rule_id long, first_seen timestamp, last_seen timestamp, event_count long, status string, "
                 "change string")
STATE_SCHEMA = "incidents string"


def candidate_events(candidates: DataFrame, rule_attrs: DataFrame) -> DataFrame:
    """Candidate rows as fold events (a stream-static join with the rule attributes)."""
    c = candidates.join(F.broadcast(rule_attrs.join(reaches(rule_attrs), "attack_type")), "alert_rule_id")
    return c.select("site_id", "attack_type", F.lit("candidate").alias("kind"), F.col("as_of").alias("ts"),
                    "source_ip", "event_count", "dedup_window_seconds", "severity", "alert_rule_id",
                    F.lit(None).cast("string").alias("incident_id"), F.lit(None).cast("string").alias("status"),
                    F.col("as_of").alias("last_seen"), "reach")


def reaches(rule_attrs: DataFrame) -> DataFrame:
    """How long, in seconds, an incident of each attack type may still absorb candidates of some rule."""
    return rule_attrs.groupBy("attack_type").agg(F.max("dedup_window_seconds").alias("reach"))


def stored_events(incidents: DataFrame, rule_attrs: DataFrame) -> DataFrame:
    """Stored incidents (a stream over their table): each enters when it opened, and leaves when it was closed."""
    closed = F.when(F.col("status").isin(*CLOSED), F.coalesce("resolved_at", "updated_at"))
    steps = F.explode(F.filter(F.array(F.struct(F.lit("stored").alias("kind"), F.col("opened_at").alias("ts")),
                                       F.struct(F.lit("closure").alias("kind"), closed.alias("ts"))), lambda s: s["ts"].isNotNull()))
    c = incidents.join(F.broadcast(reaches(rule_attrs)), "attack_type", "left").withColumn("_step", steps)
    return c.select("site_id", "attack_type", "_step.kind", "_step.ts", "source_ip", F.col("event_count").cast("long").alias("event_count"),
                    F.lit(0).alias("dedup_window_seconds"), "severity", F.col("rule_id").cast("long").alias("alert_rule_id"),
                    F.col("id").alias("incident_id"), "status", "last_seen", F.coalesce("reach", F.lit(0)).alias("reach"))


def closure_events(actions: DataFrame, incidents: DataFrame) -> DataFrame:
    """Analyst requests that close an incident, keyed by its site and attack type."""
    closes = actions.filter((F.col("kind") == "update_incident") & F.col("status").isin(*CLOSED))
    keys = incidents.select(F.col("id").alias("incident_id"), "site_id", "attack_type")
    c = closes.join(keys, "incident_id")
    return c.select("site_id", "attack_type", F.lit("closure").alias("kind"), "ts",
                    F.lit(None).cast("string").alias("source_ip"), F.lit(0).cast("long").alias("event_count"),
                    F.lit(0).alias("dedup_window_seconds"), F.lit(None).cast("string").alias("severity"),
                    F.lit(None).cast("long").alias("alert_rule_id"), "incident_id", "status", F.col("ts").alias("last_seen"),
                    F.lit(0).alias("reach"))


def _new_id(site, attack_type, ip, ts) -> str:
    h = hashlib.sha256(f"{site}\x1f{attack_type}\x1f{ip}\x1f{ts.isoformat()}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


CHANGE_ROWS = 50_000


def _changes(rows: list[tuple], site, attack_type) -> pd.DataFrame:
    """Change rows from (id, address, severity, rule, first seen, last seen, count, status, change), times in microseconds."""
    out = pd.DataFrame(rows, columns=["id", "source_ip", "severity", "rule_id", "first_seen", "last_seen", "event_count", "status", "change"])
    for c in ("first_seen", "last_seen"):
        out[c] = out[c].to_numpy("int64").view("datetime64[us]")
    return out.assign(site_id=site, attack_type=attack_type)


def _change(inc: dict, status, change) -> tuple:
    return (inc["id"], inc["ip"], inc["severity"], inc["rule_id"], inc["first"], inc["last"], inc["count"], status, change)


def _sorted_events(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """One group's events in order, with times in microseconds and None for what is missing."""
    events = pd.concat([b.drop(columns=["site_id", "attack_type"]) for b in batches], ignore_index=True)
    events["_order"] = events["kind"].map({"stored": 0, "closure": 1, "candidate": 2})
    events = events.sort_values(["ts", "_order", "alert_rule_id", "source_ip"], na_position="first")
    for c in ("ts", "last_seen"):
        events[c] = events[c].to_numpy("datetime64[us]").view("int64")
    for c in ("source_ip", "alert_rule_id"):
        events[c] = events[c].astype(object).where(events[c].notna(), None)
    return events


def _fold_events(events: pd.DataFrame, site, attack_type, incidents: list[dict]) -> Iterator[tuple]:
    """Fold sorted events into the open ``incidents``, which change in place; yields every change.

    Events come in order, so an incident last seen longer ago than the longest dedup window takes nothing more
    from them. Only the others are searched for a match, by address.
    """
    by_id: dict[str, list[dict]] = {}
    recent: dict[str | None, list[dict]] = {}

    def add(inc: dict) -> None:
        by_id.setdefault(inc["id"], []).append(inc)
        recent.setdefault(inc["ip"], []).append(inc)

    for inc in incidents:
        add(inc)
    reach = int(events["dedup_window_seconds"].max()) * 1_000_000
    for ev in events.itertuples(index=False):
        t, ip = ev.ts, ev.source_ip
        rule = None if ev.alert_rule_id is None else int(ev.alert_rule_id)
        if ev.kind == "stored":
            add({"id": ev.incident_id, "ip": ip, "first": t, "last": ev.last_seen, "known": ev.last_seen, "count": int(ev.event_count),
                 "severity": ev.severity, "rule_id": rule, "dedup": int(ev.reach)})
            continue
        if ev.kind == "closure":
            for inc in by_id.pop(ev.incident_id, []):
                recent[inc["ip"]] = [i for i in recent[inc["ip"]] if i is not inc]
                yield _change(inc, ev.status, "closed")
            continue
        matches = []
        for address in {None, ip}:
            if address in recent:
                recent[address] = [i for i in recent[address] if i["last"] >= t - reach]
                matches += [i for i in recent[address] if i["last"] >= t - int(ev.dedup_window_seconds) * 1_000_000]
        if matches:
            inc = max(matches, key=lambda i: (i["first"], i["id"]))
            if t <= inc.get("known", t - 1):  # the stored count has these events
                continue
            inc["count"] += int(ev.event_count)
            inc["last"] = t
            yield _change(inc, "OPEN", "updated")
        else:
            inc = {"id": _new_id(site, attack_type, ip, pd.Timestamp(t, unit="us")), "ip": ip, "first": t, "last": t,
                   "count": int(ev.event_count), "severity": ev.severity, "rule_id": rule, "dedup": int(ev.reach)}
            add(inc)
            yield _change(inc, "OPEN", "opened")
    incidents[:] = [inc for same in by_id.values() for inc in same]


def fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    site, attack_type = key
    incidents = json.loads(state.get[0]) if state.exists else []
    if state.hasTimedOut:
        watermark = state.getCurrentWatermarkMs() * 1000
        over = [inc["last"] + inc["dedup"] * 1_000_000 < watermark for inc in incidents]
        changes = iter([_change(inc, "OPEN", "expired") for inc, past in zip(incidents, over) if past])
        incidents = [inc for inc, past in zip(incidents, over) if not past]
    else:
        changes = _fold_events(_sorted_events(batches), site, attack_type, incidents)
    while rows := list(islice(changes, CHANGE_ROWS)):
        yield _changes(rows, site, attack_type)
    if incidents:
        state.update((json.dumps(incidents),))
        state.setTimeoutTimestamp(max(i["last"] + i["dedup"] * 1_000_000 for i in incidents) // 1000 + 1)
    else:
        state.remove()


def incident_updates(events: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """The stream of incident changes: opened, updated, closed and expired rows."""
    return (events.withWatermark("ts", watermark).groupBy("site_id", "attack_type")
            .applyInPandasWithState(fold, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))


def current_incidents(changes: DataFrame) -> DataFrame:
    """Latest row per incident from the written change log."""
    order = F.struct("last_seen", F.when(F.col("change") == "closed", 2).when(F.col("change") == "expired", 1)
                     .otherwise(0).alias("c"), "event_count")
    best = changes.groupBy("id").agg(F.max(F.struct(order.alias("_o"), *[c for c in changes.columns if c != "id"]))
                                     .alias("_b"))
    return best.select("id", *[F.col(f"_b.{c}").alias(c) for c in changes.columns if c not in ("id", "batch_id")])
