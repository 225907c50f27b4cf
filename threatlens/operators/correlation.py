"""Detections of a whole history folded into the incidents that are already stored.

Candidates and stored incidents of one site and attack type form a timeline. It is cut wherever no incident can
reach across: where the last one was seen longer ago than the longest dedup window. The pieces are dealt over all
tasks, and each is read in order of time, holding only incidents that a candidate may still join.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.operators.detect import enabled_rules, failed_login_rows, smallest_distinct
from threatlens.operators.incidents import CLOSED, incident_id

SECOND = 1_000_000
OPENING = ("severity", "source_country", "rule_id", "rule_name")
FOLDED = ("site_id string, attack_type string, source_ip string, id string, change string, opened long, last long, event_count long, "
          "opening_count long, opening struct<severity:string,source_country:string,rule_id:long,rule_name:string>")


def timeline(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates and stored incidents as rows of one shape, times in microseconds, with the piece that each belongs to."""
    closed = F.when(F.col("status").isin(*CLOSED), F.unix_micros(F.coalesce("resolved_at", "updated_at")))
    before = stored.select("site_id", "attack_type", "source_ip", F.unix_micros("opened_at").alias("at"), F.lit(0).alias("kind"),
                           F.unix_micros("last_seen").alias("last"), F.col("event_count").cast("long").alias("n"), F.lit(0).cast("long").alias("dedup"),
                           "id", closed.alias("closed"), F.struct("severity", "source_country", F.col("rule_id").cast("long").alias("rule_id"),
                                                                  F.lit(None).cast("string").alias("rule_name")).alias("opening"))
    at = F.unix_micros("as_of")
    found = candidates.select("site_id", "attack_type", "source_ip", at.alias("at"), F.lit(1).alias("kind"), at.alias("last"),
                              F.col("event_count").cast("long").alias("n"), (F.col("dedup_window_seconds") * SECOND).cast("long").alias("dedup"),
                              F.col("group_value").alias("id"), F.lit(None).cast("long").alias("closed"),
                              F.struct("severity", "source_country", F.col("alert_rule_id").alias("rule_id"), "rule_name").alias("opening"))
    every = Window.partitionBy("site_id", "attack_type")
    ordered = every.orderBy("at", "kind", "opening.rule_id", "id")
    reach = F.greatest("last", "at") + F.max("dedup").over(every)
    rows = before.unionByName(found).withColumn("reach", reach)
    earlier = F.max("reach").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("cut", F.when(F.col("at") <= earlier, 0).otherwise(1))
    return rows.withColumn("piece", F.sum("cut").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).drop("reach", "cut")


class Open:
    """An incident that candidates may join, and whether they changed it."""

    __slots__ = ("key", "id", "opened", "last", "closed", "count", "first", "opening", "change", "known")

    def __init__(self, row: dict, stored: bool):
        self.key = row["site_id"], row["attack_type"], row["source_ip"]
        self.id, self.closed = (row["id"], row["closed"]) if stored else (None, None)
        self.opened, self.last, self.count, self.first, self.opening = row["at"], row["last"], row["n"], row["n"], row["opening"]
        self.known = row["last"] if stored else None  # events up to here are in the stored count
        self.change = None if stored else "opened"


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads pieces in order of time; returns incidents that were opened or extended."""
    piece, live, longest, sweep = None, {}, 0, 0
    out: list[Open] = []

    def rest(until: int | None) -> None:
        """Let go of incidents that no candidate after ``until`` can join."""
        for ip in list(live):
            gone = [i for i in live[ip] if until is None or i.last + longest < until]
            out.extend(i for i in gone if i.change)
            live[ip] = [i for i in live[ip] if i not in gone]
            if not live[ip]:
                del live[ip]

    def written() -> pa.RecordBatch:
        rows = [(*i.key, i.id, i.change, i.opened, i.last, i.count, i.first, i.opening) for i in out]
        out.clear()
        kinds = [pa.string()] * 5 + [pa.int64()] * 4 + [pa.struct([("severity", pa.string()), ("source_country", pa.string()), ("rule_id", pa.int64()), ("rule_name", pa.string())])]
        names = ["site_id", "attack_type", "source_ip", "id", "change", "opened", "last", "event_count", "opening_count", "opening"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 10, kinds)], names)

    for batch in batches:
        for row in batch.to_pylist():
            now, ip = row["at"], row["source_ip"]
            if piece != (row["site_id"], row["attack_type"], row["piece"]):
                rest(None)
                piece, longest, sweep = (row["site_id"], row["attack_type"], row["piece"]), row["longest"], now
            if now > sweep + longest:
                rest(now)
                sweep = now
            if row["kind"] == 0:
                live.setdefault(ip, []).append(Open(row, True))
                continue
            near = live.get(ip, []) + (live.get(None, []) if ip is not None else [])
            fits = [i for i in near if i.last >= now - row["dedup"] and (i.closed is None or now < i.closed)]
            if not fits:
                live.setdefault(ip, []).append(Open(row, False))
                continue
            found = max(fits, key=lambda i: (i.opened, i.id or ""))
            if found.known is None or now > found.known:
                found.count += row["n"]
                found.last = max(found.last, now)
                found.change = found.change or "extended"
        yield written()
    rest(None)
    yield written()


def fold_into_stored(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Incidents that the candidates of successive evaluations opened or extended, ``change`` says which.

    A candidate joins the incident of its site and attack type that opened last, among those that are not closed at that
    time, were seen within its rule's dedup window, and have its address or none. Otherwise it opens a new one. What a stored
    incident had seen before counts once. Stored incidents that nothing changed are not returned.
    """
    rows = timeline(candidates, stored)
    rows = rows.withColumn("longest", F.max("dedup").over(Window.partitionBy("site_id", "attack_type")))
    dealt = rows.repartition("site_id", "attack_type", "piece").sortWithinPartitions("site_id", "attack_type", "piece", "at", "kind", "opening.rule_id", "id")
    done = dealt.mapInArrow(fold, FOLDED)
    opened, last = F.timestamp_micros("opened"), F.timestamp_micros("last")
    return done.select(
        F.coalesce("id", incident_id(F.col("site_id"), F.col("attack_type"), F.col("source_ip"), opened)).alias("id"), "site_id", "attack_type",
        "opening.severity", F.lit("OPEN").alias("status"), "source_ip", *[f"opening.{c}" for c in OPENING[1:]], "event_count", "opening_count",
        opened.alias("first_seen"), last.alias("last_seen"), opened.alias("opened_at"), "change")


def with_endpoints(incidents: DataFrame, requests: DataFrame, rules: DataFrame, most: int = 5) -> DataFrame:
    """Add ``endpoints_targeted``: for incidents that failed logins opened, the first URIs by name within the rule's window."""
    windows = {r["id"]: r["conditions"].get("window_seconds") or 300 for r in enabled_rules(rules)
               if (r["conditions"] or {}).get("metric") == "auth_failure_rate"}
    none = F.array().cast("array<string>")
    if not windows:
        return incidents.withColumn("endpoints_targeted", none)
    seconds = F.create_map(*[F.lit(x) for pair in windows.items() for x in pair])[F.col("rule_id")]
    hour = lambda c: F.floor(F.unix_seconds(c) / F.lit(3600))
    begin = F.col("opened_at") - F.make_dt_interval(secs=seconds)
    spans = incidents.filter(F.col("rule_id").isin(*windows) & (F.col("change") == "opened")).select(
        "id", "site_id", F.col("source_ip").alias("remote_addr"), "opened_at", begin.alias("begin"))
    spans = spans.withColumn("hour", F.explode(F.sequence(hour(F.col("begin")), hour(F.col("opened_at")))))
    failed = requests.filter(failed_login_rows(requests)).select("site_id", "remote_addr", "timestamp", "uri", hour(F.col("timestamp")).alias("hour"))
    near = failed.join(spans, ["site_id", "remote_addr", "hour"]).filter((F.col("timestamp") >= F.col("begin")) & (F.col("timestamp") < F.col("opened_at")))
    return incidents.join(smallest_distinct(near, ["id"], "uri", most, "endpoints_targeted"), "id", "left").withColumn(
        "endpoints_targeted", F.coalesce("endpoints_targeted", none))
