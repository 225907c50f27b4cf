"""Blocklist: upserts, expiry, the enforcement cache and its exports.

Upserts return a new snapshot: Parquet has no MERGE, so the merged table is a
full outer join of the current snapshot with the latest request per address,
written to a new version folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.ordering import with_position
from threatlens.timeutil import lit_ts, seconds_between

PERMANENT_TTL_SECONDS = 2_592_000  # 30 days for blocks with no expiry

BLOCKLIST_COLUMNS = ("ip", "reason", "source", "incident_id", "blocked_by", "blocked_at", "expires_at",
                     "unblocked_at", "is_active")

AUTO_ACTORS = ("correlation_engine", "ml_worker")


def _merge(current: DataFrame, requests: DataFrame, changed: dict[str, Column], new: dict[str, Column]) -> DataFrame:
    """Full outer join of the snapshot with one request per ip.

    ``changed`` gives the value of each column an existing address takes,
    ``new`` the value for a new address; other columns of existing rows stay.
    """
    cur = current.select(*[F.col(c).alias(f"o_{c}") for c in BLOCKLIST_COLUMNS])
    req = requests.select(*[F.col(c).alias(f"r_{c}") for c in requests.columns])
    j = cur.join(req, cur["o_ip"] == req["r_ip"], "full_outer")
    has_old = F.col("o_ip").isNotNull()
    has_req = F.col("r_ip").isNotNull()
    cols = []
    for c in BLOCKLIST_COLUMNS:
        old = F.col(f"o_{c}")
        if c == "ip":
            value = F.coalesce(F.col("o_ip"), F.col("r_ip"))
        else:
            value = (F.when(has_old & has_req, changed.get(c, old))
                     .when(has_req, new[c])
                     .otherwise(old))
        cols.append(value.alias(c))
    return j.select(*cols)


def upsert_auto_blocks(blocklist: DataFrame, decisions: DataFrame, never_shorten: bool = False) -> DataFrame:
    """Merge auto-block decisions: per address the latest by (opened_at, id) wins.

    Input ``decisions`` holds ``id, source_ip, attack_type, confidence_score,
    opened_at, expires_at`` of blocking incidents. An existing address changes
    only ``is_active``, ``expires_at`` and ``incident_id``; with
    ``never_shorten`` a permanent block keeps no expiry.
    """
    w = Window.partitionBy("source_ip").orderBy(F.col("opened_at").desc(), F.col("id").desc())
    latest = (decisions.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
              .select(F.col("source_ip").alias("ip"), F.col("id").alias("incident_id"),
                      F.format_string("Auto-blocked: %s | confidence=%s", F.col("attack_type"),
                                      F.col("confidence_score").cast("string")).alias("reason"),
                      F.col("opened_at").alias("blocked_at"), F.col("expires_at")))
    expiry = F.col("r_expires_at")
    if never_shorten:
        expiry = F.when(F.col("o_expires_at").isNull(), F.lit(None)).otherwise(F.col("r_expires_at"))
    changed = {"is_active": F.lit(True), "expires_at": expiry, "incident_id": F.col("r_incident_id")}
    new = {"reason": F.col("r_reason"), "source": F.lit("auto"), "incident_id": F.col("r_incident_id"),
           "blocked_by": F.lit("correlation_engine"), "blocked_at": F.col("r_blocked_at"),
           "expires_at": F.col("r_expires_at"), "unblocked_at": F.lit(None).cast("timestamp"),
           "is_active": F.lit(True)}
    return _merge(blocklist, latest, changed, new)


def manual_block_requests(actions: DataFrame) -> DataFrame:
    """Analysts' ``block_ip`` requests with their expiry; NULL or 0 hours is permanent."""
    reqs = actions.filter((F.col("kind") == "block_ip") & F.col("ip").isNotNull() & (F.col("ip") != ""))
    hours = F.col("expires_hours")
    expires = F.when(hours.isNull() | (hours == 0), F.lit(None).cast("timestamp")).otherwise(
        F.col("ts") + F.make_dt_interval(hours=hours))
    return reqs.select("ip", "reason", "incident_id", F.col("actor").alias("blocked_by"),
                       F.col("ts").alias("blocked_at"), expires.alias("expires_at"), "action_id")


def upsert_manual_blocks(blocklist: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply block requests in (ts, action_id) order: the last request per address decides.

    A new address takes everything from its first request except what later
    requests replace (reason, actor, time, expiry); source and incident stay
    from the first request, as they would from the stored row.
    """
    reqs = manual_block_requests(actions)
    order = F.struct("blocked_at", "action_id")
    last = F.max(F.struct(order.alias("o"), "reason", "blocked_by", "blocked_at", "expires_at"))
    first = F.min(F.struct(order.alias("o"), "incident_id"))
    per_ip = reqs.groupBy("ip").agg(last.alias("_last"), first.alias("_first")).select(
        "ip", F.col("_last.reason").alias("reason"), F.col("_last.blocked_by").alias("blocked_by"),
        F.col("_last.blocked_at").alias("blocked_at"), F.col("_last.expires_at").alias("expires_at"),
        F.col("_first.incident_id").alias("incident_id"))
    changed = {"reason": F.col("r_reason"), "blocked_by": F.col("r_blocked_by"),
               "blocked_at": F.col("r_blocked_at"), "expires_at": F.col("r_expires_at"),
               "is_active": F.lit(True)}
    new = {"reason": F.col("r_reason"), "source": F.lit("manual"), "incident_id": F.col("r_incident_id"),
           "blocked_by": F.col("r_blocked_by"), "blocked_at": F.col("r_blocked_at"),
           "expires_at": F.col("r_expires_at"), "unblocked_at": F.lit(None).cast("timestamp"),
           "is_active": F.lit(True)}
    return _merge(blocklist, per_ip, changed, new)


def expire_blocks(blocklist: DataFrame, as_of) -> DataFrame:
    """Deactivate rows whose expiry is at or before ``as_of``."""
    expired = F.col("is_active") & F.col("expires_at").isNotNull() & (F.col("expires_at") <= lit_ts(as_of))
    return blocklist.select(*[c for c in BLOCKLIST_COLUMNS if c != "is_active"],
                            F.when(expired, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
                            F.coalesce(expired, F.lit(False)).alias("expired_now"))


def active_blocks(blocklist: DataFrame, as_of) -> DataFrame:
    """Addresses to enforce at ``as_of`` with whole seconds left; permanent rows get 30 days."""
    t = lit_ts(as_of)
    ttl = F.when(F.col("expires_at").isNull(), F.lit(PERMANENT_TTL_SECONDS).cast("long")).otherwise(
        F.floor(seconds_between(F.col("expires_at"), t)).cast("long"))
    live = blocklist.filter(F.col("is_active") & (F.col("expires_at").isNull() | (F.col("expires_at") > t)))
    return (live.select("ip", ttl.alias("ttl_seconds"), "source", "expires_at")
            .filter(F.col("ttl_seconds") > 0))


def blocklist_changes(blocklist: DataFrame, as_of) -> DataFrame:
    """``set`` operations for enforced addresses, ``delete`` for lapsed ones that are not enforced."""
    t = lit_ts(as_of)
    sets = active_blocks(blocklist, as_of).select("ip", F.lit("set").alias("op"), "ttl_seconds")
    lapsed = blocklist.filter(~F.col("is_active") | (F.col("expires_at") <= t)).select("ip").distinct()
    deletes = (lapsed.join(sets.select("ip"), "ip", "left_anti")
               .select("ip", F.lit("delete").alias("op"), F.lit(None).cast("long").alias("ttl_seconds")))
    ops = sets.unionByName(deletes)
    totals = ops.groupBy().agg(F.count_if(F.col("op") == "set").alias("s"),
                               F.count_if(F.col("op") == "delete").alias("d")).collect()[0]
    return (ops.withColumn("set_count", F.lit(totals["s"]).cast("long"))
            .withColumn("delete_count", F.lit(totals["d"]).cast("long")))


def block_origin(source: Column, blocked_by: Column) -> Column:
    return F.when((source == "AUTO") | blocked_by.isin(*AUTO_ACTORS), "auto").otherwise("manual")


def list_blocks(blocklist: DataFrame, active_only: bool = True, origin: str | None = None,
                cap: int = 500) -> DataFrame:
    """Dashboard listing, newest first; capped only when inactive rows are included."""
    rows = blocklist.filter(F.col("is_active")) if active_only else blocklist
    rows = rows.withColumn("origin", block_origin(F.col("source"), F.col("blocked_by")))
    if origin is not None:
        rows = rows.filter(F.col("origin") == origin)
    order = [F.col("blocked_at").desc(), F.col("ip").asc()]
    cols = ["ip", "source", "blocked_by", "blocked_at", "is_active", "origin"]
    if not active_only:
        capped = rows.orderBy(*order).limit(cap)
        return capped.select(*cols).withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return with_position(rows.select(*cols), order)


def export_denylist(active: DataFrame) -> DataFrame:
    """Gateway geo-map text: header, default, one line per address in code-point order, footer."""
    spark = active.sparkSession
    head = spark.createDataFrame([(1, "geo $is_blocked {"), (2, "    default 0;")], "line_no int, line string")
    body = (with_position(active.select("ip").distinct(), [F.col("ip").asc()], "_pos")
            .select((F.col("_pos") + 2).cast("int").alias("line_no"),
                    F.format_string("    %s 1;", F.col("ip")).alias("line")))
    n = body.count()
    tail = spark.createDataFrame([(n + 3, "}")], "line_no int, line string")
    return head.unionByName(body).unionByName(tail)


def flag_blocked_requests(requests: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Requests sent while their address was blocked: equi-join on address, then the block interval."""
    b = blocklist.select(F.col("ip"), "blocked_at", "expires_at")
    j = requests.join(b, (requests["remote_addr"] == b["ip"]) & (requests["timestamp"] >= b["blocked_at"])
                      & (b["expires_at"].isNull() | (requests["timestamp"] < b["expires_at"])), "inner")
    return j.select("request_id", "timestamp", "remote_addr", "site_id", "status_code", "blocked_at", "expires_at")


def replay_blocks(decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """What blocks would have stopped: one row per address with a decision.

    ``decisions`` has source_ip, opened_at and expires_at. An address has one block at a time; each decision replaces the
    expiry of the one before, even by an earlier one, and of simultaneous ones the latest expiry counts. A request is
    stopped if its address is blocked when it arrives. Intervals and requests meet by address and hour, so an address
    that sends much of the traffic is spread over its hours.
    """
    times = decisions.groupBy("source_ip", "opened_at").agg(F.max("expires_at").alias("expires_at"), F.count(F.lit(1)).alias("n"))
    following = F.lead("opened_at").over(Window.partitionBy("source_ip").orderBy("opened_at"))
    blocks = times.withColumn("ends", F.least("expires_at", following))
    hour = lambda c: F.floor(F.unix_micros(c) / F.lit(3_600_000_000))
    hours = blocks.filter("ends > opened_at").select(
        F.col("source_ip").alias("remote_addr"), "opened_at", "ends", F.explode(F.sequence(hour(F.col("opened_at")), hour(F.col("ends")))).alias("hour"))
    summary = times.groupBy("source_ip").agg(F.sum("n").alias("blocks"), F.min("opened_at").alias("first_blocked_at"),
                                             F.max(F.struct("opened_at", "expires_at"))["expires_at"].alias("blocked_until"))
    sent = requests.select("remote_addr", "timestamp", "label", hour(F.col("timestamp")).alias("hour"))
    stopped = (sent.join(hours, ["remote_addr", "hour"]).filter((F.col("timestamp") >= F.col("opened_at")) & (F.col("timestamp") < F.col("ends")))
               .groupBy("remote_addr").agg(F.count(F.lit(1)).alias("stopped"), F.count_if(F.col("label") == "normal").alias("stopped_normal")))
    totals = sent.groupBy("remote_addr").agg(F.count(F.lit(1)).alias("requests"))
    counted = summary.withColumnRenamed("source_ip", "remote_addr").join(totals, "remote_addr", "left").join(stopped, "remote_addr", "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return counted.select(F.col("remote_addr").alias("ip"), "blocks", "first_blocked_at", "blocked_until", *map(zero, ("requests", "stopped", "stopped_normal")))
