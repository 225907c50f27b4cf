"""Incidents: correlation, confidence, block decisions, analyst workflow.

Incident tables are small next to the facts, but nothing here assumes that:
per-incident work is grouped by incident id, and the only lookups into the
large tables are equi-joins on address with a time range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.timeutil import seconds_between

STATUSES = ("OPEN", "ACKNOWLEDGED", "INVESTIGATING", "RESOLVED", "FALSE_POSITIVE")
CLOSED = ("RESOLVED", "FALSE_POSITIVE")

# Allowed (from, to) status changes of the incident workflow.
ALLOWED_TRANSITIONS = (
    ("OPEN", "ACKNOWLEDGED"),
    ("ACKNOWLEDGED", "INVESTIGATING"),
    ("ACKNOWLEDGED", "FALSE_POSITIVE"),
    ("INVESTIGATING", "RESOLVED"),
    ("INVESTIGATING", "FALSE_POSITIVE"),
)

BOOST_TTL_SECONDS = 3600


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


# ---------------------------------------------------------------------------
# Confidence and block decisions

def severity_points(severity: Column) -> Column:
    return F.when(severity == "CRITICAL", 35).when(severity == "HIGH", 20).otherwise(0)


def volume_points(event_count: Column) -> Column:
    return F.when(event_count >= 50, 15).when(event_count >= 20, 10).otherwise(0)


def boost_points(score: Column) -> Column:
    """min(20, max(5, floor(20 * score))) for a live outlier score, else 0.

    The NULL check comes first: ``greatest`` skips NULLs and would give every
    address five points.
    """
    raw = F.least(F.lit(20), F.greatest(F.lit(5), F.floor(score * 20).cast("int")))
    return F.when(score.isNull(), F.lit(0)).otherwise(raw).cast("int")


def confidence(sev_points: Column, vol_points: Column, boost: Column) -> Column:
    return F.least(F.lit(100), F.lit(50) + sev_points + vol_points + boost).cast("int")


def confidence_band(conf: Column) -> Column:
    return F.when(conf <= 39, "log").when(conf <= 74, "alert").otherwise("block")


def live_outlier_score(subjects: DataFrame, reputation: DataFrame, key: str = "id",
                       ip_col: str = "source_ip", at_col: str = "opened_at",
                       ttl: int = BOOST_TTL_SECONDS) -> DataFrame:
    """As-of lookup: the latest live outlier score of each subject's address.

    A score is live at ``t`` when ``t - ttl < computed_at <= t``; the latest by
    ``computed_at`` wins, ties to the higher score. Equi-join on the address
    plus a range filter; returns ``(key, live_score)`` for subjects with one.
    """
    rep = (reputation.filter(F.col("is_outlier") & ~F.isnan("anomaly_score"))
           .select(F.col("ip").alias("_ip"), F.col("anomaly_score").alias("_score"),
                   F.col("computed_at").alias("_at")))
    subj = subjects.select(F.col(key).alias("_key"), F.col(ip_col).alias("_sip"), F.col(at_col).alias("_t"))
    joined = subj.join(rep, (subj["_sip"] == rep["_ip"])
                       & (rep["_at"] <= subj["_t"])
                       & (rep["_at"] > subj["_t"] - F.make_dt_interval(secs=F.lit(ttl))), "inner")
    latest = joined.groupBy("_key").agg(F.max(F.struct("_at", "_score")).alias("_best"))
    return latest.select(F.col("_key").alias(key), F.col("_best._score").alias("live_score"))


def score_confidence(incidents: DataFrame, reputation: DataFrame) -> DataFrame:
    """Confidence at opening from severity, volume and any live outlier score of the address."""
    live = live_outlier_score(incidents, reputation)
    base = incidents.select("id", "severity", "event_count", "source_ip").join(live, "id", "left")
    out = (base.withColumn("sev_points", severity_points(F.col("severity")).cast("int"))
           .withColumn("volume_points", volume_points(F.col("event_count")).cast("int"))
           .withColumn("boost", F.when(F.col("source_ip").isNull(), F.lit(0))
                       .otherwise(boost_points(F.col("live_score"))).cast("int")))
    out = out.withColumn("confidence", confidence(F.col("sev_points"), F.col("volume_points"), F.col("boost")))
    return out.select("id", "sev_points", "volume_points", "boost", "confidence",
                      confidence_band(F.col("confidence")).alias("band"))


def block_ttl(severity: Column) -> Column:
    """3,600 s for HIGH and 86,400 s for any other severity (so MEDIUM outlasts HIGH)."""
    return F.when(severity == "HIGH", F.lit(3600)).otherwise(F.lit(86400)).cast("int")


def decide_auto_blocks(incidents: DataFrame, threshold: int = 75) -> DataFrame:
    """Which incidents block their source address, and until when."""
    blocked = (F.col("confidence_score") >= threshold) & _nonempty(F.col("source_ip"))
    ttl = F.when(blocked, block_ttl(F.col("severity")))
    return incidents.select(
        "id", "source_ip", blocked.alias("auto_blocked"), ttl.alias("block_ttl_seconds"),
        F.when(blocked, F.col("opened_at") + F.make_dt_interval(secs=ttl)).alias("expires_at"))


# ---------------------------------------------------------------------------
# Correlation of candidates into incidents

def incident_id(*parts: Column) -> Column:
    """Deterministic UUID-shaped id from the natural key of an incident."""
    h = F.sha2(F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def correlate_incidents(candidates: DataFrame) -> DataFrame:
    """Fold candidates of successive evaluations into incidents.

    A candidate at tick ``t`` joins the open incident of the same site, attack
    type and address whose ``last_seen >= t - dedup_window``; otherwise it opens
    a new one. With no closures in between, this is a gap session per
    (site, attack type, address): a new session starts where the gap to the
    previous candidate exceeds the dedup window. ``event_count`` adds each
    evaluation's count; severity, endpoints, rule and ``opening_count`` come
    from the opening candidate.
    """
    key = ["site_id", "attack_type", "source_ip"]
    order = Window.partitionBy(*key).orderBy("as_of", "alert_rule_id", "group_value")
    c = candidates.withColumn("_prev", F.lag("as_of").over(order))
    c = c.withColumn("_new", F.when(F.col("_prev").isNull()
                                    | (seconds_between(F.col("as_of"), F.col("_prev"))
                                       > F.col("dedup_window_seconds")), 1).otherwise(0))
    c = c.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min(F.struct("as_of", "alert_rule_id", "group_value", "severity", "source_country",
                           "endpoints_targeted", "rule_name", "event_count"))
    agg = c.groupBy(*key, "_session").agg(
        first.alias("_first"),
        F.max("as_of").alias("last_seen"),
        F.sum("event_count").alias("event_count"))
    return agg.select(
        incident_id(F.col("site_id"), F.col("attack_type"), F.col("source_ip"), F.col("_first.as_of")).alias("id"),
        "site_id", "attack_type", F.col("_first.severity").alias("severity"), F.lit("OPEN").alias("status"),
        "source_ip", F.col("_first.source_country").alias("source_country"),
        F.col("_first.alert_rule_id").alias("rule_id"), F.col("_first.rule_name").alias("rule_name"),
        "event_count", F.col("_first.endpoints_targeted").alias("endpoints_targeted"),
        F.col("_first.as_of").alias("first_seen"), "last_seen", F.col("_first.as_of").alias("opened_at"),
        F.col("_first.event_count").alias("opening_count"))


# ---------------------------------------------------------------------------
# Analyst workflow

def update_actions(actions: DataFrame) -> DataFrame:
    """``update_incident`` requests, with ``valid`` false where the status is misspelt."""
    ups = actions.filter((F.col("kind") == "update_incident") & F.col("incident_id").isNotNull())
    status_given = _nonempty(F.col("status"))
    return ups.withColumn("valid", ~status_given | F.col("status").isin(*STATUSES))


def incident_timeline(incidents: DataFrame, actions: DataFrame, rules: DataFrame) -> DataFrame:
    """An ``opened`` entry per incident, then one ``status_changed`` entry per valid status request."""
    names = rules.select(F.col("id").alias("rule_id"), F.col("name").alias("_rule_name"))
    opened = (incidents.join(names, "rule_id", "left").select(
        F.col("id").alias("incident_id"), F.lit(0).alias("seq"), F.lit("opened").alias("action"),
        F.lit(None).cast("long").alias("action_id"), F.lit(None).cast("string").alias("from_status"),
        F.lit("OPEN").alias("to_status"), F.lit("system").alias("actor"),
        F.format_string("Auto-detected by rule: %s | confidence=%s", F.coalesce(F.col("_rule_name"), F.lit("")),
                        F.col("confidence_score").cast("string")).alias("detail"),
        F.col("opened_at").alias("created_at")))
    ups = update_actions(actions).filter(F.col("valid") & _nonempty(F.col("status")))
    ups = ups.join(incidents.select(F.col("id").alias("incident_id"), F.col("status").alias("_initial")),
                   "incident_id", "inner")
    w = Window.partitionBy("incident_id").orderBy("ts", "action_id")
    changes = (ups.withColumn("seq", F.row_number().over(w))
               .withColumn("from_status", F.coalesce(F.lag("status").over(w), F.col("_initial"))))
    changed = changes.select(
        "incident_id", F.col("seq").cast("int"), F.lit("status_changed").alias("action"), "action_id",
        "from_status", F.col("status").alias("to_status"), "actor",
        F.concat(F.lit("Status changed to "), F.col("status")).alias("detail"), F.col("ts").alias("created_at"))
    return opened.unionByName(changed)


def invalid_transitions(timeline: DataFrame) -> DataFrame:
    """Status changes outside the allowed workflow pairs."""
    spark = timeline.sparkSession
    allowed = spark.createDataFrame(list(ALLOWED_TRANSITIONS), "from_status string, to_status string")
    changes = timeline.filter(F.col("action") == "status_changed")
    bad = changes.join(F.broadcast(allowed), ["from_status", "to_status"], "left_anti")
    return bad.select("incident_id", "action_id", "from_status", "to_status", "actor", "created_at")


def apply_incident_actions(incidents: DataFrame, actions: DataFrame) -> DataFrame:
    """Final incident state after replaying partial updates in (ts, action_id) order.

    Each field takes its last qualifying value, found with ``max(struct(ts,
    action_id, value))`` per incident, so the replay is one aggregation.
    """
    ups = update_actions(actions).filter(F.col("valid"))
    order = [F.col("ts"), F.col("action_id")]

    def last(cond: Column, value: Column, alias: str) -> Column:
        return F.max(F.when(cond, F.struct(*order, value.alias("v")))).alias(alias)

    status_set = _nonempty(F.col("status"))
    any_change = (status_set | _nonempty(F.col("assigned_to")) | F.col("notes").isNotNull()
                  | F.col("resolution").isNotNull())
    agg = ups.groupBy(F.col("incident_id").alias("id")).agg(
        last(status_set, F.col("status"), "_status"),
        last(F.col("status") == "ACKNOWLEDGED", F.col("ts"), "_ack"),
        last(F.col("status") == "RESOLVED", F.col("ts"), "_res"),
        last(_nonempty(F.col("assigned_to")), F.col("assigned_to"), "_assignee"),
        last(F.col("notes").isNotNull(), F.col("notes"), "_notes"),
        last(F.col("resolution").isNotNull(), F.col("resolution"), "_resolution"),
        last(any_change, F.col("ts"), "_updated"))
    joined = incidents.join(agg, "id", "left")

    def pick(new: str, old: str) -> Column:
        return F.when(F.col(new).isNotNull(), F.col(f"{new}.v")).otherwise(F.col(old))

    return joined.select(
        "id",
        pick("_status", "status").alias("status"),
        pick("_ack", "acknowledged_at").alias("acknowledged_at"),
        pick("_res", "resolved_at").alias("resolved_at"),
        pick("_assignee", "assigned_to").alias("assigned_to"),
        pick("_notes", "notes").alias("notes"),
        pick("_resolution", "resolution").alias("resolution"),
        pick("_updated", "updated_at").alias("updated_at"))


def list_incidents(incidents: DataFrame, site=None, status=None, severity=None, page: int = 1,
                   page_size: int = 25) -> DataFrame:
    """One page of the filtered incident list, newest first, with total and page count."""
    page_size = max(1, min(100, int(page_size)))
    page = max(1, int(page))
    cond = F.lit(True)
    for col, val in (("site_id", site), ("status", status), ("severity", severity)):
        if val is not None:
            cond = cond & (F.col(col) == F.lit(val))
    matching = incidents.filter(cond)
    total = matching.count()
    pages = -(-total // page_size)
    order = [F.col("opened_at").desc(), F.col("id").asc()]
    # The global limit gathers at most page * page_size rows; numbering them is then local.
    head = matching.select("id", "site_id", "status", "severity", "opened_at").orderBy(*order).limit(page * page_size)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return (numbered.filter(F.col("position") > (page - 1) * page_size)
            .withColumn("total", F.lit(total).cast("long")).withColumn("pages", F.lit(pages).cast("long")))


def incident_detail(incidents: DataFrame, timeline: DataFrame) -> DataFrame:
    """Each incident with its timeline as an array ordered by ``seq``."""
    entries = timeline.groupBy("incident_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("seq").cast("int").alias("seq"), "action", "from_status", "to_status", "actor", "detail",
        "created_at"))).alias("timeline"))
    return (incidents.join(entries, incidents["id"] == entries["incident_id"], "left")
            .select("id", "site_id", "status", "severity", "timeline"))


def notification_outbox(incidents: DataFrame, rules: DataFrame, severities=("CRITICAL", "HIGH")) -> DataFrame:
    """Chat payload and email text for newly opened incidents of the given severities."""
    names = rules.select(F.col("id").alias("rule_id"), F.col("name").alias("rule_name"))
    base = (incidents.filter(F.col("severity").isin(*severities)).join(names, "rule_id", "left")
            .withColumn("rule_name", F.coalesce(F.col("rule_name"), F.lit("")))
            .withColumn("short_id", F.substring("id", 1, 8))
            .withColumn("source", F.when(_nonempty(F.col("source_ip")), F.col("source_ip")).otherwise("Multiple")))

    def field(title: str, value: Column) -> Column:
        return F.struct(F.lit(title).alias("title"), value.cast("string").alias("value"), F.lit(True).alias("short"))

    chat = F.to_json(F.struct(
        F.format_string("[%s] %s incident %s on %s", F.col("severity"), F.col("attack_type"), F.col("short_id"),
                        F.col("site_id")).alias("text"),
        F.array(field("Site", F.col("site_id")), field("Type", F.col("attack_type")),
                field("Severity", F.col("severity")), field("Source IP", F.col("source")),
                field("Events", F.col("event_count")), field("Rule", F.col("rule_name"))).alias("fields")))
    email = F.format_string(
        "Incident %s\nSite: %s\nType: %s\nSeverity: %s\nSource: %s\nEvents: %s\nRule: %s",
        F.col("id"), F.col("site_id"), F.col("attack_type"), F.col("severity"), F.col("source"),
        F.col("event_count").cast("string"), F.col("rule_name"))
    return base.select("id", "short_id", "site_id", "attack_type", "severity", "source", "event_count",
                       "rule_name", chat.alias("chat_json"), email.alias("email_text"))


def scope_to_user(incidents: DataFrame, users: DataFrame, username: str) -> DataFrame:
    """Incidents visible to one dashboard user.

    Admins see everything; other active users see sites listed exactly in
    ``site_access``; unknown, inactive or unlisted users see nothing.
    """
    user = users.filter((F.col("username") == F.lit(username)) & F.col("is_active")).limit(1).collect()
    cols = ["id", "site_id", "status"]
    if not user:
        return incidents.select(*cols).limit(0)
    row = user[0]
    if row["role"] == "admin":
        return incidents.select(*cols)
    sites = [s for s in (row["site_access"] or []) if s is not None]
    return incidents.filter(F.col("site_id").isin(*sites) if sites else F.lit(False)).select(*cols)


def evidence_windows(rules: DataFrame) -> DataFrame:
    """Seconds that each rule looks back from a tick: five minutes for a tag, else the rule's own window."""
    c = F.col("conditions")
    own = F.when(c["metric"].isNull() & c["rule_tag"].isNotNull(), 300).otherwise(c["window_seconds"])
    return rules.select(F.col("id").alias("rule_id"), own.alias("_window")).dropDuplicates(["rule_id"])


def incident_evidence(incidents: DataFrame, requests: DataFrame, waf: DataFrame, rules: DataFrame,
                      other_window: int = 600, bucket: int = 3600) -> DataFrame:
    """Raw request and WAF rows behind each incident.

    The stored evidence filter is re-run over ``[first_seen - window, last_seen]``, with the window of
    the incident's rule (``other_window`` seconds if that is unknown): by address (and site, unless
    cross-site) for address incidents, by agent for agent incidents, by site for spikes.

    Every incident is listed once for each ``bucket`` seconds that it touches, so each filter is an
    equi-join on its key and the bucket: a busy site or address spreads over as many tasks as it has
    hours, and rows far from any incident never meet one. Incidents without times have no evidence.
    """
    def bucket_of(seconds: Column) -> Column:
        return F.floor(seconds / bucket)

    inc = incidents.join(evidence_windows(rules), "rule_id", "left").select(
        F.col("id").alias("incident_id"), F.col("site_id").alias("_site"), F.col("source_ip").alias("_ip"),
        F.col("evidence.user_agent").alias("_agent"), F.col("evidence.rule_tag").alias("_tag"),
        (F.col("first_seen") - F.make_dt_interval(secs=F.coalesce("_window", F.lit(other_window)))).alias("_from"),
        F.col("last_seen").alias("_to")).filter(F.col("_from") <= F.col("_to"))
    inc = inc.withColumn("_bucket", F.explode(F.sequence(
        bucket_of(F.unix_seconds("_from")), bucket_of(F.unix_seconds("_to")))))

    def evidence(of: DataFrame, rows: DataFrame, key: Column, row_key: str, more: Column) -> DataFrame:
        keyed = rows.withColumn("_key", F.substring(row_key, 1, 256) if row_key == "user_agent" else F.col(row_key))
        keyed = keyed.withColumn("_bucket", bucket_of(F.unix_seconds("timestamp")))
        return of.withColumn("_key", key).join(keyed, ["_key", "_bucket"]).filter(
            F.col("timestamp").between(F.col("_from"), F.col("_to")) & more).select(
            "incident_id", "source_table", "row_id", "site_id", "timestamp", "remote_addr", "detail")

    req = requests.select(F.lit("request_logs").alias("source_table"), F.col("request_id").alias("row_id"), "site_id",
                          "timestamp", "remote_addr", F.col("uri").alias("detail"), "user_agent")
    hits = waf.select(F.lit("waf_events").alias("source_table"), F.col("event_id").alias("row_id"), "site_id",
                      "timestamp", "remote_addr", F.col("rule_tag").alias("detail"))
    by_ip = inc.filter(F.col("_ip").isNotNull())
    by_agent = inc.filter(F.col("_ip").isNull() & F.col("_agent").isNotNull())
    by_site = inc.filter(F.col("_ip").isNull() & F.col("_agent").isNull() & (F.col("_site") != "multi"))
    site_ok = (F.col("_site") == "multi") | (F.col("_site") == F.col("site_id"))
    tag_ok = F.col("_tag").isNull() | (F.col("_tag") == F.col("detail"))
    return (evidence(by_ip, req, F.col("_ip"), "remote_addr", site_ok)
            .unionByName(evidence(by_ip, hits, F.col("_ip"), "remote_addr", site_ok & tag_ok))
            .unionByName(evidence(by_agent, req, F.col("_agent"), "user_agent", F.lit(True)))
            .unionByName(evidence(by_site, req, F.col("_site"), "site_id", F.lit(True))))


# ---------------------------------------------------------------------------
# One detection tick against the stored incidents

def rule_attributes(rules: DataFrame) -> DataFrame:
    """Per enabled rule: name, dedup window, severity and attack type (failed logins are always brute force).

    Built from the collected rule list, so its size is the rule count and it
    can be broadcast safely.
    """
    from threatlens.operators.detect import enabled_rules
    rows = [(r["id"], r["name"], r["dedup_window_seconds"], r["incident_severity"],
             "brute_force" if (r["conditions"] or {}).get("metric") == "auth_failure_rate" else r["attack_type"])
            for r in enabled_rules(rules)]
    return rules.sparkSession.createDataFrame(
        rows, "alert_rule_id long, rule_name string, dedup_window_seconds int, severity string, attack_type string")


def match_open_incidents(candidates: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each candidate with the open incident it folds into, or NULL to open a new one.

    A candidate at ``as_of`` matches an incident of the same site and attack
    type that is not closed, was seen within the dedup window, and has the
    same address or none; the most recently opened match wins. Incidents with
    an address are found by an equi-join on (site, type, address); incidents
    without one (spikes, agents) by an equi-join on (site, type).
    """
    open_inc = incidents.filter(~F.col("status").isin(*CLOSED)).select(
        F.col("id").alias("_inc_id"), F.col("site_id").alias("_site"), F.col("attack_type").alias("_type"),
        F.col("source_ip").alias("_ip"), F.col("last_seen").alias("_last"), F.col("opened_at").alias("_opened"))
    # A candidate is unique per tick, rule and group; that key identifies it through the joins.
    c = candidates.withColumn("_cid", F.sha2(F.concat_ws(
        "\u001f", *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000"))
                    for k in ("as_of", "alert_rule_id", "site_id", "source_ip", "source_country", "group_value")]),
        256))
    base = ((c["site_id"] == open_inc["_site"]) & (c["attack_type"] == open_inc["_type"])
            & (open_inc["_last"] >= c["as_of"] - F.make_dt_interval(secs=c["dedup_window_seconds"])))
    with_ip = open_inc.filter(F.col("_ip").isNotNull())
    no_ip = open_inc.filter(F.col("_ip").isNull())
    by_ip = c.join(with_ip, base & (with_ip["_ip"] == c["source_ip"]), "inner")
    by_site = c.join(no_ip, (c["site_id"] == no_ip["_site"]) & (c["attack_type"] == no_ip["_type"])
                     & (no_ip["_last"] >= c["as_of"] - F.make_dt_interval(secs=c["dedup_window_seconds"])), "inner")
    cols = ["_cid", "_opened", "_inc_id"]
    hits = (by_ip.select(*cols).unionByName(by_site.select(*cols)).groupBy("_cid")
            .agg(F.max(F.struct("_opened", "_inc_id")).alias("_m")).select("_cid", F.col("_m._inc_id").alias("matched_id")))
    return c.join(hits, "_cid", "left").drop("_cid")


def open_incidents(candidates: DataFrame) -> DataFrame:
    """One new incident per site, attack type and address from a tick's candidates that matched none.

    The first candidate by rule and group opens the incident and gives its severity, country, rule, endpoints
    and evidence; the others add their events.
    """
    first = F.min(F.struct("alert_rule_id", "group_value", "severity", "source_country", "endpoints_targeted",
                           "evidence")).alias("_first")
    folded = candidates.groupBy("site_id", "attack_type", "source_ip", "as_of").agg(
        first, F.sum("event_count").alias("event_count"))
    return folded.select(
        incident_id(F.col("site_id"), F.col("attack_type"), F.col("source_ip"), F.col("as_of")).alias("id"),
        "site_id", "attack_type", F.col("_first.severity").alias("severity"), F.lit("OPEN").alias("status"), "source_ip",
        F.col("_first.source_country").alias("source_country"), F.col("_first.alert_rule_id").alias("rule_id"),
        F.col("_first.evidence.rule_tag").alias("rule_tag"), "event_count",
        F.col("_first.endpoints_targeted").alias("endpoints_targeted"), F.col("as_of").alias("first_seen"),
        F.col("as_of").alias("last_seen"), F.col("as_of").alias("opened_at"), F.col("as_of").alias("created_at"),
        F.col("as_of").alias("updated_at"), F.col("_first.evidence").alias("evidence"))


def extend_incidents(incidents: DataFrame, matched: DataFrame) -> DataFrame:
    """All stored incidents, those that candidates matched with the new events and the tick as ``last_seen``.

    An incident seen at this tick or later has its events already, so a tick that runs again adds nothing.
    ``extended`` marks the incidents that candidates matched.
    """
    more = matched.filter(F.col("matched_id").isNotNull()).groupBy("matched_id").agg(
        F.sum("event_count").alias("_add"), F.max("as_of").alias("_t"))
    joined = incidents.join(more, incidents["id"] == more["matched_id"], "left")
    counted = F.col("_t").isNull() | (F.col("last_seen") >= F.col("_t"))
    changes = {
        "event_count": F.when(counted, F.col("event_count")).otherwise(F.col("event_count") + F.col("_add")),
        "last_seen": F.greatest("last_seen", "_t"),
        "updated_at": F.greatest("updated_at", "_t")}
    return joined.select(*[changes.get(c, incidents[c]).alias(c) for c in incidents.columns],
                         F.col("_t").isNotNull().alias("extended"))
