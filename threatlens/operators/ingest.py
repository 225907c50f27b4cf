"""Ingest: decode raw lines, verify, reject, normalise, classify and promote.

Every line lands in exactly one of two outputs: an accepted request row or a
dead letter carrying its first failing reason. Strict JSON decoding, signature
checks on producer lines and canonical addresses use small Arrow-batched helpers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.ip import canonical_udf, is_dotted_ipv4
from threatlens.functions.signing import signature_udf, text_fields_udf

FIELDS_TYPE = "map<string,string>"

# Classic text access log: peer - user [time] "request" status bytes "referer" "agent" "forwarded".
# Possessive groups, so that the length of a field does not deepen the matcher's stack.
_QUOTED = r'"((?:[^"\\]++|\\.)*+)"'
ACCESS_LINE = (r'^(\S+) - (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
               + _QUOTED + r" ([0-9]{3}) ([0-9]+) " + _QUOTED + " " + _QUOTED + " " + _QUOTED + "$")

INTEGER_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INTEGER_FIELDS = ("status_code", "status", "bytes_sent", "waf_score", "rule_id")

REJECT_REASONS = ("malformed_json", "invalid_hmac", "invalid_field", "stale_timestamp", "replayed_nonce")

# Attack classes inferred from literal substrings of the lower-cased URI, first match wins.
TAG_INFERENCE = (
    ("sqli", ("' or", "select", "union", "drop table", "information_schema"), "SQL Injection"),
    ("xss", ("<script", "alert(", "onerror=", "onload="), "Cross-Site Scripting"),
    ("lfi", ("../", "/etc/passwd"), "Local File Inclusion"),
    ("scanner", (".git", ".env", ".aws", "config.php", "admin.php"), "Sensitive Path Scanning"),
)

GENERIC_TAGS = ("", "waf/generic")


def f(name: str) -> Column:
    """A decoded field as text; JSON null and absent keys are NULL."""
    return F.col("fields").getItem(name)


def first_present(*names: str) -> Column:
    return F.coalesce(*[f(n) for n in names])


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


# ---------------------------------------------------------------------------
# Decoding

def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Decode JSON lines into a string map; text lines and non-objects get NULL fields."""
    is_json_source = F.col("source").isin("gateway", "producer")
    # Spark's own decoder takes single quotes and text after the object, and respells numbers.
    fields = F.from_json(text_fields_udf(F.when(is_json_source, F.col("value"))), FIELDS_TYPE)
    out = lines.withColumn("fields", fields).withColumn("is_json", F.col("fields").isNotNull())
    dialect = (F.when(F.map_contains_key("fields", "status_code") | F.map_contains_key("fields", "is_trusted"),
                      "gateway")
               .when(f("log_type") == "waf_event", "waf_event")
               .when(f("log_type") == "access", "access"))
    return out.withColumn("dialect", F.when(F.col("is_json"), dialect))


def parse_access_text(lines: DataFrame) -> DataFrame:
    """Parse classic access-log lines; ``ok`` is false and fields NULL when the line does not match."""
    v = F.col("value")
    ok = F.coalesce(v.rlike(ACCESS_LINE), F.lit(False))

    def g(i: int) -> Column:
        return F.when(ok, F.regexp_extract(v, ACCESS_LINE, i))

    request = g(4)
    parts = F.split(request, " ")
    three = F.size(parts) == 3
    return lines.select(
        "line_id", ok.alias("ok"), g(1).alias("peer"), g(2).alias("remote_user"),
        F.try_to_timestamp(g(3), F.lit("dd/MMM/yyyy:HH:mm:ss Z")).alias("ts"),
        F.when(three, parts.getItem(0)).alias("method"), F.when(three, parts.getItem(1)).alias("uri"),
        F.when(three, parts.getItem(2)).alias("protocol"),
        g(5).try_cast("int").alias("status"), g(6).try_cast("long").alias("bytes"),
        g(7).alias("referer"), g(8).alias("user_agent"), g(9).alias("forwarded"))


def event_time(text: Column) -> Column:
    """ISO 8601 with an offset, converted to UTC; NULL when it does not parse."""
    return F.try_to_timestamp(text)


# ---------------------------------------------------------------------------
# Checks

def verify_signatures(parsed: DataFrame, key: str) -> DataFrame:
    """``valid`` per JSON line: gateway and text sources are trusted; producers must match the HMAC.

    A payload's own ``is_trusted`` field never grants trust. The signature
    helper runs on producer lines only.
    """
    producers = parsed.filter(F.col("is_json") & (F.col("source") == "producer"))
    others = parsed.filter(F.col("is_json") & (F.col("source") != "producer"))
    if key:
        checked = producers.withColumn("valid", F.coalesce(signature_udf(key)(F.col("value"), f("hmac")),
                                                           F.lit(False)))
    else:
        checked = producers.withColumn("valid", F.lit(True))
    out = checked.unionByName(others.withColumn("valid", F.lit(True)))
    return out.withColumn("reason", F.when(~F.col("valid"), F.lit("invalid_hmac")))


def invalid_field(fields_present: bool = True) -> Column:
    """A non-null integer field that is not an integer, or a non-numeric request time."""
    bad = F.lit(False)
    for name in INTEGER_FIELDS:
        bad = bad | (f(name).isNotNull() & ~f(name).rlike(INTEGER_TEXT))
    bad = bad | (f("request_time").isNotNull() & ~f("request_time").rlike(NUMBER_TEXT))
    return bad


def line_event_time(text_ts: Column) -> Column:
    return F.when(F.col("is_json"), event_time(f("timestamp"))).otherwise(text_ts)


def stale(event_ts: Column, max_skew: float) -> Column:
    skew = (F.unix_micros(F.col("received_at")) - F.unix_micros(event_ts)) / F.lit(1_000_000.0)
    return F.coalesce(F.abs(skew) > F.lit(float(max_skew)), F.lit(False))


def reject_stale(parsed: DataFrame, max_skew: float = 300) -> DataFrame:
    """Event time against arrival time for JSON objects and matching text lines."""
    text = parse_access_text(parsed.filter(F.col("source") == "text")).select(
        "line_id", F.col("ok").alias("_ok"), F.col("ts").alias("_text_ts"))
    rows = parsed.join(text, "line_id", "left").filter(F.col("is_json") | F.coalesce(F.col("_ok"), F.lit(False)))
    ts = line_event_time(F.col("_text_ts"))
    skew = (F.unix_micros(F.col("received_at")) - F.unix_micros(ts)) / F.lit(1_000_000.0)
    return rows.select("line_id", ts.alias("event_ts"), skew.alias("skew_seconds"),
                       F.coalesce(F.abs(skew) > F.lit(float(max_skew)), F.lit(False)).alias("stale"))


def replay_marks(candidates: DataFrame) -> DataFrame:
    """``replayed`` and ``first_line_id`` per line with a nonce: earlier arrivals win.

    The first arrival per nonce is one grouped minimum, joined back on the
    nonce; a nonce replayed many times costs one partial aggregate per task.
    """
    with_nonce = candidates.filter(_nonempty(F.col("nonce")))
    first = with_nonce.groupBy("nonce").agg(F.min(F.struct("received_at", "line_id")).alias("_first"))
    marked = with_nonce.join(first, "nonce").select(
        "line_id", "nonce", F.col("_first.line_id").alias("first_line_id"))
    return marked.withColumn("replayed", F.col("line_id") != F.col("first_line_id"))


def drop_replayed_nonces(parsed: DataFrame) -> DataFrame:
    objects = parsed.filter(F.col("is_json")).select(
        "line_id", "received_at", F.when(_nonempty(f("nonce")), f("nonce")).alias("nonce"))
    marks = replay_marks(objects).select("line_id", "replayed", "first_line_id")
    return (objects.join(marks, "line_id", "left")
            .select("line_id", "nonce", F.coalesce(F.col("replayed"), F.lit(False)).alias("replayed"),
                    "first_line_id"))


def screen_lines(lines: DataFrame, key: str, max_skew: float = 300, seen_nonces: DataFrame | None = None) -> DataFrame:
    """Every line with its first failing reason (NULL when accepted) and decoded values.

    Order of checks: malformed_json, invalid_hmac, invalid_field,
    stale_timestamp, replayed_nonce. Replays are screened among lines that
    passed the first four checks, in (received_at, line_id) order.
    ``seen_nonces`` (column ``nonce``) holds nonces accepted before this
    input, as in earlier micro-batches of a stream; lines carrying one are
    replays too.
    """
    parsed = parse_log_lines(lines)
    text = parse_access_text(parsed.filter(F.col("source") == "text"))
    text = text.select("line_id", *[F.col(c).alias(f"t_{c}") for c in text.columns if c != "line_id"])
    rows = parsed.join(text, "line_id", "left")
    is_text = F.col("source") == "text"
    malformed = F.when(is_text, ~F.coalesce(F.col("t_ok"), F.lit(False))).otherwise(~F.col("is_json"))
    if key:
        # Python functions run on every row whatever surrounds them; other lines pass NULL, which costs nothing.
        signed = (F.col("source") == "producer") & ~malformed
        checked = signature_udf(key)(F.when(signed, F.col("value")), F.when(signed, f("hmac")))
        sig_ok = F.when(signed, F.coalesce(checked, F.lit(False))).otherwise(True)
    else:
        sig_ok = F.lit(True)
    ts = F.when(is_text, F.col("t_ts")).otherwise(event_time(f("timestamp")))
    rows = rows.withColumn("event_ts", ts).withColumn(
        "_reason", F.when(malformed, "malformed_json")
        .when(~sig_ok, "invalid_hmac")
        .when(~is_text & invalid_field(), "invalid_field")
        .when(stale(F.col("event_ts"), max_skew), "stale_timestamp"))
    rows = rows.withColumn("nonce_text", F.when(~is_text & _nonempty(f("nonce")), f("nonce")))
    passed = rows.filter(F.col("_reason").isNull()).select(
        "line_id", "received_at", F.col("nonce_text").alias("nonce"))
    replays = replay_marks(passed).filter(F.col("replayed")).select("line_id", F.lit(True).alias("_replayed"))
    screened = rows.join(replays, "line_id", "left")
    if seen_nonces is not None:
        seen = seen_nonces.select(F.col("nonce").alias("_seen")).distinct()
        screened = (screened.join(seen, screened["nonce_text"] == seen["_seen"], "left")
                  .withColumn("_replayed", F.col("_replayed") | F.col("_seen").isNotNull()).drop("_seen"))
    screened = screened.withColumn(
        "reject_reason", F.coalesce(F.col("_reason"), F.when(F.col("_replayed"), F.lit("replayed_nonce"))))
    return screened.drop("_reason", "_replayed")


def screen_trusted(lines: DataFrame) -> DataFrame:
    """Gateway lines with their failing reason, as ``screen_lines`` returns them.

    The gateway's own files need no signature and may arrive late or again, so only lines that are no JSON object
    and unreadable numbers are rejected.
    """
    parsed = parse_log_lines(lines.withColumn("source", F.lit("gateway")))
    reason = F.when(~F.col("is_json"), "malformed_json").when(invalid_field(), "invalid_field")
    # Text log lines have columns of their own, which stay empty here.
    unused = parse_access_text(lines.withColumn("line_id", F.lit(0))).schema
    return parsed.withColumns({"event_ts": event_time(f("timestamp")), "reject_reason": reason} | {
        f"t_{c.name}": F.lit(None).cast(c.dataType) for c in unused if c.name != "line_id"})


def attack_line() -> Column:
    """Whether a decoded line counts as an attack: refused with status 403, or scored."""
    return classify(_int(first_present("status_code", "status")), _int(f("waf_score")))["label"] == "attack"


def dead_letters(screened: DataFrame) -> DataFrame:
    """Rejected lines as written to the dead-letter table."""
    def text_of(name: str) -> Column:
        return F.coalesce(f(name), F.lit(""))
    return screened.filter(F.col("reject_reason").isNotNull()).select(
        "line_id", text_of("server_id").alias("server_id"), text_of("site_id").alias("site_id"),
        text_of("nonce").alias("nonce"), text_of("timestamp").alias("original_timestamp"), "reject_reason",
        F.col("received_at").alias("rejected_at"), F.col("value").alias("raw_payload"))


# ---------------------------------------------------------------------------
# Normalisation and classification

def _int(text: Column, default: int = 0) -> Column:
    return F.coalesce(text.try_cast("int"), F.lit(default))


def _long(text: Column, default: int = 0) -> Column:
    return F.coalesce(text.try_cast("long"), F.lit(default).cast("long"))


def _str(text: Column, default: str = "") -> Column:
    return F.coalesce(text, F.lit(default))


def normalize_requests(parsed: DataFrame) -> DataFrame:
    """Project decoded JSON events of all dialects onto the request schema.

    Aliases, first present and non-null wins: status_code/status,
    method/request_method, uri/request_uri. Supplied geo fields are blanked.
    """
    objs = parsed.filter(F.col("is_json"))
    ts = F.coalesce(event_time(f("timestamp")), F.col("received_at"))
    return objs.select(
        "line_id", _str(f("request_id")).alias("request_id"),
        _str(f("site_id"), "gateway_default").alias("site_id"), _str(f("server_id")).alias("server_id"),
        ts.alias("timestamp"),
        F.coalesce(f("request_time").try_cast("double") * 1000.0, F.lit(0.0)).alias("request_time_ms"),
        _str(f("remote_addr"), "0.0.0.0").alias("remote_addr"),
        F.lit("").alias("country_code"), F.lit(0).cast("long").alias("asn"), F.lit("").alias("asn_org"),
        _str(first_present("method", "request_method"), "GET").alias("method"),
        _str(first_present("uri", "request_uri"), "/").alias("uri"),
        _int(first_present("status_code", "status")).alias("status_code"),
        _long(f("bytes_sent")).alias("bytes_sent"),
        _str(f("http_user_agent")).alias("user_agent"), _str(f("http_referer")).alias("referer"),
        _str(f("ssl_protocol")).alias("ssl_protocol"), _str(f("ssl_cipher")).alias("ssl_cipher"),
        _int(f("waf_score")).alias("waf_score"), _str(f("nonce")).alias("nonce"), _str(f("hmac")).alias("hmac"))


def effective_score(status: Column, score: Column) -> Column:
    """A 403 with score 0 counts as score 5."""
    return F.when((status == 403) & (score == 0), F.lit(5)).otherwise(score).cast("int")


def classify(status: Column, score: Column) -> dict[str, Column]:
    s = effective_score(status, score)
    blocked = status.isin(403, 429, 503)
    return {
        "score": s,
        "action": F.when(blocked, "block").otherwise("pass"),
        "priority": F.when(blocked, "HIGH").otherwise("LOW"),
        "label": F.when((status == 403) | (s > 0), "attack").otherwise("normal"),
    }


def classify_requests(requests: DataFrame) -> DataFrame:
    c = classify(F.col("status_code"), F.col("waf_score"))
    return requests.select("request_id", "status_code", "waf_score", c["score"].alias("score"),
                           c["action"].alias("action"), c["priority"].alias("priority"), c["label"].alias("label"))


def backfill_labels(requests: DataFrame) -> DataFrame:
    unknown = F.col("label") == "unknown"
    new = F.when(unknown & (F.col("waf_score") > 0), "attack").when(unknown, "normal").otherwise(F.col("label"))
    return requests.withColumn("label_before", F.col("label")).withColumn("label", new)


def inferred_tag(uri: Column, prefix: str = "waf/") -> tuple[Column, Column]:
    """(tag, message) of the first attack class whose substring the lower-cased URI holds; NULLs if none."""
    low = F.lower(uri)
    tag, msg = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, needles, message in reversed(TAG_INFERENCE):
        hit = None
        for n in needles:
            h = low.contains(n)
            hit = h if hit is None else hit | h
        tag = F.when(hit, F.lit(prefix + name)).otherwise(tag)
        msg = F.when(hit, F.lit("Heuristic Detection: " + message)).otherwise(msg)
    return tag, msg


def infer_attack_tags(parsed: DataFrame, prefix: str = "waf/") -> DataFrame:
    """Tag and message for blocked JSON events whose tag is missing or generic."""
    status = first_present("status_code", "status").try_cast("int")
    tag_in = f("rule_tag")
    rows = parsed.filter(F.col("is_json") & (status == 403)
                         & (tag_in.isNull() | tag_in.isin(*GENERIC_TAGS)))
    uri = _str(first_present("uri", "request_uri"))
    tag, msg = inferred_tag(uri, prefix)
    supplied_msg = F.when(_nonempty(f("rule_msg")), f("rule_msg"))
    return rows.select(
        "line_id", uri.alias("uri"),
        F.coalesce(tag, F.when(_nonempty(tag_in), tag_in), F.lit(prefix + "generic")).alias("rule_tag"),
        F.coalesce(msg, supplied_msg, F.lit("Inferred from status 403")).alias("rule_msg"))


# ---------------------------------------------------------------------------
# Accepted rows

def canonical_addresses(df: DataFrame, col: str, out: str = "client_ip") -> DataFrame:
    """Add the canonical form of ``col``.

    Plain dotted IPv4 (the bulk of traffic, flooding addresses included) is
    already canonical and never leaves its partition. Only the other rows are
    joined with a lookup built once per distinct value, so the shuffle covers
    the minority of rows and no hot address.
    """
    plain = F.coalesce(is_dotted_ipv4(F.col(col)), F.lit(False))
    others = df.filter(~plain)
    lookup = (others.select(col).distinct()
              .withColumn("_c", canonical_udf(F.col(col)))
              .select(F.col(col).alias("_addr"), F.col("_c.client_ip").alias(out)))
    resolved = others.join(lookup, others[col].eqNullSafe(lookup["_addr"]), "left").drop("_addr")
    return df.filter(plain).withColumn(out, F.col(col)).unionByName(resolved)


def accepted_requests(screened: DataFrame) -> DataFrame:
    """Request rows of accepted lines, with the columns of the stored request table."""
    ok = screened.filter(F.col("reject_reason").isNull())
    is_text = F.col("source") == "text"
    fwd = F.trim(F.split(F.col("t_forwarded"), ",").getItem(0))
    text_addr = F.when(_nonempty(fwd) & (fwd != "-"), F.col("t_forwarded")).otherwise(F.col("t_peer"))
    status = F.when(is_text, F.col("t_status")).otherwise(_int(first_present("status_code", "status")))
    score = F.when(is_text, F.lit(0)).otherwise(_int(f("waf_score")))
    rows = ok.select(
        "line_id", "source",
        F.when(is_text, F.lit("")).otherwise(_str(f("request_id"))).alias("request_id"),
        F.when(is_text, F.lit("gateway_default")).otherwise(_str(f("site_id"), "gateway_default")).alias("site_id"),
        F.when(is_text, F.lit("")).otherwise(_str(f("server_id"))).alias("server_id"),
        F.coalesce(F.col("event_ts"), F.col("received_at")).alias("timestamp"),
        F.when(is_text, F.lit(0.0)).otherwise(
            F.coalesce(f("request_time").try_cast("double") * 1000.0, F.lit(0.0))).alias("request_time_ms"),
        F.when(is_text, text_addr).otherwise(_str(f("remote_addr"), "0.0.0.0")).alias("raw_addr"),
        F.when(is_text, F.coalesce(F.col("t_method"), F.lit("GET"))).otherwise(
            _str(first_present("method", "request_method"), "GET")).alias("method"),
        F.when(is_text, F.coalesce(F.col("t_uri"), F.lit("/"))).otherwise(
            _str(first_present("uri", "request_uri"), "/")).alias("uri"),
        status.cast("int").alias("status_code"),
        F.when(is_text, F.col("t_bytes")).otherwise(_long(f("bytes_sent"))).alias("bytes_sent"),
        F.when(is_text, F.col("t_user_agent")).otherwise(_str(f("http_user_agent"))).alias("user_agent"),
        F.when(is_text, F.col("t_referer")).otherwise(_str(f("http_referer"))).alias("referer"),
        score.cast("int").alias("raw_score"),
        F.when(is_text, F.lit("")).otherwise(_str(f("nonce"))).alias("nonce"),
        F.col("received_at").alias("ingested_at"),
        # carried for WAF promotion
        F.when(is_text, F.lit(None)).otherwise(f("rule_tag")).alias("_tag"),
        F.when(is_text, F.lit(None)).otherwise(f("rule_msg")).alias("_msg"),
        F.when(is_text, F.lit(None)).otherwise(f("event_id")).alias("_event_id"),
        F.when(is_text, F.lit(None)).otherwise(f("country_code")).alias("_country"),
        F.when(is_text, F.lit(None)).otherwise(f("rule_id")).alias("_rule_id"),
        F.when(is_text, F.lit(None)).otherwise(f("matched_data")).alias("_matched_data"),
        F.when(is_text, F.lit(None)).otherwise(f("matched_var")).alias("_matched_var"))
    rows = canonical_addresses(rows, "raw_addr", "remote_addr").drop("raw_addr")
    c = classify(F.col("status_code"), F.col("raw_score"))
    return (rows.withColumn("waf_score", c["score"]).withColumn("waf_action", c["action"])
            .withColumn("priority", c["priority"]).withColumn("label", c["label"]).drop("raw_score"))


REQUEST_COLUMNS = ("line_id", "request_id", "site_id", "server_id", "timestamp", "request_time_ms", "remote_addr",
                   "method", "uri", "status_code", "bytes_sent", "user_agent", "referer", "waf_score", "waf_action",
                   "priority", "nonce", "label", "ingested_at")


def promote_waf_events(accepted: DataFrame, prefix: str = "waf/") -> DataFrame:
    """WAF events from accepted rows that carry a score or were blocked."""
    rows = accepted.filter((F.col("waf_score") > 0) | (F.col("status_code") == 403))
    s = F.col("waf_score")
    severity = F.when(s >= 15, "CRITICAL").when(s >= 5, "HIGH").otherwise("WARNING")
    is403 = F.col("status_code") == 403
    generic = F.col("_tag").isNull() | F.col("_tag").isin(*GENERIC_TAGS)
    tag, msg = inferred_tag(F.col("uri"), prefix)
    supplied_msg = F.when(_nonempty(F.col("_msg")), F.col("_msg"))
    rule_tag = F.when(is403 & generic, F.coalesce(tag, F.lit(prefix + "generic"))).otherwise(
        F.when(_nonempty(F.col("_tag")), F.col("_tag")).otherwise(F.lit(prefix + "generic")))
    rule_msg = F.when(is403, F.coalesce(F.when(generic, msg), supplied_msg, F.lit("Inferred from status 403"))).otherwise(
        F.coalesce(F.col("_msg"), F.lit("")))
    event_id = F.coalesce(F.when(_nonempty(F.col("_event_id")), F.col("_event_id")),
                          F.substring(F.sha2(F.concat(F.lit("line:"), F.col("line_id").cast("string")), 256), 1, 32))
    return rows.select(
        "line_id", event_id.alias("event_id"), "request_id", "site_id", "server_id", "timestamp", "remote_addr",
        F.coalesce(F.col("_country"), F.lit("")).alias("country_code"),
        _long(F.col("_rule_id")).alias("rule_id"), rule_msg.alias("rule_msg"), rule_tag.alias("rule_tag"),
        severity.alias("severity"),
        F.coalesce(F.col("_matched_data"), F.lit("")).alias("matched_data"),
        F.coalesce(F.col("_matched_var"), F.lit("")).alias("matched_var"),
        s.alias("anomaly_score"), F.when(is403, "block").otherwise("detect").alias("action_taken"),
        F.lit("HIGH").alias("priority"))
