"""Gateway policy applied to logged requests: which requests would it reject, and why.

Agent classes, method and path rules and signatures are column expressions.
Per-address limits are sequential: the concurrency peak is a prefix sum,
computed in time chunks so a flooding address spreads over many tasks; the
leaky bucket is a true recurrence and streams through each address's rows
in sorted order inside ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Allowed crawlers and monitors, matched case-insensitively as substrings.
ALLOWED_BOTS = ("Googlebot", "Bingbot", "Slurp", "DuckDuckBot", "facebookexternalhit", "Twitterbot", "LinkedInBot",
                "UptimeRobot", "StatusCake", "Prometheus-Blackbox-Exporter")
# Scanner tools, matched case-insensitively as substrings; a scanner match wins over a bot match.
SCANNERS = ("sqlmap", "nikto", "nmap", "masscan", "zgrab", "dirbuster", "gobuster", "wfuzz", "hydra")

ALLOWED_METHODS = ("GET", "HEAD", "POST", "PUT", "DELETE", "PATCH", "OPTIONS")

# Path rules of the gateway, case-insensitive, in the order they are tried.
LOGIN_PATH = r"^/(login|signin|auth|admin/login|wp-login\.php|api/v[0-9]+/auth)"
API_PATH = r"^/api/"
SENSITIVE_FILE = r"\.(env|git|svn|htaccess|htpasswd|bak|sql|sh|py|rb|pl|php~|phtml)$"
ADMIN_PROBE = r"/(wp-admin|phpmyadmin|adminer|pma|phpinfo)"

# Leaky-bucket zones: requests per second and burst.
RATE_ZONES = {"global": (100.0, 200), "login": (5.0 / 60.0, 10), "api": (30.0, 100)}

# Per-minute attempt quotas: (route name, method, exact path, quota).
LOGIN_QUOTAS = (("token", "POST", "/api/auth/token", 5), ("mfa_verify", "POST", "/api/auth/mfa/verify", 3))


def _any_token(col: Column, tokens) -> Column:
    low = F.lower(col)
    hit = F.lit(False)
    for t in tokens:
        hit = hit | low.contains(t.lower())
    return hit


def agent_flags(agent: Column, health_token: str = "HealthCheck") -> dict[str, Column]:
    allowed = _any_token(agent, ALLOWED_BOTS + ((health_token,) if health_token else ()))
    scanner = _any_token(agent, SCANNERS)
    empty = agent.isNull() | (agent == "")
    klass = (F.when(empty, "empty").when(scanner, "scanner").when(allowed, "allowed_bot").otherwise("other"))
    return {"allowed_bot": F.coalesce(allowed, F.lit(False)), "scanner": F.coalesce(scanner, F.lit(False)),
            "agent_class": klass}


def classify_user_agents(requests: DataFrame, health_token: str = "HealthCheck") -> DataFrame:
    """Every distinct agent (NULL included) with its row count and gateway class."""
    agents = requests.groupBy("user_agent").agg(F.count(F.lit(1)).alias("rows"))
    flags = agent_flags(F.col("user_agent"), health_token)
    return agents.select("user_agent", "rows", flags["allowed_bot"].alias("allowed_bot"),
                         flags["scanner"].alias("scanner"), flags["agent_class"].alias("agent_class"))


def request_path(uri: Column) -> Column:
    return F.substring_index(uri, "?", 1)


def audit_request_policy(requests: DataFrame, health_token: str = "HealthCheck") -> DataFrame:
    """Status and reason for rejected requests; the rate-limit zone for the rest."""
    path = request_path(F.col("uri"))
    klass = agent_flags(F.col("user_agent"), health_token)["agent_class"]
    bad_agent = klass.isin("scanner", "empty")
    bad_method = ~F.coalesce(F.col("method").isin(*ALLOWED_METHODS), F.lit(False))
    low = F.lower(path)
    login = low.rlike(LOGIN_PATH)
    api = low.rlike(API_PATH)
    sensitive = low.rlike(SENSITIVE_FILE)
    probe = low.rlike(ADMIN_PROBE)
    status = (F.when(bad_agent, 403).when(bad_method, 405).when(login | api, None)
              .when(sensitive, 404).when(probe, 403)).cast("int")
    reason = (F.when(bad_agent, "bad_agent").when(bad_method, "method").when(login | api, None)
              .when(sensitive, "sensitive_file").when(probe, "admin_probe"))
    zone = (F.when(bad_agent | bad_method, None).when(login, "login").when(api, "api")
            .when(sensitive | probe, None).otherwise("global"))
    return requests.select("request_id", "timestamp", "remote_addr", path.alias("path"),
                           status.alias("policy_status"), reason.alias("reason"), zone.alias("zone"))


def _bucket_partition(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Leaky bucket over rows sorted by (remote_addr, zone, segment, timestamp, request_id) in the partition.

    State carries across Arrow batches, so a long run of one address streams
    through without being gathered into memory.
    """
    key, excess, last = None, 0.0, None
    for pdf in rows:
        n = len(pdf)
        out_excess = np.zeros(n)
        out_limited = np.zeros(n, dtype=bool)
        addr = pdf["remote_addr"].to_numpy()
        zone = pdf["zone"].to_numpy()
        seg = pdf["_seg"].to_numpy() if "_seg" in pdf.columns else np.zeros(n)
        ts = pdf["_t"].to_numpy()
        for i in range(n):
            k = (addr[i], zone[i], seg[i])
            rate, burst = RATE_ZONES[zone[i]]
            if k != key:
                key, excess, last = k, 0.0, ts[i]
                out_excess[i] = 0.0
                continue
            elapsed = (ts[i] - last) / 1e6
            e = max(0.0, excess - rate * elapsed + 1.0)
            if e > burst:
                out_limited[i] = True
                out_excess[i] = excess
            else:
                excess, last = e, ts[i]
                out_excess[i] = e
        yield pd.DataFrame({"request_id": pdf["request_id"], "timestamp": pdf["timestamp"],
                            "remote_addr": pdf["remote_addr"], "zone": pdf["zone"],
                            "excess": out_excess, "limited": out_limited})


def bucket_segments(zoned: DataFrame) -> DataFrame:
    """Split each (address, zone) sequence where the bucket is certainly empty again.

    The excess never exceeds the burst, so after a pause of at least
    ``G = (burst + 1) / rate`` seconds the next request meets an empty bucket
    and starts afresh, exactly like a first request. Time is cut into chunks
    of length ``G``; when a chunk's first request comes ``G`` or more after the
    previous non-empty chunk's last one, a new segment starts there. Every
    pause of ``2G`` or more empties a whole chunk and is found this way, with
    one row per chunk and no per-row ordering, so a busy address with pauses
    spreads over many tasks.
    """
    key = ["remote_addr", "zone"]
    gap = F.lit(None).cast("long")
    for zone, (rate, burst) in RATE_ZONES.items():
        gap = F.when(F.col("zone") == zone, F.lit(int((burst + 1) / rate * 1e6) + 1)).otherwise(gap)
    rows = zoned.withColumn("_gap", gap).withColumn("_chunk", F.floor(F.col("_t") / F.col("_gap")))
    chunks = rows.groupBy(*key, "_chunk").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"),
                                              F.first("_gap").alias("_g"))
    order = Window.partitionBy(*key).orderBy("_chunk")
    chunks = chunks.withColumn("_cut", F.when(
        F.lag("_last").over(order).isNull() | (F.col("_first") - F.lag("_last").over(order) >= F.col("_g")), 1)
        .otherwise(0))
    chunks = chunks.withColumn("_seg", F.sum("_cut").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (rows.join(chunks.select(*key, "_chunk", "_seg"), [*key, "_chunk"])
            .select("request_id", "timestamp", "remote_addr", "zone", "_t", "_seg"))


def audit_rate_limits(policy_rows: DataFrame) -> DataFrame:
    """Rows each zone's per-address leaky bucket would reject, from ``audit_request_policy`` output."""
    from threatlens.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(policy_rows.sparkSession)
    # The zone rules are evaluated once and kept: segmenting reads the zoned rows twice.
    zoned = (policy_rows.filter(F.col("zone").isNotNull())
             .select("request_id", "timestamp", F.coalesce("remote_addr", F.lit("")).alias("remote_addr"), "zone",
                     F.unix_micros("timestamp").alias("_t"))
             .checkpoint(eager=True))
    segmented = bucket_segments(zoned)
    ordered = (segmented.repartition("remote_addr", "zone", "_seg")
               .sortWithinPartitions("remote_addr", "zone", "_seg", "_t", "request_id"))
    schema = ("request_id string, timestamp timestamp, remote_addr string, zone string, excess double, "
              "limited boolean")
    return ordered.mapInPandas(_bucket_partition, schema)


def audit_concurrency(requests: DataFrame, limit: int = 50, chunk_seconds: int = 60) -> DataFrame:
    """Peak simultaneous requests per address from end time and duration (closed intervals).

    The running count is a prefix sum over +1/-1 events. Events at one instant
    are summed first, so repeated rows cost one row; the sum is then computed
    per (address, time chunk) plus the total of all earlier chunks, so one busy
    address is spread over as many tasks as it has chunks.
    """
    start_us = F.unix_micros("timestamp") - F.round(F.greatest(F.col("request_time_ms"), F.lit(0.0)) * 1000).cast("long")
    ev = requests.select("remote_addr", start_us.alias("s"), F.unix_micros("timestamp").alias("e"))
    events = ev.select("remote_addr", F.explode(F.array(
        F.struct(F.col("s").alias("t"), F.lit(0).alias("k"), F.lit(1).alias("d")),
        F.struct(F.col("e").alias("t"), F.lit(1).alias("k"), F.lit(-1).alias("d")))).alias("x")).select(
        "remote_addr", "x.t", "x.k", "x.d")
    # Events at the same instant (repeated rows, simultaneous requests) collapse into one signed count.
    events = (events.withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_seconds * 1_000_000)))
              .groupBy("remote_addr", "chunk", "t", "k").agg(F.sum("d").alias("d")))
    totals = events.groupBy("remote_addr", "chunk").agg(F.sum("d").alias("_sum"))
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_sum").over(
        Window.partitionBy("remote_addr").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("remote_addr", "chunk").orderBy("t", "k").rowsBetween(Window.unboundedPreceding, 0)
    running = (events.join(offsets.select("remote_addr", "chunk", "_offset"), ["remote_addr", "chunk"])
               .withColumn("running", F.col("_offset") + F.sum("d").over(within)))
    peaks = running.filter(F.col("k") == 0).groupBy("remote_addr").agg(
        F.max(F.struct(F.col("running").alias("p"), (-F.col("t")).alias("neg_t"))).alias("_m"))
    return peaks.select("remote_addr", F.col("_m.p").cast("long").alias("peak"),
                        F.timestamp_micros(-F.col("_m.neg_t")).alias("peak_at"),
                        (F.col("_m.p") > limit).alias("over"))


def audit_login_quotas(requests: DataFrame, block: int = 100_000) -> DataFrame:
    """Attempts beyond each route's per-address per-minute quota (clock-aligned minutes).

    Attempts are numbered by (timestamp, request_id). Identical rows are
    counted rather than ranked one by one: each distinct (timestamp,
    request_id) of a minute gets the running total of earlier attempts, and
    its copies become the numbers that follow. The numbers above the quota
    are generated in blocks of ``block``, so even a flood of copies spreads
    over many tasks.
    """
    path = request_path(F.col("uri"))
    route, quota = F.lit(None).cast("string"), F.lit(None).cast("int")
    for name, method, exact, q in reversed(LOGIN_QUOTAS):
        hit = (F.col("method") == method) & (path == exact)
        route = F.when(hit, F.lit(name)).otherwise(route)
        quota = F.when(hit, F.lit(q)).otherwise(quota)
    rows = (requests.withColumn("route", route).withColumn("_quota", quota).filter(F.col("route").isNotNull())
            .withColumn("minute", F.date_trunc("minute", "timestamp")))
    key = ["remote_addr", "route", "minute"]
    counts = rows.groupBy(*key, "timestamp", "request_id", "_quota").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*key).orderBy("timestamp", "request_id")
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    over = (counts.withColumn("_first", F.greatest(F.col("_before") + 1, F.col("_quota") + 1))
            .withColumn("_last", F.col("_before") + F.col("_n"))
            .filter(F.col("_first") <= F.col("_last")))
    blocks = over.withColumn("_start", F.explode(F.sequence(F.col("_first"), F.col("_last"), F.lit(block))))
    attempts = (blocks.repartition(*key, "_start")
                .withColumn("attempt", F.explode(F.sequence(
                    F.col("_start"), F.least(F.col("_start") + block - 1, F.col("_last"))))))
    return attempts.select("request_id", "timestamp", "remote_addr", "route", "minute",
                           F.col("attempt").cast("int").alias("attempt"))


# Signature set: (rule id, target, pattern, tag, severity, score). Injection and XSS
# patterns are matched against the decoded query string; traversal against the URI;
# scanners against the agent. Traversal and scanner hits add no score.
SIGNATURES = (
    (100001, "args", r"(?i)(\bunion\b.*\bselect\b|'\s*or\s+'?\d|\bor\s+1\s*=\s*1\b|;\s*drop\s+table|information_schema"
                     r"|\bsleep\s*\(|\bbenchmark\s*\()", "sqli", "CRITICAL", 5),
    (100002, "args", r"(?i)(<\s*script|javascript:|\bon(error|load|mouseover)\s*=|<\s*iframe|\balert\s*\()",
     "xss", "CRITICAL", 5),
    (100003, "uri", r"\.\./", "traversal", "ERROR", 0),
    (100004, "agent", r"(?i)(" + "|".join(SCANNERS) + ")", "scanner", "WARNING", 0),
)


def match_signatures(requests: DataFrame, threshold: int = 25, signatures=SIGNATURES) -> DataFrame:
    """Signature hits per request, their summed score and whether it reaches the blocking threshold.

    Each signature compiles to one column expression, so matching stays in
    generated code with no join against the signature set. A signature scores
    once for every argument of the query string that it matches.
    """
    query = F.regexp_extract(F.coalesce("uri", F.lit("")), r"(?s)^[^?]*\?(.*)$", 1)
    # A percent sign that starts no escape stands for itself, so one bad escape hides nothing.
    lenient = F.regexp_replace(query, "%(?![0-9A-Fa-f]{2})", "%25")
    decoded = F.coalesce(F.try_url_decode(lenient), query)
    arguments = F.transform(F.split(lenient, "&"), lambda a: F.coalesce(F.try_url_decode(a), a))
    targets = {"args": decoded, "uri": F.coalesce(F.col("uri"), F.lit("")),
               "agent": F.coalesce(F.col("user_agent"), F.lit(""))}
    hits, score = [], F.lit(0)
    for rule_id, target, pattern, tag, _severity, points in signatures:
        hit = targets[target].rlike(pattern)
        hits.append(F.when(hit, F.lit(f"{rule_id}:{tag}")))
        times = F.size(F.filter(arguments, lambda a: a.rlike(pattern))) if target == "args" else F.lit(1)
        score = score + F.when(hit, points * F.greatest(times, F.lit(1))).otherwise(F.lit(0))
    matched = F.filter(F.array(*hits), lambda x: x.isNotNull())
    out = requests.select("request_id", "timestamp", "remote_addr", "site_id", "uri",
                          matched.alias("matched_rules"), score.cast("int").alias("score"))
    return out.withColumn("blocked", F.col("score") >= threshold)
