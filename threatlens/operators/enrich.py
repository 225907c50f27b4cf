"""Enrichment: longest-prefix geo and network lookups, the WAF bridge, address profiles.

The prefix lookup needs no range or nested-loop join: each address is
expanded only over the prefix lengths that occur in the network table (a
few dozen at most, broadcast), masked to each length, and equi-joined with
the networks on (kind, family, length, masked address). The longest match
per address and kind wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions.ip import canonical_udf, mask_halves, network_udf
from threatlens.timeutil import in_window

def parse_networks(networks: DataFrame) -> DataFrame:
    """Networks with host bits cleared, as (kind, family, length, hi, lo) plus their values."""
    parsed = (networks.dropDuplicates(["kind", "network"])
              .withColumn("_n", network_udf(F.col("network")))
              .filter(F.col("_n.family").isNotNull()))
    return parsed.select("kind", F.col("_n.family").alias("family"), F.col("_n.length").alias("length"),
                         F.col("_n.hi").alias("hi"), F.col("_n.lo").alias("lo"),
                         "country_code", "asn", "asn_org")


def canonical_addresses(addresses: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` with their canonical form, family and 128-bit value."""
    distinct = addresses.select(col).filter(F.col(col).isNotNull()).distinct()
    return distinct.withColumn("_c", canonical_udf(F.col(col))).select(
        col, F.col("_c.client_ip").alias("client_ip"), F.col("_c.family").alias("family"),
        F.col("_c.hi").alias("hi"), F.col("_c.lo").alias("lo"))


def lookup_geo(addresses: DataFrame, networks: DataFrame) -> DataFrame:
    """Longest-prefix country and ASN per canonical address.

    ``addresses`` holds distinct ``client_ip, family, hi, lo``. Returns
    ``client_ip, country_code, asn, asn_org``; a miss gives ``''``, 0, ``''``.
    """
    spark = addresses.sparkSession
    nets = parse_networks(networks)
    lengths = nets.select("kind", "family", "length").distinct().collect()
    masks = [(r["kind"], r["family"], r["length"], *mask_halves(r["length"], r["family"])) for r in lengths]
    mask_df = spark.createDataFrame(masks, "kind string, family int, length int, mhi long, mlo long")
    addrs = addresses.filter(F.col("family").isin(4, 6)).select("client_ip", "family", "hi", "lo")
    # Bounded by the distinct prefix lengths present (at most 33 + 129 per kind).
    probes = (addrs.join(F.broadcast(mask_df), "family")
              .select("client_ip", "kind", "family", "length",
                      F.col("hi").bitwiseAND(F.col("mhi")).alias("hi"), F.col("lo").bitwiseAND(F.col("mlo")).alias("lo")))
    hits = probes.join(nets, ["kind", "family", "length", "hi", "lo"])
    best = hits.groupBy("client_ip", "kind").agg(
        F.max(F.struct("length", "country_code", "asn", "asn_org")).alias("_b"))
    country = best.filter(F.col("kind") == "country").select("client_ip", F.col("_b.country_code").alias("country_code"))
    asn = best.filter(F.col("kind") == "asn").select("client_ip", F.col("_b.asn").alias("asn"),
                                                     F.col("_b.asn_org").alias("asn_org"))
    out = addrs.select("client_ip").distinct().join(country, "client_ip", "left").join(asn, "client_ip", "left")
    return out.select("client_ip", F.coalesce("country_code", F.lit("")).alias("country_code"),
                      F.coalesce("asn", F.lit(0).cast("long")).alias("asn"),
                      F.coalesce("asn_org", F.lit("")).alias("asn_org"))


def blank_country(col: str = "country_code"):
    return F.col(col).isNull() | (F.col(col) == "")


def pending_geo_ips(requests: DataFrame, as_of, hours: int = 1) -> DataFrame:
    rows = requests.filter(in_window("timestamp", as_of, hours * 3600) & blank_country())
    return rows.groupBy("remote_addr").agg(F.count(F.lit(1)).alias("rows"))


def enrich_geo(requests: DataFrame, networks: DataFrame, as_of, hours: int = 1) -> DataFrame:
    """Fill country, ASN and owner on recent rows that lack a country.

    Only the distinct addresses of target rows are looked up; rows whose lookup
    gives neither a country nor an ASN keep their values.
    """
    rows = requests.filter(in_window("timestamp", as_of, hours * 3600)).withColumn("_target", blank_country())
    targets = rows.filter(F.col("_target")).select("remote_addr")
    canon = canonical_addresses(targets, "remote_addr")
    geo = lookup_geo(canon.select("client_ip", "family", "hi", "lo").distinct(), networks)
    mapping = (canon.select(F.col("remote_addr").alias("_addr"), "client_ip").join(geo, "client_ip", "inner")
               .filter((F.col("country_code") != "") | (F.col("asn") != 0))
               .select("_addr", F.col("country_code").alias("_cc"), F.col("asn").alias("_asn"),
                       F.col("asn_org").alias("_org")))
    j = rows.join(mapping, (rows["remote_addr"] == mapping["_addr"]) & rows["_target"], "left")
    hit = F.col("_addr").isNotNull()
    return j.select(
        *[c for c in requests.columns if c not in ("country_code", "asn", "asn_org")],
        F.when(hit, F.col("_cc")).otherwise(F.col("country_code")).alias("country_code"),
        F.when(hit, F.col("_asn")).otherwise(F.col("asn")).alias("asn"),
        F.when(hit, F.col("_org")).otherwise(F.col("asn_org")).alias("asn_org"),
        hit.alias("enriched"))


def attacks_by_country(waf: DataFrame, networks: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """WAF events per country, filling blank countries from the prefix tables."""
    rows = waf.filter(in_window("timestamp", as_of, hours * 3600))
    canon = canonical_addresses(rows, "remote_addr")
    blanks = rows.filter(blank_country()).select("remote_addr")
    need = canon.join(blanks.distinct(), "remote_addr", "left_semi")
    geo = lookup_geo(need.select("client_ip", "family", "hi", "lo").distinct(), networks)
    mapping = canon.select(F.col("remote_addr").alias("_addr"), "client_ip").join(
        geo.select("client_ip", F.col("country_code").alias("_geo_cc")), "client_ip", "left")
    j = rows.join(mapping, rows["remote_addr"] == mapping["_addr"], "left")
    country = F.when(blank_country(), F.coalesce(F.col("_geo_cc"), F.lit(""))).otherwise(F.col("country_code"))
    out = j.withColumn("country", country).groupBy("country").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.coalesce(F.col("client_ip"), F.lit("0.0.0.0"))).alias("distinct_ips"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical"))
    return out.orderBy(F.col("events").desc(), F.col("country"))


def bridge_waf_events(requests: DataFrame, waf: DataFrame, as_of, hours: int = 2, match: str = "any") -> DataFrame:
    """Scored requests with no matching WAF event in the window become WAF events.

    ``match='any'`` skips a request when any WAF event carries its request id;
    ``'bridge_only'`` only when a bridged (``nginx_waf``) event does. When the
    requests carry ``_row_key`` (the stored row's file and position), repeated
    copies get distinct event ids from it; otherwise copies are numbered.
    """
    window = in_window("timestamp", as_of, hours * 3600)
    scored = requests.filter(window & (F.col("waf_score") > 0))
    existing = waf.filter(window)
    if match == "bridge_only":
        existing = existing.filter(F.col("rule_tag") == "nginx_waf")
    elif match != "any":
        raise ValueError("match must be 'any' or 'bridge_only'")
    todo = scored.join(existing.select("request_id").distinct(), "request_id", "left_anti")
    s = F.col("waf_score")
    if "_row_key" in todo.columns:
        # Where each stored row came from (file and position) tells repeated copies apart without grouping them.
        copy = F.col("_row_key")
    else:
        from pyspark.sql import Window
        copy = F.row_number().over(Window.partitionBy("request_id", "timestamp", "remote_addr", "uri")
                                   .orderBy("ingested_at")).cast("string")
    event_id = F.substring(F.sha2(F.concat_ws("|", F.lit("bridge"), F.col("request_id"),
                                              F.col("timestamp").cast("string"), F.col("remote_addr"),
                                              F.col("uri"), copy), 256), 1, 32)
    return todo.select(
        event_id.alias("event_id"), "request_id", "site_id", "server_id", "timestamp", "remote_addr", "country_code",
        F.lit(0).cast("long").alias("rule_id"), F.lit("Nginx WAF Score Hit").alias("rule_msg"),
        F.lit("nginx_waf").alias("rule_tag"),
        F.when(s >= 10, "CRITICAL").when(s >= 5, "HIGH").otherwise("MEDIUM").alias("severity"),
        F.col("uri").alias("matched_data"), F.lit("uri").alias("matched_var"), s.alias("anomaly_score"),
        F.when(s >= 5, "block").otherwise("detect").alias("action_taken"))


def ip_threat_profile(requests: DataFrame, waf: DataFrame, latest_scores: DataFrame, active: DataFrame) -> DataFrame:
    """One row per stored address string: request, attack and WAF counts, sites, span, score, block state."""
    r = requests.select(F.col("remote_addr").alias("ip"), "site_id", "timestamp",
                        F.lit(1).alias("is_req"), (F.col("label") == "attack").cast("int").alias("is_attack"),
                        F.lit(0).alias("is_waf"))
    w = waf.select(F.col("remote_addr").alias("ip"), "site_id", "timestamp", F.lit(0).alias("is_req"),
                   F.lit(0).alias("is_attack"), F.lit(1).alias("is_waf"))
    both = r.unionByName(w).filter(F.col("ip").isNotNull())
    agg = both.groupBy("ip").agg(
        F.sum("is_req").cast("long").alias("requests"),
        F.coalesce(F.sum("is_attack"), F.lit(0)).cast("long").alias("attack_requests"),
        F.sum("is_waf").cast("long").alias("waf_events"),
        F.count_distinct("site_id").alias("sites"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    scores = latest_scores.select("ip", F.col("anomaly_score").alias("latest_score"), "is_outlier")
    blocked = active.select("ip").distinct().withColumn("blocked_now", F.lit(True))
    out = agg.join(scores, "ip", "left").join(blocked, "ip", "left")
    return out.withColumn("blocked_now", F.coalesce(F.col("blocked_now"), F.lit(False)))
