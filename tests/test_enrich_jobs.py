"""Jobs without reference SQL against brute-force Python over the stored samples."""

import ipaddress
import os

import pytest

from threatlens.functions.ip import canonical_address
from threatlens.plans import analytics, ingestion


def _networks(spark, folder):
    nets = spark.read.parquet(os.path.join(folder, "geo_networks.parquet")).dropDuplicates(["kind", "network"])
    out = []
    for r in nets.collect():
        try:
            out.append((r.kind, ipaddress.ip_network(r.network.strip(), strict=False), r.country_code, r.asn,
                        r.asn_org))
        except ValueError:
            continue
    return out


def brute_geo(nets, client_ip):
    ip = ipaddress.ip_address(client_ip)
    best = {}
    for kind, net, cc, asn, org in nets:
        if net.version == ip.version and ip in net and (kind not in best or net.prefixlen > best[kind][0]):
            best[kind] = (net.prefixlen, cc, asn, org)
    c = best.get("country")
    a = best.get("asn")
    # A missing part of the best match reads as blank or zero.
    return ((c[1] if c else None) or "", (a[2] if a else None) or 0, (a[3] if a else None) or "")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lookup_ip_geo_matches_brute_force(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    nets = _networks(spark, base)
    got = {r.client_ip: (r.country_code, r.asn, r.asn_org) for r in analytics.lookup_ip_geo(spark, base).collect()}
    addrs = {canonical_address(r[0])[0] for r in spark.read.parquet(os.path.join(base, "request_logs.parquet"))
             .select("remote_addr").distinct().collect() if r[0] is not None}
    addrs.discard("0.0.0.0")
    assert set(got) == addrs
    for a in addrs:
        assert got[a] == brute_geo(nets, a), a


def test_resolve_client_ip_matches_python(spark, sf0001):
    got = ingestion.resolve_client_ip(spark, sf0001).collect()
    assert got
    for r in got:
        assert (r.client_ip, r.family) == canonical_address(r.remote_addr)[:2]


def test_enrich_request_geo_matches_brute_force(spark, sf0001):
    nets = _networks(spark, sf0001)
    rows = analytics.enrich_request_geo(spark, sf0001, hours=24 * 14).collect()
    req = {r.request_id + str(r.timestamp): r for r in spark.read.parquet(
        os.path.join(sf0001, "request_logs.parquet")).collect()}
    assert rows
    for r in rows:
        src = req[r.request_id + str(r.timestamp)]
        target = src.country_code is None or src.country_code == ""
        cc, asn, org = brute_geo(nets, canonical_address(src.remote_addr)[0]) if canonical_address(
            src.remote_addr)[1] else ("", 0, "")
        if target and (cc != "" or asn != 0):
            assert (r.enriched, r.country_code, r.asn, r.asn_org) == (True, cc, asn, org)
        else:
            assert (r.enriched, r.country_code, r.asn, r.asn_org) == (False, src.country_code, src.asn, src.asn_org)
