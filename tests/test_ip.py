"""Canonical addresses and longest-prefix lookups against the standard ipaddress module."""

import ipaddress
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from threatlens.functions.ip import canonical_address, parse_network
from threatlens.operators import enrich as en


@given(st.ip_addresses())
@settings(max_examples=300, deadline=None)
def test_canonical_matches_ipaddress(ip):
    client, family, _, _ = canonical_address(str(ip).upper() + ", 10.0.0.1")
    if ip.version == 6 and ip.ipv4_mapped is not None:
        assert (client, family) == (str(ip.ipv4_mapped), 4)
    elif ip.version == 4:
        assert (client, family) == (str(ip), 4)
    else:
        assert (client, family) == (ip.compressed, 6)
        assert ipaddress.ip_address(client) == ip


def test_canonical_edge_cases():
    assert canonical_address("")[:2] == ("0.0.0.0", 0)
    assert canonical_address(" , 1.2.3.4")[:2] == ("0.0.0.0", 0)
    assert canonical_address("not-an-ip")[:2] == ("0.0.0.0", 0)
    assert canonical_address("0.0.0.0")[:2] == ("0.0.0.0", 4)
    assert canonical_address("::FFFF:C000:0280")[:2] == ("192.0.2.128", 4)
    assert canonical_address("2001:0db8:0000:0000:0001:0000:0000:0001")[:2] == ("2001:db8::1:0:0:1", 6)
    assert parse_network("10.1.2.3/8")[:2] == (4, 8)


def test_lookup_geo_longest_prefix_matches_brute_force(spark):
    rng = random.Random(5)
    nets = [("country", "10.0.0.0/8", "AA", None, None), ("country", "10.1.0.0/16", "BB", None, None),
            ("country", "10.1.2.0/24", "CC", None, None), ("country", "10.1.2.3/24", "CC", None, None),
            ("asn", "10.1.0.0/16", None, 65001, "Org1"), ("asn", "10.1.2.128/25", None, 65002, "Org2"),
            ("country", "2001:db8::/32", "DD", None, None), ("country", "2001:db8:1::/48", "EE", None, None),
            ("asn", "2001:db8:1:2::/64", None, 65003, "Org3")]
    addrs = ["10.1.2.200", "10.1.2.3", "10.1.9.9", "10.9.9.9", "11.0.0.1", "2001:db8:1:2::5", "2001:db8:2::1",
             "2001:db9::1", "::ffff:10.1.2.130"]
    addrs += [f"10.1.{rng.randint(0, 3)}.{rng.randint(0, 255)}" for _ in range(40)]
    networks = spark.createDataFrame(nets, "kind string, network string, country_code string, asn long, "
                                           "asn_org string")
    requests = spark.createDataFrame([(a,) for a in addrs], "remote_addr string")
    canon = en.canonical_addresses(requests, "remote_addr")
    got = {r.client_ip: (r.country_code, r.asn, r.asn_org) for r in
           en.lookup_geo(canon.select("client_ip", "family", "hi", "lo").distinct(), networks).collect()}

    def brute(addr):
        ip = ipaddress.ip_address(canonical_address(addr)[0])
        best = {}
        for kind, net, cc, asn, org in nets:
            n = ipaddress.ip_network(net, strict=False)
            if n.version == ip.version and ip in n and (kind not in best or n.prefixlen > best[kind][0]):
                best[kind] = (n.prefixlen, cc, asn, org)
        return (best["country"][1] if "country" in best else "", best["asn"][2] if "asn" in best else 0,
                best["asn"][3] if "asn" in best else "")

    for a in addrs:
        assert got[canonical_address(a)[0]] == brute(a), a
