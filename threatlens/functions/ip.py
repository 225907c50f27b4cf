"""Client addresses: one canonical text form, and 128-bit values for prefix matching.

Plain dotted IPv4 is recognised with a JVM-side regular expression. Anything
else (IPv6, IPv4-mapped IPv6, lists, junk) goes through a small Arrow-batched
helper built on the standard ``ipaddress`` module. Jobs apply it to distinct
addresses and join the result back, so the Python step scales with the number
of addresses, not of rows.
"""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Four decimal parts 0-255 without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
DOTTED_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"

CANONICAL_TYPE = T.StructType([
    T.StructField("client_ip", T.StringType()),
    T.StructField("family", T.IntegerType()),
    T.StructField("hi", T.LongType()),
    T.StructField("lo", T.LongType()),
])

NETWORK_TYPE = T.StructType([
    T.StructField("family", T.IntegerType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("hi", T.LongType()),
    T.StructField("lo", T.LongType()),
])

_MASK64 = (1 << 64) - 1


def _signed(v: int) -> int:
    return v - (1 << 64) if v >= (1 << 63) else v


def _halves(value: int) -> tuple[int, int]:
    return _signed((value >> 64) & _MASK64), _signed(value & _MASK64)


def canonical_address(text):
    """(client_ip, family, hi, lo) of the first entry of a forwarded list.

    IPv4 and IPv4-mapped IPv6 give the dotted form and family 4; other IPv6
    gives the RFC 5952 form and family 6; empty or unparseable entries give
    ``0.0.0.0`` and family 0. ``hi``/``lo`` hold the address as 128 bits
    (IPv4 in the low 32), signed, for prefix joins.
    """
    if text is None:
        return ("0.0.0.0", 0, 0, 0)
    first = str(text).split(",", 1)[0].strip()
    if not first:
        return ("0.0.0.0", 0, 0, 0)
    try:
        ip = ipaddress.ip_address(first)
    except ValueError:
        return ("0.0.0.0", 0, 0, 0)
    if ip.version == 6 and ip.ipv4_mapped is not None:
        ip = ip.ipv4_mapped
    hi, lo = _halves(int(ip))
    if ip.version == 4:
        return (str(ip), 4, hi, lo)
    return (ip.compressed, 6, hi, lo)


def parse_network(text):
    """(family, length, hi, lo) of a CIDR prefix with host bits cleared, or None."""
    if text is None:
        return None
    try:
        net = ipaddress.ip_network(str(text).strip(), strict=False)
    except ValueError:
        return None
    hi, lo = _halves(int(net.network_address))
    return (net.version, net.prefixlen, hi, lo)


@F.pandas_udf(CANONICAL_TYPE)
def canonical_udf(addr: pd.Series) -> pd.DataFrame:
    rows = [canonical_address(a) for a in addr]
    return pd.DataFrame(rows, columns=["client_ip", "family", "hi", "lo"])


@F.pandas_udf(NETWORK_TYPE)
def network_udf(net: pd.Series) -> pd.DataFrame:
    rows = [parse_network(n) or (None, None, None, None) for n in net]
    return pd.DataFrame(rows, columns=["family", "length", "hi", "lo"]).astype(
        {"family": "Int32", "length": "Int32", "hi": "Int64", "lo": "Int64"})


def is_dotted_ipv4(col: Column) -> Column:
    return col.rlike(DOTTED_IPV4)


def to_ipv4_mapped(col: Column) -> Column:
    """``a.b.c.d`` becomes ``::ffff:a.b.c.d``; anything else is left as it is."""
    return F.when(is_dotted_ipv4(col), F.concat(F.lit("::ffff:"), col)).otherwise(col)


def mask_halves(length: int, family: int) -> tuple[int, int]:
    """Signed 64-bit masks (hi, lo) keeping the first ``length`` bits of the address."""
    bits = 32 if family == 4 else 128
    full = ((1 << bits) - 1) ^ ((1 << (bits - length)) - 1) if length else 0
    return _halves(full)
