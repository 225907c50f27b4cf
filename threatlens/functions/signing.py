"""Producer signatures: HMAC-SHA256 over a canonical JSON form of the event.

Producers sign the object without its ``hmac`` field, serialised with sorted
keys, ``", "`` and ``": "`` separators and non-ASCII characters escaped, with
numbers written as they appear in the line. Spark's JSON functions cannot
reproduce that byte for byte, so canonicalisation is a small Arrow-batched
helper; it runs only on lines from signing producers.
"""

from __future__ import annotations

import hashlib
import hmac
import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Number:
    """A JSON number kept as its original text."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text


def _dump(value) -> str:
    if isinstance(value, dict):
        items = sorted(value.items())
        return "{" + ", ".join(json.dumps(k, ensure_ascii=True) + ": " + _dump(v) for k, v in items) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(_dump(v) for v in value) + "]"
    if isinstance(value, _Number):
        return value.text
    return json.dumps(value, ensure_ascii=True)


def _compact(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(v) for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return value.text if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


def _reject(text: str):
    raise ValueError(text)


def text_fields(line: str | None) -> str | None:
    """A line that is exactly one JSON object, with every value as a string or null; None for other lines.

    Numbers keep their spelling and nested values become compact JSON. Lone surrogates are not text.
    """
    try:
        found = json.loads(line or "", parse_int=_Number, parse_float=_Number, parse_constant=_reject)
        if not isinstance(found, dict):
            return None
        plain = {k: v if v is None or isinstance(v, str) else _compact(v) for k, v in found.items()}
        out = json.dumps(plain, ensure_ascii=False)
        out.encode()
        return out
    except (ValueError, RecursionError):
        return None


@F.pandas_udf(T.StringType())
def text_fields_udf(line: pd.Series) -> pd.Series:
    return line.map(text_fields)


def canonical_payload(line: str) -> str | None:
    """The signed form of a JSON object line without its ``hmac`` field; None if not an object."""
    try:
        obj = json.loads(line, parse_int=_Number, parse_float=_Number, parse_constant=_Number,
                         object_pairs_hook=dict)
    except (ValueError, TypeError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    obj.pop("hmac", None)
    return _dump(obj)


def sign(payload: str, key: str) -> str:
    return hmac.new(key.encode("utf-8"), payload.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()


def signature_valid(line: str | None, provided: str | None, key: str) -> bool:
    if not key:
        return True
    if line is None or provided is None:
        return False
    try:
        payload = canonical_payload(line)
    except RecursionError:  # nested too deeply to be written out again
        return False
    if payload is None:
        return False
    given = str(provided).strip().lower().encode("utf-8", "surrogatepass")
    return hmac.compare_digest(sign(payload, key).encode(), given)


def signature_udf(key: str):
    """A vectorised ``(value, hmac) -> valid`` column function for one signing key."""

    @F.pandas_udf(T.BooleanType())
    def check(value: pd.Series, provided: pd.Series) -> pd.Series:
        return pd.Series([signature_valid(v, p, key) for v, p in zip(value, provided)], dtype=bool)

    return check
