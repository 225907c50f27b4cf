"""The whole line-screening pipeline against a plain-Python model, line by line, on the stored samples."""

import hashlib
import hmac
import json
import os
import re
from datetime import datetime, timezone

import pytest

from threatlens.functions.ip import canonical_address
from threatlens.operators import ingest as ing

KEY = "fixture-signing-key"
TEXT = re.compile(ing.ACCESS_LINE)
INT = re.compile(ing.INTEGER_TEXT)
NUM = re.compile(ing.NUMBER_TEXT)


def _text(v):
    """A JSON value as the text Spark's map decoding gives it."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return None


def decode(value):
    raw = {}

    def hook(pairs):
        d = dict(pairs)
        return d

    def keep_number(s):
        return ("__num__", s)

    try:
        obj = json.loads(value, object_pairs_hook=hook, parse_int=keep_number, parse_float=keep_number)
    except Exception:
        return None
    if not isinstance(obj, dict):
        return None
    for k, v in obj.items():
        raw[k] = v[1] if isinstance(v, tuple) and v and v[0] == "__num__" else _text(v)
    # An escape for half a surrogate pair stands for no character, so the line is not valid text.
    if any(0xD800 <= ord(c) < 0xE000 for text in [*raw, *raw.values()] if text for c in text):
        return None
    return raw


def signature_ok(value, fields):
    provided = fields.get("hmac")
    if provided is None:
        return False
    from threatlens.functions.signing import canonical_payload
    body = canonical_payload(value)
    mac = hmac.new(KEY.encode(), body.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()
    return mac == provided.strip().lower()


def event_time(text):
    if text is None:
        return None
    try:
        dt = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def model(lines):
    out, seen = {}, set()
    passed = []
    for line_id, source, received, value in lines:
        received = received.replace(tzinfo=timezone.utc) if received.tzinfo is None else received
        reason, fields, ts = None, None, None
        if source == "text":
            m = TEXT.match(value or "")
            if not m:
                reason = "malformed_json"
            else:
                ts = datetime.strptime(m.group(3), "%d/%b/%Y:%H:%M:%S %z").astimezone(timezone.utc)
        else:
            fields = decode(value) if value is not None and value.strip().startswith("{") else None
            if fields is None:
                reason = "malformed_json"
            elif source == "producer" and not signature_ok(value, fields):
                reason = "invalid_hmac"
            elif any(fields.get(n) is not None and not INT.match(fields[n]) for n in ing.INTEGER_FIELDS) or (
                    fields.get("request_time") is not None and not NUM.match(fields["request_time"])):
                reason = "invalid_field"
            else:
                ts = event_time(fields.get("timestamp"))
        if reason is None and ts is not None and abs((received - ts).total_seconds()) > 300:
            reason = "stale_timestamp"
        out[line_id] = [reason, fields]
        if reason is None:
            passed.append((received, line_id, (fields or {}).get("nonce") if source != "text" else None))
    for received, line_id, nonce in sorted(passed):
        if nonce:
            if nonce in seen:
                out[line_id][0] = "replayed_nonce"
            seen.add(nonce)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_screening_matches_python_model(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "log_lines.parquet")
    lines = spark.read.parquet(path)
    rows = [(r.line_id, r.source, r.received_at, r.value) for r in lines.collect()]
    want = model(rows)
    screened = ing.screen_lines(lines, KEY)
    got = {r.line_id: r.reject_reason for r in screened.select("line_id", "reject_reason").collect()}
    diff = {k: (got[k], want[k][0]) for k in want if got[k] != want[k][0]}
    assert not diff, list(diff.items())[:5]
    accepted = {r.line_id: r for r in ing.accepted_requests(screened).collect()}
    for line_id, r in accepted.items():
        fields = want[line_id][1]
        if fields is None:
            continue
        addr = fields.get("remote_addr")
        assert r.remote_addr == (canonical_address(addr)[0] if addr is not None else "0.0.0.0")
        status = fields.get("status_code") if fields.get("status_code") is not None else fields.get("status")
        assert r.status_code == (int(status) if status is not None else 0)
