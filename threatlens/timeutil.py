"""Instants and half-open time windows as Column predicates."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_instant(value) -> datetime:
    """Parse an instant given as text or datetime; naive values are UTC."""
    if isinstance(value, datetime):
        dt = value
    else:
        text = str(value).strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def lit_ts(value) -> Column:
    """A timestamp literal for an instant, so Catalyst folds it and Parquet can prune on it."""
    return F.lit(to_instant(value))


def shift(value, seconds: float) -> datetime:
    return to_instant(value) + timedelta(seconds=seconds)


def in_window(col: str | Column, as_of, seconds: float) -> Column:
    """``as_of - seconds <= col < as_of``."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= lit_ts(shift(as_of, -seconds))) & (c < lit_ts(as_of))


def in_range(col: str | Column, start, end) -> Column:
    """``start <= col < end``; either bound may be None."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= lit_ts(start))
    if end is not None:
        cond = cond & (c < lit_ts(end))
    return cond


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def slice_range(df, col: str, start, end, partition_col: str = "dt"):
    """Rows with ``start <= col < end``.

    Fact tables stored by ``write_facts`` carry a ``dt`` partition column
    holding the UTC date of their event time; for the event-time column the
    matching date bounds are added as well, so the scan skips whole date
    partitions instead of reading every file.
    """
    cond = in_range(col, start, end)
    if col == "timestamp" and partition_col in df.columns:
        if start is not None:
            cond = cond & (F.col(partition_col) >= F.lit(to_instant(start).date()))
        if end is not None:
            cond = cond & (F.col(partition_col) <= F.lit(to_instant(end).date()))
    return df.filter(cond)


def slice_window(df, col: str, as_of, seconds: float):
    """Rows with ``as_of - seconds <= col < as_of``, pruning date partitions when present."""
    return slice_range(df, col, shift(as_of, -seconds), as_of)
