"""Builders for small made-up inputs."""

from __future__ import annotations

import datetime as dt

from incentives.schema import MESSAGES, ORDER_ENTRIES

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An instant from 'YYYY-MM-DD HH:MM[:SS]' in UTC (naive UTC, as the session runs in UTC)."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt)


def messages(spark, values, at="2024-01-01 12:00", partition=0, start=0):
    """One topic record per value (text or bytes or None), consecutive offsets."""
    rows = []
    for i, v in enumerate(values):
        when = v[1] if isinstance(v, tuple) else at
        raw = v[0] if isinstance(v, tuple) else v
        data = raw.encode("utf-8") if isinstance(raw, str) else raw
        rows.append((bytearray(data) if data is not None else None, ts(when), "call-entries", partition,
                     start + i, 0))
    return spark.createDataFrame(rows, MESSAGES)


def entries(spark, forms):
    """Order forms from dicts of raw fields; entry_id and EventTime default."""
    rows = []
    for i, f in enumerate(forms):
        row = {"entry_id": i + 1, "EventTime": ts("2024-01-01 12:00")}
        row.update(f)
        if isinstance(row["EventTime"], str):
            row["EventTime"] = ts(row["EventTime"])
        rows.append(tuple(row.get(c) for c in ORDER_ENTRIES.fieldNames()))
    return spark.createDataFrame(rows, ORDER_ENTRIES)
