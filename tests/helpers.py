"""Shared helpers for building landed rows and comparing results."""

from __future__ import annotations

import decimal
import json
from datetime import datetime, timezone

import numpy as np
import pandas as pd

from daypulse.sources import tables


def ms(text: str) -> int:
    """Epoch milliseconds of a UTC ``yyyy-MM-dd HH:mm[:ss]`` text."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return int(datetime.strptime(text, fmt).replace(tzinfo=timezone.utc).timestamp() * 1000)


def ts(text: str) -> datetime:
    return datetime.fromtimestamp(ms(text) / 1000, tz=timezone.utc)


def log_messages(spark, rows):
    """Landed log messages from ``(topic, partition, offset, kafka_time text, value)`` tuples."""
    data = [(t, p, o, ts(k), v) for t, p, o, k, v in rows]
    return spark.createDataFrame(data, tables.LOG_MESSAGES)


def startup(mid, when, seq=None, **extra):
    obj = {"type": "startup", "mid": mid, "ts": ms(when)}
    obj.update(extra)
    return json.dumps(obj)


def norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, (int, float, decimal.Decimal, np.number)) and not isinstance(v, (bool, np.bool_)):
        return "%.6f" % float(v)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).tz_localize(None).isoformat()
    if isinstance(v, dict):
        return json.dumps({k: norm_value(x) for k, x in sorted(v.items())})
    return str(v)


def normalized(df: pd.DataFrame, cols=None) -> pd.DataFrame:
    cols = cols or list(df.columns)
    out = pd.DataFrame({c: [norm_value(v) for v in df[c]] for c in cols})
    return out.sort_values(cols, na_position="first").reset_index(drop=True)


def assert_same(got: pd.DataFrame, want: pd.DataFrame):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = normalized(got), normalized(want)
    assert len(a) == len(b), (len(a), len(b))
    pd.testing.assert_frame_equal(a, b)
