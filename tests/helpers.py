"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime as dt
import math


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in row) for row in rows)


def assert_same_rows(got, expected):
    g, e = multiset(got), multiset(expected)
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    assert g == e, f"missing {missing}\nextra {extra}"


def rows(df):
    return [tuple(r) for r in df.collect()]
