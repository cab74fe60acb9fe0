"""Comparison helpers: order-free equality of Spark rows and SQL rows."""

from __future__ import annotations

import datetime as dt
import math


def norm_value(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm_value(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm_value(x) for x in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(got: list[tuple], want: list[tuple]):
    if got != want:
        g, w = set(got), set(want)
        raise AssertionError(f"{len(got)} rows vs {len(want)}; only got: {list(g - w)[:3]}; only wanted: {list(w - g)[:3]}")
