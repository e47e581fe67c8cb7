"""Helpers to compare a DataFrame with DuckDB SQL as multisets of rows."""

from __future__ import annotations

import decimal
import math
import string
from datetime import date

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def render(sql: str, as_of: date, **dates: date) -> str:
    values = {"as_of": as_of.isoformat(), **{k: v.isoformat() for k, v in dates.items()}}
    return string.Template(sql).substitute(values)


def assert_same(df: DataFrame, con, sql: str) -> None:
    got = rows(df.collect())
    want = rows(con.execute(sql).fetchall())
    missing = sorted(set(want) - set(got), key=repr)[:3]
    extra = sorted(set(got) - set(want), key=repr)[:3]
    assert got == want, f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
