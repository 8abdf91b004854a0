"""Multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from relaysync.sources.tables import SCHEMAS


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f") if v == v.to_integral_value() or True else v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("n", format(decimal.Decimal(v).normalize(), "f"))
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return v


def _fix_decimal_text(t):
    kind, text = t
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return (kind, text if text not in ("-0", "") else "0")


def norm_row(row) -> tuple:
    out = []
    for v in row:
        n = _norm(v)
        if isinstance(n, tuple) and n and n[0] == "n":
            n = _fix_decimal_text(n)
        if isinstance(n, tuple) and n and n[0] == "f":
            n = ("n", format(decimal.Decimal(repr(n[1])).normalize(), "f"))
            n = _fix_decimal_text(n)
        out.append(n)
    return tuple(out)


def duck(base: str, sql: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def compare(spark_df, base: str, sql: str, float_digits: int = 9):
    cols, expected = duck(base, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    e = Counter(norm_row(r) for r in expected)
    g = Counter(norm_row(tuple(r)) for r in got)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(expected)} expected, {len(got)} got; missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
    )
