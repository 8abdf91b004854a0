"""Purges: each returns the rows that survive.

SQL ``DELETE`` keeps rows whose predicate is NULL, so every purge filters on
``NOT coalesce(predicate, false)``; a NULL date never matches a window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def window_hit(date_cols: Sequence[str], as_of, days: int) -> Column:
    """True when the date of any of ``date_cols`` lies in ``[as_of - days, as_of]``."""
    if days is None or days <= 0:
        return F.lit(False)
    hi = _as_date(as_of)
    lo = hi - dt.timedelta(days=int(days))
    hit = F.lit(False)
    for c in date_cols:
        d = F.to_date(F.col(c))
        hit = hit | F.coalesce(d.between(F.lit(lo), F.lit(hi)), F.lit(False))
    return hit


def purge_window(df: DataFrame, date_cols: Sequence[str], as_of, days: int) -> DataFrame:
    """Remove rows created or modified in the last ``days`` days up to ``as_of``."""
    return df.where(~window_hit(date_cols, as_of, days))


def years_hit(year_col: str, as_of) -> Column:
    return F.coalesce(F.col(year_col) >= F.lit(_as_date(as_of).year - 1), F.lit(False))


def purge_years(df: DataFrame, year_col: str, as_of) -> DataFrame:
    """Policy 'last year + ytd': remove the previous year and every later one."""
    return df.where(~years_hit(year_col, as_of))


def months_hit(year_col: str, month_col: str, as_of, cross_year: bool = True) -> Column:
    d = _as_date(as_of)
    if cross_year:
        idx = F.col(year_col) * 12 + F.col(month_col)
        cur = d.year * 12 + d.month
        hit = idx.isin(cur, cur - 1)
    else:
        hit = (F.col(year_col) == d.year) & F.col(month_col).isin(d.month, d.month - 1)
    return F.coalesce(hit, F.lit(False))


def purge_months(df: DataFrame, year_col: str, month_col: str, as_of, cross_year: bool = True) -> DataFrame:
    """Policy 'last month + mtd': remove the month of ``as_of`` and the one before.

    With ``cross_year=False`` January only removes January, as a plain
    "same year, month or month - 1" test would.
    """
    return df.where(~months_hit(year_col, month_col, as_of, cross_year))


def purge_children(
    child: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    date_cols: Sequence[str],
    as_of,
    days: int,
) -> DataFrame:
    """Remove child rows whose parent (any version) falls in the window; orphans stay.

    Judge on the parent as it was before its own purge: pass the pre-batch parent.
    """
    hit_parents = parent.where(window_hit(date_cols, as_of, days)).select(*keys)
    return child.join(hit_parents, list(keys), "left_anti")
