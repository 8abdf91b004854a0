"""Manifest-driven extracts.

A manifest is an ordered list of entries, one per replicated table, with string
keys: ``active``, ``table``, ``fields`` (``*`` or a column list, bare or
table-qualified), ``join`` (SQL join clause), ``filter`` (a Spark SQL predicate
in which ``DATE()`` stands for the batch's local date), ``order`` and ``limit``,
and two policy comments.  Entries are trusted configuration: their clauses run
as Spark SQL with the job's rights.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DATE_TOKEN = re.compile(r"\bDATE\(\s*\)", re.IGNORECASE)


@dataclass(frozen=True)
class ManifestEntry:
    table: str
    active: str = "true"
    fields: str = "*"
    join: str = ""
    filter: str = ""
    recursive_date_field: str = ""
    order: str = ""
    limit: str = ""
    comment1: str = ""
    comment2: str = ""
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def is_active(self) -> bool:
        return self.active.strip().lower() == "true"

    @classmethod
    def from_dict(cls, d: Mapping[str, str]) -> "ManifestEntry":
        known = {
            "table": "table", "active": "active", "fields": "fields", "join": "join",
            "filter": "filter", "recursiveDateField": "recursive_date_field", "order": "order",
            "limit": "limit", "comment1": "comment1", "comment2": "comment2",
        }
        kw = {known[k]: ("" if v is None else str(v)) for k, v in d.items() if k in known}
        return cls(**kw, extra={k: v for k, v in d.items() if k not in known})


def load_manifest(text: str) -> list[ManifestEntry]:
    """Parse a JSON manifest (an array of entries)."""
    return [ManifestEntry.from_dict(d) for d in json.loads(text)]


def bind_date(clause: str, as_of) -> str:
    """Replace ``DATE()`` with the batch's local date as a date literal."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return DATE_TOKEN.sub(f"DATE'{d.isoformat()}'", clause)


def parse_fields(fields: str, table: str) -> list[str] | None:
    """Column names of a field list, qualifiers and padding removed; None for ``*``."""
    text = (fields or "").strip()
    if text in ("", "*"):
        return None
    names = []
    for part in text.split(","):
        name = part.strip()
        if "." in name:
            qual, _, col = name.rpartition(".")
            if qual.strip().strip("`").lower() != table.lower():
                raise ValueError(f"field {name!r} is qualified by another table than {table!r}")
            name = col.strip()
        names.append(name.strip("`"))
    return names


def extract_fields(df: DataFrame, table: str, fields: str) -> DataFrame:
    """Keep all columns (``*``) or the listed ones, in list order."""
    names = parse_fields(fields, table)
    return df if names is None else df.select(*[F.col(f"`{n}`") for n in names])


def extract_rolling_window(df: DataFrame, clause: str, as_of) -> DataFrame:
    """Apply an entry's filter with ``DATE()`` bound to ``as_of`` (pushed to the scan)."""
    if not clause or not clause.strip():
        return df
    return df.where(F.expr(bind_date(clause, as_of)))


SORT_ITEM = re.compile(
    r"^(?P<expr>.+?)(?:\s+(?P<dir>ASC|DESC))?(?:\s+NULLS\s+(?P<nulls>FIRST|LAST))?$", re.IGNORECASE
)


def sort_keys(order: str) -> list:
    """Sort columns of an ORDER BY list such as ``total DESC NULLS LAST, check_id``."""
    keys = []
    for item in [p.strip() for p in (order or "").split(",") if p.strip()]:
        m = SORT_ITEM.match(item)
        col = F.expr(m.group("expr"))
        desc = (m.group("dir") or "ASC").upper() == "DESC"
        nulls = (m.group("nulls") or ("LAST" if desc else "FIRST")).upper()
        if desc:
            keys.append(col.desc_nulls_last() if nulls == "LAST" else col.desc_nulls_first())
        else:
            keys.append(col.asc_nulls_last() if nulls == "LAST" else col.asc_nulls_first())
    return keys


def cap_rows(df: DataFrame, order: str, limit: str) -> DataFrame:
    """Optional sort and row cap; a cap needs a sort so that the rows kept are defined."""
    keys, limit = sort_keys(order), (limit or "").strip()
    if limit and not keys:
        raise ValueError("a row limit needs an order")
    ordered = df.orderBy(*keys) if keys else df
    return ordered.limit(int(limit)) if limit else ordered


def extract_order_limit(df: DataFrame, order: str, limit: str) -> DataFrame:
    """Sort and cap as :func:`cap_rows`; capped rows get their ``rank`` in sort order.

    The cap runs as a top-k: each task keeps its best ``limit`` rows, then one merge.
    """
    top = cap_rows(df, order, limit)
    if not (limit or "").strip():
        return top
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*sort_keys(order))).cast("int"))


JOINED_TABLE = re.compile(r"(?:INNER\s+)?JOIN\s+(\w+)\s+ON\s+(.+?)(?=\s(?:INNER\s+)?JOIN\s|$)\s*", re.IGNORECASE | re.DOTALL)


def extract_join(reader: Callable[[str], DataFrame], entry: ManifestEntry, as_of) -> DataFrame:
    """Rows of the entry's table that join to rows of other tables which pass the filter.

    Each row comes once, however many joined rows pass, and its repeats stay: the joined
    tables only decide.  The join clause is one or more ``JOIN <table> ON <condition>``.
    One joined table makes a semi join.  With several, which can depend on each other, the
    different rows that pass are found first.
    """
    clause = entry.join.strip()
    joined = JOINED_TABLE.findall(clause)
    if not joined or JOINED_TABLE.sub("", clause):
        raise ValueError(f"can't read the join of {entry.table!r}: {entry.join!r}")
    sql = lambda text: "(" + bind_date(text, as_of).replace("{", "{{").replace("}", "}}") + ")"
    passes = sql(entry.filter.strip() or "true")
    rows = reader(entry.table)
    tables = {"own": rows} | {f"t{i}": reader(name) for i, (name, _) in enumerate(joined)}
    parts = [f"JOIN {{t{i}}} AS {name} ON {sql(condition)}" for i, (name, condition) in enumerate(joined)]
    select = f"{entry.table}.* FROM {{own}} AS {entry.table}"
    run = rows.sparkSession.sql
    if len(parts) == 1:
        return run(f"SELECT {select} LEFT SEMI {parts[0]} AND {passes}", **tables)
    found = run(f"SELECT DISTINCT {select} {' '.join(parts)} WHERE {passes}", **tables).alias("found")
    same = [F.col(f"own.`{c}`").eqNullSafe(F.col(f"found.`{c}`")) for c in rows.columns]
    return rows.alias("own").join(found, reduce(Column.__and__, same), "left_semi")


def run_entry(reader: Callable[[str], DataFrame], entry: ManifestEntry, as_of) -> DataFrame:
    """Join and filter, sort and cap, then project one table, all as its entry says."""
    if entry.join.strip():
        rows = extract_join(reader, entry, as_of)
    else:
        rows = extract_rolling_window(reader(entry.table), entry.filter, as_of)
    return extract_fields(cap_rows(rows, entry.order, entry.limit), entry.table, entry.fields)


def manifest_extract(
    reader: Callable[[str], DataFrame], manifest: list[ManifestEntry], as_of
) -> list[tuple[ManifestEntry, DataFrame]]:
    """Every active entry with its extract (``active`` compares without case); the rest is skipped."""
    return [(e, run_entry(reader, e, as_of)) for e in manifest if e.is_active]
