"""Sequential, batch-by-batch application of sync batches, for checking the set-based replay.

Deliberately naive: every batch of every service is applied in sync_id order
to an in-memory target, exactly as the refresh policies describe.
"""

from __future__ import annotations

import datetime as dt

import duckdb

from relaysync.plans.sql import all_sql
from relaysync.sources.tables import SCHEMAS


def _con(base: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def valid_batches(base: str) -> list[tuple]:
    """(service_id, sync_id, local_date) of registered batches with a local date, in sync order."""
    con = _con(base)
    con.execute(f"CREATE VIEW bl AS {all_sql()['batch_local_time']}")
    rows = con.execute(
        """SELECT service_id, sync_id, local_date FROM bl
           WHERE local_date IS NOT NULL
             AND lower(rtrim(service_id)) IN (SELECT lower(rtrim(service_id)) FROM services)
           ORDER BY sync_id"""
    ).fetchall()
    return rows


def columns(base: str, name: str) -> list[str]:
    return [d[0] for d in _con(base).execute(f"SELECT * FROM {name} LIMIT 0").description]


def table(base: str, name: str) -> list[dict]:
    res = _con(base).execute(f"SELECT * FROM {name}")
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()]


def _date(v):
    if v is None:
        return None
    return v.date() if isinstance(v, dt.datetime) else v


def _in_window(row, cols, d, days=5):
    if days <= 0:
        return False
    lo = d - dt.timedelta(days=days)
    for c in cols:
        x = _date(row[c])
        if x is not None and lo <= x <= d:
            return True
    return False


def _null_low(values):
    return tuple((v is not None, v) for v in values)


def _freeze(row, cols):
    return tuple(row[c] for c in cols)


def window_upsert(base, rows_table, key, date_cols, order):
    rows = table(base, rows_table)
    cols = columns(base, rows_table)
    by_sync = {}
    for r in rows:
        by_sync.setdefault(r["sync_id"], set()).add(_freeze(r, cols))
    targets: dict[str, dict] = {}
    for service, sync_id, d in valid_batches(base):
        tgt = targets.setdefault(service.lower().rstrip(), {})
        for k in [k for k, (svc, r) in tgt.items() if _in_window(r, date_cols, d)]:
            del tgt[k]
        best = {}
        for t in by_sync.get(sync_id, ()):
            r = dict(zip(cols, t))
            rank = _null_low([r[c] for c in order] + [r[c] for c in cols if c not in order])
            if r[key] not in best or rank > best[r[key]][0]:
                best[r[key]] = (rank, r)
        for k, (_, r) in best.items():
            tgt[k] = (service, r)
    out = []
    for tgt in targets.values():
        for service, r in tgt.values():
            out.append((service, *[r[c] for c in cols]))
    return out


def child_purge_append(base, header_days=5, line_days=5):
    headers = table(base, "check_headers")
    lines = table(base, "check_lines")
    hcols = columns(base, "check_headers")
    h_by_sync, l_by_sync = {}, {}
    for r in headers:
        h_by_sync.setdefault(r["sync_id"], set()).add(_freeze(r, hcols))
    for r in lines:
        l_by_sync.setdefault(r["sync_id"], []).append(r)
    heads: dict[str, dict] = {}
    kept: dict[str, list] = {}
    for service, sync_id, d in valid_batches(base):
        key = service.lower().rstrip()
        h = heads.setdefault(key, {})
        ls = kept.setdefault(key, [])
        hit = {c for c, r in h.items() if _in_window(r, ["opened_at", "modified_at"], d, line_days)}
        ls[:] = [(svc, r) for svc, r in ls if r["check_id"] not in hit]
        for c in [c for c, r in h.items() if _in_window(r, ["opened_at", "modified_at"], d, header_days)]:
            del h[c]
        best = {}
        for t in h_by_sync.get(sync_id, ()):
            r = dict(zip(hcols, t))
            rank = _null_low([r[c] for c in hcols])
            if r["check_id"] not in best or rank > best[r["check_id"]][0]:
                best[r["check_id"]] = (rank, r)
        for c, (_, r) in best.items():
            h[c] = r
        ls.extend((service, r) for r in l_by_sync.get(sync_id, []))
    out = []
    for ls in kept.values():
        out.extend((svc, *r.values()) for svc, r in ls)
    return out


def period_append(base):
    rows = table(base, "stock_balances")
    by_sync = {}
    for r in rows:
        by_sync.setdefault(r["sync_id"], []).append(r)
    targets: dict[str, list] = {}
    for service, sync_id, d in valid_batches(base):
        tgt = targets.setdefault(service.lower().rstrip(), [])
        prev = (d.year, d.month - 1) if d.month > 1 else (d.year - 1, 12)
        gone = {(d.year, d.month), prev}
        tgt[:] = [(s, r) for s, r in tgt if (r["ano"], r["mes"]) not in gone]
        tgt.extend((service, r) for r in by_sync.get(sync_id, []))
    out = []
    for tgt in targets.values():
        out.extend((s, *r.values()) for s, r in tgt)
    return out


def check_changes(base):
    """(service, batch, check, change, row) by comparing each service's target before and after every batch."""
    cols = columns(base, "check_headers")
    rest = [c for c in cols if c not in ("check_id", "sync_id", "service_id")]
    delivered = {}
    for r in table(base, "check_headers"):
        delivered.setdefault(r["sync_id"], {})[r["check_id"]] = r
    targets, out = {}, []
    for service, sync_id, d in valid_batches(base):
        before = targets.get(service, {})
        after = {c: r for c, r in before.items() if not _in_window(r, ["opened_at", "modified_at"], d)}
        after |= delivered.get(sync_id, {})
        targets[service] = after
        for c in before.keys() | after.keys():
            old, new = (None if side.get(c) is None else _freeze(side[c], rest) for side in (before, after))
            if old != new:
                out.append((service, sync_id, c, "added" if old is None else "changed" if new else "removed", *(new or old)))
    return out
