"""Loads: full refresh, keyless append, keyed upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from relaysync.functions.ordering import greatest_row


def full_refresh(delta: DataFrame) -> DataFrame:
    """Policy -1: the new contents are exactly the batch; the old target is never read."""
    return delta


def append_load(target: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Keyless load: every batch row is added, repeats kept."""
    return delta if target is None else target.unionByName(delta)


def keyed_upsert(
    target: DataFrame | None, delta: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """A batch row replaces the target row with the same key; within the batch the
    greatest row in ``order_by`` (then the other columns) wins."""
    newest = greatest_row(delta, keys, order_by)
    if target is None:
        return newest
    kept = target.join(newest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(newest)


def latest_version(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Current version per key of a history holding many batches."""
    return greatest_row(df, keys, order_by)
