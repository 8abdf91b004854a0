"""Ordered per-key computations that stay parallel when one key is hot.

A window partitioned by a key puts the whole key in one task.  These helpers
split each key's sequence into blocks of ``block`` consecutive order values,
work inside (key, block) partitions, and carry values across block edges
through a per-block summary, which has one row per (key, block).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def _blocked(df: DataFrame, order_col: str, block: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))


def prefix_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, values: Sequence[str], block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Add ``_n_before`` and, per value ``v``, ``_s_v`` and ``_q_v``: count, sum and sum of
    squares over the key's rows strictly earlier in ``order_col`` (unique per key)."""
    keys = list(keys)
    b = _blocked(df, order_col, block)
    aggs = [F.count(F.lit(1)).alias("_bn")]
    for v in values:
        aggs += [F.sum(F.col(v)).alias(f"_bs_{v}"), F.sum(F.col(v) * F.col(v)).alias(f"_bq_{v}")]
    per_block = b.groupBy(*keys, "_blk").agg(*aggs)
    earlier_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *keys,
        "_blk",
        F.coalesce(F.sum("_bn").over(earlier_blocks), F.lit(0)).alias("_on"),
        *[F.coalesce(F.sum(f"_bs_{v}").over(earlier_blocks), F.lit(0)).alias(f"_os_{v}") for v in values],
        *[F.coalesce(F.sum(f"_bq_{v}").over(earlier_blocks), F.lit(0)).alias(f"_oq_{v}") for v in values],
    )
    inside = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    j = b.join(offsets, [*keys, "_blk"])
    return j.select(
        *df.columns,
        (F.col("_on") + F.count(F.lit(1)).over(inside)).alias("_n_before"),
        *[(F.col(f"_os_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(f"_s_{v}") for v in values],
        *[(F.col(f"_oq_{v}") + F.coalesce(F.sum(F.col(v) * F.col(v)).over(inside), F.lit(0))).alias(f"_q_{v}") for v in values],
    )


def running_totals(df: DataFrame, keys: Sequence[str], order_col: str, block_col: str, values: Sequence[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over the key's rows up to this one in ``order_col`` (unique per key).

    ``block_col`` must rise with ``order_col``; each block is summed in a task of its own.
    """
    blocks = [*keys, block_col]
    earlier = Window.partitionBy(*keys).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    ahead = df.groupBy(*blocks).agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    ahead = ahead.select(*blocks, *[F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_ahead_{v}") for v in values])
    inside = Window.partitionBy(*blocks).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {v: F.col(f"_ahead_{v}") + F.sum(v).over(inside) for v in values}
    return df.join(ahead, blocks).select(*[totals[c].alias(c) if c in totals else c for c in df.columns])


def previous_row(
    df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str], block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Add ``_has_prev`` and ``_prev_<c>`` for each of ``cols``: the key's previous row
    in ``order_col`` order (unique per key)."""
    keys = list(keys)
    b = _blocked(df, order_col, block)
    packed = F.struct(F.col(order_col).alias("_o"), *[F.col(c).alias(c) for c in cols])
    last = b.groupBy(*keys, "_blk").agg(F.max(packed).alias("_last"))
    blocks = Window.partitionBy(*keys).orderBy("_blk")
    carry = last.select(*keys, "_blk", F.lag("_last").over(blocks).alias("_carry"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    j = b.join(carry, [*keys, "_blk"])
    first_in_block = F.lag(order_col).over(inside).isNull()
    out = j.select(
        *df.columns,
        F.when(first_in_block, F.col("_carry").isNotNull()).otherwise(F.lit(True)).alias("_has_prev"),
        *[
            F.when(first_in_block, F.col(f"_carry.{c}")).otherwise(F.lag(c).over(inside)).alias(f"_prev_{c}")
            for c in cols
        ],
    )
    return out


def next_value(
    df: DataFrame, keys: Sequence[str], order_col: str, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Add ``_next``: the key's next ``order_col`` value (NULL for the last row)."""
    keys = list(keys)
    b = _blocked(df, order_col, block)
    first = b.groupBy(*keys, "_blk").agg(F.min(order_col).alias("_first"))
    later_blocks = Window.partitionBy(*keys).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = first.select(*keys, "_blk", F.min("_first").over(later_blocks).alias("_carry"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    j = b.join(carry, [*keys, "_blk"])
    return j.select(*df.columns, F.coalesce(F.lead(order_col).over(inside), F.col("_carry")).alias("_next"))


def as_of(
    asked: DataFrame, versions: DataFrame, keys: Sequence[str], order_col: str, value: str, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """``keys, order_col, value``: for each different (keys, order_col) of ``asked``, the
    ``value`` of the newest version that isn't above it, NULL if there is none.

    ``versions`` has one row per (keys, order_col), with ``value`` never NULL.
    """
    keys = list(keys)
    wanted = asked.select(*keys, order_col).distinct().withColumn("_asked", F.lit(True))
    b = _blocked(versions.select(*keys, order_col, value).join(wanted, [*keys, order_col], "full"), order_col, block)
    dated = F.when(F.col(value).isNotNull(), F.struct(F.col(order_col).alias("_o"), F.col(value).alias("_v")))
    last = b.groupBy(*keys, "_blk").agg(F.max_by(dated, F.when(F.col(value).isNotNull(), F.col(order_col))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*keys, "_blk", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = b.withColumn("_now", F.last(value, ignorenulls=True).over(inside)).where("_asked").join(carry, [*keys, "_blk"])
    return found.select(*keys, order_col, F.coalesce("_now", "_carry._v").alias(value))
