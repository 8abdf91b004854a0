"""Refresh-policy jobs on one batch: purges, full refresh, append, keyed upsert,
rolling-window replace, and current versions of keyed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaysync.functions.ordering import greatest_row
from relaysync.operators import load, purge, sequence
from relaysync.session import new_run_dir
from relaysync.sources import sinks
from relaysync.sources.tables import read_table

# The order that decides which product row is newest: batch first, then content.
PRODUCT_ORDER = ["sync_id", "modified_at", "created_at", "price", "name", "unit", "service_id"]
STOCK_KEY = ["product_id", "warehouse", "ano", "mes"]
STOCK_ORDER = ["sync_id", "qty_in", "qty_out", "cost", "service_id"]


def purge_window(spark: SparkSession, base: str, as_of=dt.date(2025, 6, 15), days: int = 5) -> DataFrame:
    """Product rows that survive a window purge on created_at / modified_at."""
    return purge.purge_window(read_table(spark, base, "products"), ["created_at", "modified_at"], as_of, days)


def purge_years(spark: SparkSession, base: str, as_of=dt.date(2025, 6, 15)) -> DataFrame:
    """Stock balances that survive the 'last year + ytd' purge."""
    return purge.purge_years(read_table(spark, base, "stock_balances"), "ano", as_of)


def purge_months(spark: SparkSession, base: str, as_of=dt.date(2025, 1, 10), cross_year: bool = True) -> DataFrame:
    """Stock balances that survive the 'last month + mtd' purge."""
    return purge.purge_months(read_table(spark, base, "stock_balances"), "ano", "mes", as_of, cross_year)


def purge_children(spark: SparkSession, base: str, as_of=dt.date(2025, 6, 15), days: int = 5) -> DataFrame:
    """Check lines that survive the purge of checks opened or modified in the window."""
    return purge.purge_children(
        read_table(spark, base, "check_lines"),
        read_table(spark, base, "check_headers"),
        ["check_id"],
        ["opened_at", "modified_at"],
        as_of,
        days,
    )


def full_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Replace the product target with the newest batch, rows exactly as delivered."""
    products = read_table(spark, base, "products")
    newest = products.agg(F.max("sync_id")).first()[0]
    batch = products.where(F.col("sync_id") == F.lit(newest)) if newest is not None else products.limit(0)
    return sinks.overwrite(load.full_refresh(batch), new_run_dir(spark, "full_refresh"))


def append_load(spark: SparkSession, base: str) -> DataFrame:
    """Append every batch's check lines to a keyless target; nothing is deduplicated."""
    lines = read_table(spark, base, "check_lines")
    return sinks.append(load.append_load(None, lines), new_run_dir(spark, "append_load"))


def keyed_upsert_products(spark: SparkSession, base: str) -> DataFrame:
    """Merge all product batches into a target keyed by product_id (newest batch wins)."""
    products = read_table(spark, base, "products")
    merged = load.keyed_upsert(None, products, ["product_id"], PRODUCT_ORDER)
    return sinks.write_new(merged, new_run_dir(spark, "products_target"))


def window_replace(spark: SparkSession, base: str, days: int = 5) -> DataFrame:
    """Newest check batch replaces the rolling window of the checks target, then upserts."""
    headers = read_table(spark, base, "check_headers")
    newest = headers.agg(F.max("sync_id")).first()[0]
    delta = headers.where(F.col("sync_id") == F.lit(newest))
    target = headers.where(F.col("sync_id") < F.lit(newest))
    as_of = delta.agg(F.max("business_date")).first()[0]
    kept = purge.purge_window(target, ["opened_at", "modified_at"], as_of, days) if as_of else target
    kept = kept.join(delta.select("check_id").distinct(), "check_id", "left_anti")
    result = kept.unionByName(delta.distinct())
    return sinks.write_new(result, new_run_dir(spark, "checks_target"))


def stock_balance_latest(spark: SparkSession, base: str) -> DataFrame:
    """Current stock balance per product, warehouse and period, with net quantity."""
    cur = greatest_row(read_table(spark, base, "stock_balances"), STOCK_KEY, STOCK_ORDER)
    return cur.withColumn("net_qty", (F.col("qty_in") - F.col("qty_out")).cast("decimal(19,3)"))


def product_version_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per change of a product's name, unit or price, with its batch range.

    The per-product sequence is walked in sync_id blocks (see
    ``operators.sequence``), so a product delivered by most batches is still
    spread over many tasks.
    """
    products = read_table(spark, base, "products")
    per_batch = greatest_row(
        products, ["product_id", "sync_id"], ["modified_at", "created_at", "price", "name", "unit", "service_id"]
    ).select("product_id", "sync_id", "name", "unit", "price")
    prev = sequence.previous_row(per_batch, ["product_id"], "sync_id", ["name", "unit", "price"])
    same = (
        F.col("_prev_name").eqNullSafe(F.col("name"))
        & F.col("_prev_unit").eqNullSafe(F.col("unit"))
        & F.col("_prev_price").eqNullSafe(F.col("price"))
    )
    starts = prev.where(~F.col("_has_prev") | ~same).select("product_id", "sync_id", "name", "unit", "price")
    nxt = sequence.next_value(starts, ["product_id"], "sync_id")
    return nxt.select(
        "product_id",
        F.col("sync_id").alias("valid_from_sync"),
        F.col("_next").alias("valid_to_sync"),
        "name",
        "unit",
        "price",
        F.col("_next").isNull().alias("is_current"),
    )
