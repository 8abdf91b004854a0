"""Data-quality audits: key violations, exact repeats, orphans, quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_audit(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values a primary key would refuse: repeated (counting exact repeats) or NULL.

    ``rows`` counts rows, ``distinct_rows`` different rows (NULL equal to NULL).
    Two aggregations: exact rows collapse first (map-side combined), then per key.
    """
    keys = list(keys)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    return per_key.where(null_part | (F.col("rows") > 1)).select(
        *keys,
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.when(null_part, F.lit("null")).otherwise(F.lit("duplicate")).alias("reason"),
    )


def repeat_counts(df: DataFrame, name: str) -> DataFrame:
    """``table_name, rows, distinct_rows, extra_copies`` for one table."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
    )


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose key has no parent row."""
    return child.join(parent.select(*keys), list(keys), "left_anti")


def quarantine_lines(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split check lines into (clean, quarantined-with-reason).

    Reasons, first that applies: no_product, no_qty, no_date, orphan.
    """
    has_header = headers.select("check_id").distinct().withColumn("_has", F.lit(True))
    j = lines.join(has_header, "check_id", "left")
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("no_product"))
        .when(F.col("qty").isNull(), F.lit("no_qty"))
        .when(F.col("business_date").isNull(), F.lit("no_date"))
        .when(F.col("_has").isNull(), F.lit("orphan"))
    )
    tagged = j.withColumn("reason", reason).select(*lines.columns, "reason")
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())
