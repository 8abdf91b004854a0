"""Derived datasets several reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_checks(headers: DataFrame) -> DataFrame:
    """Per check_id the version with the greatest sync_id; exact repeats count once.

    Rows of a check and batch are copies, so any of them will do, and a report
    reads only the columns it uses.
    """
    newest = Window.partitionBy("check_id").orderBy(F.desc("sync_id"))
    return headers.withColumn("_nth", F.row_number().over(newest)).where(F.col("_nth") == 1).drop("_nth")


def sale_lines(lines: DataFrame) -> DataFrame:
    """Distinct, not voided lines with a quantity, with ``amount = qty * unit_price - discount``."""
    d = lines.distinct().where(~F.col("voided") & F.col("qty").isNotNull())
    return d.withColumn("amount", F.col("qty") * F.col("unit_price") - F.col("discount"))


def money(col, scale: int = 2) -> F.Column:
    """Exact sums reported as decimal(38, scale)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal(38,{scale})")
