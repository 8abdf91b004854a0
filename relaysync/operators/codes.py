"""Code equivalences: label codes through the equivalence table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_labels(code_map: DataFrame, code_type: str, strip_both: bool = False) -> DataFrame:
    """``_code, eq1, eq2, order1``: one row per normalised code of ``code_type``.

    Codes compare upper-cased with trailing (or, with ``strip_both``, surrounding)
    spaces removed; when several rows share a normalised code, the one whose
    code is smallest in binary order is used.
    """
    strip = F.trim if strip_both else F.rtrim
    m = code_map.where(F.col("code_type") == F.lit(code_type)).where(F.col("code").isNotNull())
    return (
        m.groupBy(F.upper(strip(F.col("code"))).alias("_code"))
        .agg(F.min(F.struct("code", "eq1", "eq2", "order1")).alias("_c"))
        .select("_code", F.col("_c.eq1").alias("eq1"), F.col("_c.eq2").alias("eq2"), F.col("_c.order1").alias("order1"))
    )


def map_codes(df: DataFrame, code_col: str, code_map: DataFrame, code_type: str) -> DataFrame:
    """Add ``eq1, eq2, order1`` for ``code_col``; unmapped and NULL codes keep NULL labels."""
    labels = code_labels(code_map, code_type)
    return (
        df.withColumn("_code", F.upper(F.rtrim(F.col(code_col))))
        .join(labels, "_code", "left")
        .drop("_code")
    )
