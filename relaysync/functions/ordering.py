"""Pick one row per key by a column-by-column ordering, as an aggregate.

``max(struct(...))`` compares field by field with NULL below any value and
strings in binary order; it runs as a partial (map-side) aggregate followed by
one shuffle on the key, so no group is ever collected into a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greatest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest in ``order``, then in the other columns.

    Ties on ``order`` are broken by the remaining columns, so exact repeats
    collapse and the result never depends on arrival order.
    """
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_best"))
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )
