"""Number the rows of a table in sort order, however many there are.

A window without a partition brings every row into one task.  Here the sort stays
spread over tasks, each task numbers its own rows, and the number of rows in the
tasks before it is added: one value per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaysync.session import new_run_dir
from relaysync.sources import sinks

# monotonically_increasing_id holds the task's number above this bit, and the row's below.
TASK_BIT = 33


def numbered(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``df`` with the long column ``name``: 1, 2, 3... in ``order``.

    Rows that tie on all of ``order`` get different numbers in an open order.
    The sorted rows are written below the shared folder, so numbers never change
    if a task has to run again.
    """
    laid = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id())
    rows = sinks.write_new(laid, new_run_dir(df.sparkSession, "numbered"))
    rows = rows.withColumn("_task", F.shiftright("_at", TASK_BIT))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"))
    tasks = tasks.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << TASK_BIT) - 1)) + 1
    return rows.join(F.broadcast(tasks), "_task").select(*df.columns, place.alias(name))
