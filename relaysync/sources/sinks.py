"""Writing targets.

Parquet files cannot be updated in place, so every job computes a target's new
contents and writes them to a folder of their own (named by run or batch), and
readers switch to the new folder only once it is complete.  Nothing here
deletes or overwrites a folder a plan may still be reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows per output file, so a hot partition value is split into
# several files instead of one huge one.
MAX_RECORDS_PER_FILE = 5_000_000


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet; ``mode`` is ``errorifexists``, ``append`` or ``overwrite``.

    With ``partition_by``, rows of one partition value come together, so that it gets
    few files.  Adaptive execution splits a large value over as many tasks as its size
    asks for, and lets one task write many small ones.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read a folder written from ``df`` with ``df``'s schema and column order."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; empty if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` (full refresh) and return it read back."""
    write_table(df, path, "overwrite", partition_by)
    return read_back(df, path)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``df``'s rows to the table at ``path``; earlier rows are never rewritten."""
    write_table(df, path, "append", partition_by)
    return read_back(df, path)


def write_new(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a folder that must not exist yet and return it read back."""
    write_table(df, path, "errorifexists", partition_by)
    return read_back(df, path)


def clustered_write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    mode: str = "errorifexists",
) -> DataFrame:
    """Lay a table out for lookups on ``partition_by`` then ``sort_by``.

    Range partitioning on (partition columns, sort columns) spreads even a
    partition value holding a large share of the rows over several tasks; each
    task sorts its rows, so every file is ordered by ``sort_by``.  Content is
    unchanged: reading the folder back gives the same multiset of rows.
    """
    keys = [*partition_by, *sort_by]
    laid = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    w = laid.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    w.partitionBy(*partition_by).parquet(path)
    return read_back(df, path)
