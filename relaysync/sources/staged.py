"""Loading a batch's staged files with load history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def staged_file_load(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Rows of every staged file under ``path`` with ``_file_name`` and ``_loaded_at``.

    The schema is explicit; file name and modification time come from the
    ``_metadata`` column, so no listing happens on the driver beyond Spark's own.
    """
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("_file_name"),
        F.col("_metadata.file_modification_time").alias("_loaded_at"),
    )


def load_history(staged: DataFrame) -> DataFrame:
    """``file_name, row_count, loaded_at``: one row per staged file."""
    return staged.groupBy(F.col("_file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max(F.col("_loaded_at").cast("timestamp_ntz")).alias("loaded_at"),
    )
