"""Intermediate tables that several later steps read, and slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from relaysync.session import new_run_dir


# Parquet measures its memory every 100 rows, far too late if a row takes megabytes.
LARGE_ROWS = {
    "parquet.block.size": 8 << 20,
    "parquet.block.size.row.check.min": 1,
    "parquet.page.size.row.check.min": 1,
}


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The rows are then computed once, keep their ids and survive lost executors.
    With ``large_rows``, tasks that write or read them hold only a few at a time.
    """
    path = new_run_dir(df.sparkSession, f"llm/{name}")
    df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``most_bytes``, so that what is made of long texts fits memory."""
    step = max(1, len(batch) * most_bytes // max(most_bytes, batch.nbytes))
    for at in range(0, len(batch), step):
        yield batch.slice(at, step)
