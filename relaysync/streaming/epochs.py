"""Result folders written from ``foreachBatch``, one epoch per micro-batch.

Every attempt to write an epoch has a folder of its own, and a row in the
``_commits`` table names the attempt that counts.  That row is written once the
data is complete, so readers never see an attempt that a crash cut short.  A
micro-batch that runs again has the same epoch id: it writes a new attempt, or
nothing if the epoch is committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaysync.sources.sinks import read_or_empty

EPOCH = "epoch"
ATTEMPT = "attempt"
COMMITS = f"{EPOCH} bigint, {ATTEMPT} string"


def commits(spark: SparkSession, path: str) -> DataFrame:
    """The attempt that counts for each epoch written below ``path``."""
    return read_or_empty(spark, f"{path}/_commits", COMMITS)


def commit(spark: SparkSession, path: str, epoch_id: int, attempt: str) -> None:
    """Make ``attempt`` the data of its epoch; one row in one file, so it is all or nothing."""
    spark.createDataFrame([(int(epoch_id), attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/_commits")


def write_epoch(df: DataFrame, path: str, epoch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as epoch ``epoch_id`` unless that epoch is committed already.

    Even then ``df`` is computed, as a stream with state fails if a micro-batch isn't.
    """
    spark = df.sparkSession
    if not commits(spark, path).where(F.col(EPOCH) == int(epoch_id)).isEmpty():
        df.write.format("noop").mode("overwrite").save()
        return
    attempt = uuid.uuid4().hex
    df.write.partitionBy(*partition_by).parquet(f"{path}/{EPOCH}={int(epoch_id)}/{ATTEMPT}=a{attempt}")
    commit(spark, path, epoch_id, f"a{attempt}")


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every committed epoch's rows with an ``epoch`` column; empty if nothing was written."""
    rows = read_or_empty(spark, path, f"{schema}, {COMMITS}")
    return rows.join(commits(spark, path), [EPOCH, ATTEMPT], "left_semi").drop(ATTEMPT)


def read_latest(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest epoch's rows (optionally the newest before ``before``), without ``epoch``."""
    known = commits(spark, path)
    if before is not None:
        known = known.where(F.col(EPOCH) < before)
    newest = known.orderBy(F.desc(EPOCH)).first()
    if newest is None:
        return spark.createDataFrame([], schema)
    return read_or_empty(spark, f"{path}/{EPOCH}={newest[EPOCH]}/{ATTEMPT}={newest[ATTEMPT]}", schema)
