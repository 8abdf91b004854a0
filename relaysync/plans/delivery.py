"""What batches delivered: loads by the keys of a key manifest, and batches traced from
their first call to their last file."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaysync.functions.ordering import greatest_row
from relaysync.operators import control
from relaysync.session import new_run_dir
from relaysync.sources import sinks
from relaysync.sources.tables import read_table

# Tables that aren't listed have no key.
KEY_MANIFEST = """[
  {"table": "PRODUCTS", "primaryKey": ["PRODUCT_ID"]},
  {"table": "CHECK_HEADERS", "primaryKey": ["CHECK_ID"]},
  {"table": "STOCK_BALANCES", "primaryKey": ["PRODUCT_ID", "WAREHOUSE", "ANO", "MES"]}
]"""
DELIVERED = ("products", "check_headers", "check_lines", "stock_balances")


def read_keys(manifest: str) -> dict[str, list[str]]:
    """Key columns by table; names compare without case."""
    return {e["table"].strip().lower(): [c.strip().lower() for c in e["primaryKey"]] for e in json.loads(manifest)}


def split_by_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that a primary key takes, and those it refuses because part of the key is NULL."""
    missing = F.lit(False)
    for c in keys:
        missing = missing | F.col(c).isNull()
    return df.where(~missing), df.where(missing)


def load_by_keys(delivered: Mapping[str, DataFrame], manifest: str, run: str) -> DataFrame:
    """Load each table below ``run``, and report per batch what was delivered, refused and is current.

    With a key, the newest batch's row replaces earlier ones; without, all rows are appended.
    Refused rows lie beside the targets in ``refused``.
    """
    keys, report = read_keys(manifest), None
    for table, rows in delivered.items():
        key = keys.get(table.lower(), [])
        taken, refused = split_by_key(rows, key)
        target = sinks.write_new(greatest_row(taken, key, ["sync_id"]) if key else taken, f"{run}/{table}")
        refused = sinks.write_new(refused, f"{run}/refused/{table}")
        counted = None
        for name, part in (("delivered", rows), ("refused", refused), ("current", target)):
            n = part.groupBy("sync_id").agg(F.count(F.lit(1)).alias("n")).withColumn("what", F.lit(name))
            counted = n if counted is None else counted.unionByName(n)
        number = lambda name: F.coalesce(F.sum(F.when(F.col("what") == name, F.col("n"))), F.lit(0)).alias(name)
        each = counted.groupBy(F.lit(table).alias("table_name"), "sync_id").agg(*map(number, ("delivered", "refused", "current")))
        report = each if report is None else report.unionByName(each)
    return report


def load_by_key_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Load every delivered table by the key manifest: upsert by key, or append."""
    delivered = {t: read_table(spark, base, t) for t in DELIVERED}
    return load_by_keys(delivered, KEY_MANIFEST, new_run_dir(spark, "loaded_by_key"))


def trace_batch_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Follow each batch through its calls and files, and list named tables without a file.

    Every path is parsed once into the numbers between its slashes, so files meet their
    batches by an equal id and only then is the service compared.
    """
    batches = read_table(spark, base, "sync_batches").distinct()
    calls = control.validate_requests(read_table(spark, base, "sync_requests"), batches).where("valid")
    at = lambda phase: F.when(F.col("phase") == phase, F.col("requested_utc"))
    calls = calls.groupBy("sync_id").agg(F.min(at("initial")).alias("started_utc"), F.max(at("final")).alias("finished_utc"))
    traced = batches.join(calls, "sync_id", "left")

    path = F.lower("file_name")
    numbers = F.array_distinct(F.regexp_extract_all(path, F.lit("/([0-9]+)(?=/)"), F.lit(1)))
    files = read_table(spark, base, "load_history").select(
        path.alias("_path"), "load_utc", F.explode(numbers).alias("_id"),
        F.upper(F.regexp_extract("file_name", "([^/.]*)[^/]*$", 1)).alias("_table"),
    )
    known = traced.select(F.col("sync_id").cast("string").alias("_id"), "sync_id", F.lower("service_id").alias("_service"), "finished_utc")
    files = files.join(known, "_id").where(F.contains("_path", "_service"))
    late = F.coalesce((F.col("load_utc") > F.col("finished_utc")).cast("bigint"), F.lit(0))
    by_table = files.groupBy("sync_id", "_table").agg(F.count(F.lit(1)).alias("files"), F.sum(late).alias("late"))
    counts = by_table.groupBy("sync_id").agg(F.sum("files").alias("files"), F.sum("late").alias("files_after_final"))

    named = read_table(spark, base, "batch_tables").select("sync_id", F.upper(F.trim("table_name")).alias("_table"))
    missing = named.where("_table != ''").distinct().join(by_table, ["sync_id", "_table"], "left_anti")
    missing = missing.groupBy("sync_id").agg(F.array_sort(F.collect_list("_table")).alias("missing_tables"))
    return traced.join(counts, "sync_id", "left").join(missing, "sync_id", "left").select(
        "sync_id", "service_id", "started_utc", "finished_utc", F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("files_after_final", F.lit(0)).alias("files_after_final"),
        F.coalesce("missing_tables", F.array().cast("array<string>")).alias("missing_tables"),
    )
