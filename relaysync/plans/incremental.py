"""Apply new batches to stored targets, so that a day's cost follows its new data.

A store is a folder with, for every delivered table, one target per service and
batch, the logs of both phases, and the sync state.  The state names each
service's last applied batch and the run that wrote its targets.  It is written
last, in one file, so a run that stops early changes nothing, and its batches are
applied from the same targets again.  A batch at or below the stored one is never
applied twice, which keeps tables without a key from doubling.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaysync.functions.ordering import greatest_row
from relaysync.operators import control
from relaysync.plans import end_to_end
from relaysync.plans.refresh import PRODUCT_ORDER
from relaysync.session import materialize, new_run_dir
from relaysync.sources import sinks
from relaysync.sources.tables import SCHEMAS, read_table


@dataclass(frozen=True)
class Target:
    """How a delivered table is purged and loaded: by key if it has one, else appended."""

    dates: Sequence[str] = ()
    key: str | None = None
    order: Sequence[str] = ()


TARGETS = {
    "products": Target(("created_at", "modified_at"), "product_id", PRODUCT_ORDER[1:-1]),
    "check_headers": Target(("opened_at", "modified_at"), "check_id"),
    "check_lines": Target(),
    "stock_balances": Target(),
}
STATE = "_key string, service_id string, sync_id bigint, local_ts timestamp_ntz, local_date date, run string"
# What became of a row in a batch.  A stored target is what it kept and what it loaded; the
# rows that the batch took out lie beside them, to show what it did.
KEPT, LOADED, PURGED, REPLACED = "kept", "loaded", "purged", "replaced"


def read_state(spark: SparkSession, store: str) -> DataFrame:
    """Each service's last applied batch, with the run that wrote its targets."""
    return greatest_row(sinks.read_or_empty(spark, f"{store}/state", STATE), ["_key"], ["sync_id"])


def _rows(spark: SparkSession, store: str, table: str) -> DataFrame:
    schema = f"{SCHEMAS[table]}, target_service string, _key string, batch bigint, run string, fate string"
    return sinks.read_or_empty(spark, f"{store}/{table}", schema)


def read_target(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The current target of every service: ``target_service``, ``_key`` and the table's columns."""
    current = read_state(spark, store).select("_key", "run")
    rows = _rows(spark, store, table).where(F.col("fate").isin(KEPT, LOADED))
    return rows.join(current, ["_key", "run"], "left_semi").drop("batch", "run", "fate")


def _write(df: DataFrame, store: str, table: str, run: str) -> None:
    """Write the targets of a run, a folder for each batch, and so for each service."""
    sinks.write_table(df, f"{store}/{table}/run={run}", "errorifexists", ["batch"])


def _commit(spark: SparkSession, store: str, batches: DataFrame, run: str) -> None:
    """Make the run's targets those of its batches' services."""
    newest = greatest_row(
        batches.select("_key", "sync_id", "service_id", "local_ts", "local_date").distinct(), ["_key"], ["sync_id"]
    )
    state = newest.select("_key", "service_id", "sync_id", "local_ts", "local_date", F.lit(run).alias("run"))
    state.coalesce(1).write.mode("append").parquet(f"{store}/state")


def _log(outcomes: DataFrame, batches: DataFrame, store: str) -> None:
    """Log the calls for these batches, each phase in its own folder of the same log."""
    calls = outcomes.join(batches.select("sync_id").distinct(), "sync_id", "left_semi")
    log = calls.select(
        "request_id", "phase", "service_id", "sync_id",
        control.audit_message().alias("message"), F.col("requested_utc").alias("logged_at"),
    )
    sinks.write_table(log, f"{store}/log", "append", ["phase"])


def start(spark: SparkSession, base: str, store: str, batches: DataFrame, outcomes: DataFrame) -> None:
    """Fill an empty store by replaying a history of batches in one plan per table."""
    run = uuid.uuid4().hex
    last = batches.groupBy("_key").agg(F.max("sync_id").alias("batch"))
    for table, target in end_to_end.replay_tables(spark, base, batches).items():
        keyed = target.withColumn("_key", F.lower(F.rtrim("target_service"))).join(last, "_key")
        _write(keyed.withColumn("fate", F.lit(LOADED)), store, table, run)
    _log(outcomes, batches, store)
    _commit(spark, store, batches, run)


def _in_window(dates: Sequence[str]) -> Column:
    """Whether one of the dates lies in the batch's window; NULL dates and counts never match."""
    hit = F.lit(False)
    for c in dates:
        hit = hit | F.datediff("local_date", F.to_date(c)).between(0, F.col("_days"))
    return F.coalesce((F.col("_days") > 0) & hit, F.lit(False))


def _in_periods() -> Column:
    """Whether the row's year or month is one that the batch's policy replaces."""
    months = F.year("local_date") * 12 + F.month("local_date") - F.col("ano") * 12 - F.col("mes")
    by_month = (F.col("policy") == "months") & months.between(0, 1)
    by_year = (F.col("policy") == "years") & (F.col("ano") >= F.year("local_date") - 1)
    return F.coalesce(by_month, F.lit(False)) | F.coalesce(by_year, F.lit(False))


def next_target(stored: dict[str, DataFrame], table: str, delivered: DataFrame, batches: DataFrame) -> DataFrame:
    """The rows of ``table`` after one batch per service, each with its ``fate``.

    ``stored`` are the targets before the batches, and ``batches`` has a row per service
    and table (see :func:`end_to_end.table_batches`).  Lines go with the checks of their
    window, judged on the checks before the batch; lines without a check stay.
    """
    target, columns = TARGETS[table], delivered.columns
    mine = batches.where(F.col("table") == end_to_end.POLICY_NAMES[table])
    rules = mine.select("_key", "policy", "_days", "local_date", F.col("sync_id").alias("batch"))
    new = delivered.join(mine.select("_key", F.col("service_id").alias("target_service"), "sync_id"), "sync_id")
    if target.key:
        new = greatest_row(new, ["_key", target.key], ["sync_id", *target.order])
    old = stored[table].join(rules, "_key")
    if table == "check_lines":
        checks = stored["check_headers"].join(rules, "_key")
        hit = checks.where(_in_window(TARGETS["check_headers"].dates)).select("_key", "check_id", F.lit(True).alias("_hit"))
        old = old.join(hit, ["_key", "check_id"], "left")
        purged = F.col("_hit").isNotNull()
    else:
        purged = _in_periods() if table == "stock_balances" else _in_window(target.dates)
    fate = F.when((F.col("policy") == "full") | purged, F.lit(PURGED))
    if target.key:
        again = new.select("_key", target.key, F.lit(True).alias("_again"))
        old = old.join(again, ["_key", target.key], "left")
        fate = fate.when(F.col("_again").isNotNull(), F.lit(REPLACED))
    kept = old.select("target_service", "_key", *columns, "batch", fate.otherwise(F.lit(KEPT)).alias("fate"))
    loaded = new.select("target_service", "_key", *columns, F.col("sync_id").alias("batch"), F.lit(LOADED).alias("fate"))
    return kept.unionByName(loaded)


def apply_batches(spark: SparkSession, base: str, store: str, batches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply one batch of each service to the stored targets, unless it was applied before.

    Returns a row per service and table: how many rows the target had, how many the batch
    purged, replaced and loaded, and how many it has now.
    """
    state = read_state(spark, store).select("_key", F.col("sync_id").alias("_last"))
    known = batches.join(state, "_key", "left")
    fresh = materialize(known.where(F.col("_last").isNull() | (F.col("sync_id") > F.col("_last"))).drop("_last"))
    stored = {table: read_target(spark, store, table) for table in TARGETS}
    run, reports = uuid.uuid4().hex, []
    for table in TARGETS:
        _write(next_target(stored, table, read_table(spark, base, table), fresh), store, table, run)
        written = _rows(spark, store, table).where(F.col("run") == run)
        number = lambda *fates: F.coalesce(F.sum(F.col("fate").isin(*fates).cast("bigint")), F.lit(0))
        counts = written.groupBy("_key").agg(
            number(KEPT, PURGED, REPLACED).alias("rows_before"), number(PURGED).alias("purged"),
            number(REPLACED).alias("replaced"), number(LOADED).alias("loaded"), number(KEPT, LOADED).alias("rows_after"),
        )
        services = fresh.select("_key", "service_id", F.lit(table).alias("table_name"), "sync_id").distinct()
        reports.append(services.join(counts, "_key", "left").na.fill(0).drop("_key"))
    _log(outcomes, fresh, store)
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    report = sinks.write_new(report, f"{store}/reports/{run}")
    _commit(spark, store, fresh, run)
    return report


def sync_new_batches(spark: SparkSession, base: str) -> DataFrame:
    """Apply each service's newest batch to the targets that all batches before it left.

    The store starts with the replayed history; from then on only new batches are read.
    """
    store = new_run_dir(spark, "store")
    outcomes = end_to_end.request_outcomes(spark, base)
    batches = end_to_end.table_batches(spark, base, outcomes)
    newest = batches.groupBy("_key").agg(F.max("sync_id").alias("sync_id"))
    start(spark, base, store, batches.join(newest, ["_key", "sync_id"], "left_anti"), outcomes)
    return apply_batches(spark, base, store, batches.join(newest, ["_key", "sync_id"], "left_semi"), outcomes)
