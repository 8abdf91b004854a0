"""End-to-end sync runs: every requested batch validated, its tables purged by the
policies the batch names, its rows loaded, sync state advanced, reports refreshed.

Batches apply when an initial request for them validated with a known local
date.  Each delivered table follows the policy its batch gives it under the
table's replicated name: ``full`` empties the service's target first,
``window`` purges the last N days, ``years`` / ``months`` purge periods, and
anything else only loads.  Keyed tables are upserted, keyless ones appended.
Targets are written per table, one folder per service, before the new sync
state; reports run last, through callbacks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaysync.functions.policy import day_count, refresh_policy_expr
from relaysync.operators import clock, control, replay
from relaysync.plans import reports
from relaysync.plans.refresh import PRODUCT_ORDER
from relaysync.session import materialize, new_run_dir
from relaysync.sources import sinks
from relaysync.sources.tables import read_table, table_path

# Delivered table and the replicated-table name batches use for its policy.
POLICY_NAMES = {
    "products": "PRODUCT_MASTER",
    "check_headers": "TICKETS",
    "check_lines": "TICKET_ITEMS",
    "stock_balances": "STOCK_BALANCES",
}

# Columns whose dates a window purge looks at.
DATES = {"products": ["created_at", "modified_at"], "check_headers": ["opened_at", "modified_at"]}

ReportFn = Callable[[SparkSession, str], DataFrame]

# Reports refreshed after a batch's final phase; each returns rows with service_id.
DEFAULT_REPORTS: dict[str, ReportFn] = {
    "daily_sales": reports.daily_sales_by_service,
    "previous_business_day_sales": reports.previous_business_day_sales,
}


def request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    batches = read_table(spark, base, "sync_batches")
    zones = clock.service_zones(read_table(spark, base, "services"), read_table(spark, base, "service_stores"))
    return control.request_outcomes(
        read_table(spark, base, "sync_requests"), batches, clock.batch_local_time(batches, zones)
    )


def table_batches(spark: SparkSession, base: str, outcomes: DataFrame) -> DataFrame:
    """Batches that run, one row per (batch, policy name): ``sync_id, _key, service_id,
    local_ts, local_date, table, policy, _days``.  A table that a batch doesn't name
    has the policy ``none``: its rows load and nothing is purged."""
    valid = clock.valid_batches(
        read_table(spark, base, "sync_batches"),
        read_table(spark, base, "services"),
        read_table(spark, base, "service_stores"),
    )
    started = outcomes.where((F.col("phase") == "initial") & (F.col("status") == "ok")).select("sync_id").distinct()
    running = valid.join(started, "sync_id", "left_semi")
    bt = read_table(spark, base, "batch_tables")
    first_rule = bt.groupBy("sync_id", F.upper(F.trim("table_name")).alias("table")).agg(
        F.min(F.struct("rid", "comment1", "comment2")).alias("_r")
    )
    rules = first_rule.select(
        "sync_id",
        "table",
        refresh_policy_expr("_r.comment1", "_r.comment2").alias("policy"),
        day_count("_r.comment1").alias("_n"),
    )
    tables = F.explode(F.array(*map(F.lit, POLICY_NAMES.values()))).alias("table")
    tb = (
        running.select("*", tables)
        .join(rules, ["sync_id", "table"], "left")
        .withColumn("policy", F.coalesce("policy", F.lit("none")))
        .withColumn("_days", F.when(F.col("policy") == "window", F.col("_n")).otherwise(F.lit(0)))
        .drop("_n")
    )
    return materialize(tb)


def _with_live(tb: DataFrame) -> DataFrame:
    """Add ``live``: false for batches before their service's last full refresh of the
    table, which empties the target."""
    last_full = tb.where(F.col("policy") == "full").groupBy("_key", "table").agg(F.max("sync_id").alias("_full"))
    return (
        tb.join(last_full, ["_key", "table"], "left")
        .withColumn("live", F.col("_full").isNull() | (F.col("sync_id") >= F.col("_full")))
        .drop("_full")
    )


def clip_windows(batches: DataFrame, earliest: dt.date | None) -> DataFrame:
    """Shorten windows to the dates that rows have, as a replay lists each date of a window.

    A window keeps at least its last two dates, so that it stays one."""
    reach = F.greatest(F.datediff("local_date", F.lit(earliest)), F.lit(1)) if earliest else F.lit(1)
    return batches.withColumn("_days", F.least("_days", F.when(F.col("_days") > 0, reach)))


def earliest_date(tables: Sequence[tuple[DataFrame, Sequence[str]]]) -> dt.date | None:
    """The first date in any of the tables' columns."""
    found = [df.select(F.least(*[F.to_date(F.min(c)) for c in columns], F.lit(None).cast("date"))).first()[0] for df, columns in tables]
    return min((d for d in found if d), default=None)


def apply_requested_batches(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Final per-service target of every delivered table after all requested batches."""
    return replay_tables(spark, base, table_batches(spark, base, request_outcomes(spark, base)))


def replay_tables(spark: SparkSession, base: str, batches: DataFrame) -> dict[str, DataFrame]:
    """Per-service target of every delivered table after ``batches`` (lazy plans), whose
    columns are those of :func:`table_batches`."""
    dated = [(read_table(spark, base, t), c) for t, c in DATES.items()]
    tb = _with_live(clip_windows(batches, earliest_date(dated)))

    def of(table: str) -> DataFrame:
        return tb.where((F.col("table") == POLICY_NAMES[table]) & F.col("live"))

    # Headers of before a full refresh had their lines purged while they were there.
    parents = tb.where(F.col("table") == POLICY_NAMES["check_headers"])
    order = [c for c in PRODUCT_ORDER if c not in ("sync_id", "service_id")]
    products = replay.replay_window_upsert(
        of("products"), read_table(spark, base, "products"), ["product_id"],
        ["created_at", "modified_at"], "_days", order,
    )
    headers_in = read_table(spark, base, "check_headers")
    headers = replay.replay_window_upsert(
        of("check_headers"), headers_in, ["check_id"], ["opened_at", "modified_at"], "_days"
    )
    lines = replay.replay_child_purge_append(
        of("check_lines"), headers_in, read_table(spark, base, "check_lines"), "check_id",
        ["opened_at", "modified_at"], "_days", parent_batches=parents, parent_days="_days",
        parent_resets=parents.where(F.col("policy") == "full"),
    )
    stock = replay.replay_period_append(
        of("stock_balances"), read_table(spark, base, "stock_balances"), "ano", "mes", policy="policy"
    )
    return {"products": products, "check_headers": headers, "check_lines": lines, "stock_balances": stock}


def refresh_reports(
    spark: SparkSession, base: str, outcomes: DataFrame, run: str, callbacks: dict[str, ReportFn] | None = None
) -> DataFrame:
    """Run each report callback for the services whose final phase succeeded.

    Returns ``service_id, report, last_sync_id, rows``: the refreshed rows per
    service and report, written below ``run``.
    """
    callbacks = DEFAULT_REPORTS if callbacks is None else callbacks
    registered = read_table(spark, base, "services")
    done = (
        outcomes.where((F.col("phase") == "final") & (F.col("status") == "ok"))
        .groupBy("_key")
        .agg(F.max("sync_id").alias("last_sync_id"))
    )
    services = registered.select("service_id", F.lower(F.rtrim("service_id")).alias("_key"))
    refreshed = services.join(done, "_key")
    parts = []
    for name, fn in callbacks.items():
        rows = fn(spark, base).join(refreshed.select("service_id"), "service_id", "left_semi")
        written = sinks.write_new(rows, f"{run}/reports/{name}")
        counts = written.groupBy("service_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            refreshed.join(counts, "service_id", "left").select(
                "service_id", F.lit(name).alias("report"), "last_sync_id",
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_refresh_callbacks(spark: SparkSession, base: str) -> DataFrame:
    """After each service's final phase, refresh its reports through the callbacks."""
    return refresh_reports(spark, base, request_outcomes(spark, base), new_run_dir(spark, "reports"))


def sync_batch_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """Run all requested batches end to end; returns rows per service and table.

    Order of writes: the audit log of both phases, every table's targets, then
    the new sync state, then the reports, which read these targets and this state.
    A failed run leaves the previous state in place, and a rerun starts from the
    same inputs.
    """
    run = new_run_dir(spark, "sync_run")
    outcomes = request_outcomes(spark, base)
    log = outcomes.select(
        "request_id", "phase", "service_id", "sync_id",
        control.audit_message().alias("message"), F.col("requested_utc").alias("logged_at"),
    )
    sinks.append(log, f"{run}/log", ["phase"])
    summaries = []
    for table, target in apply_requested_batches(spark, base).items():
        written = sinks.write_new(target, table_path(run, table), ["target_service"])
        summaries.append(
            written.groupBy(F.col("target_service").alias("service_id")).agg(
                F.count(F.lit(1)).alias("rows"), F.max("sync_id").alias("newest_sync_id")
            ).withColumn("table_name", F.lit(table))
        )
    services = read_table(spark, base, "services")
    state = control.advance_sync_state(services, outcomes.where(F.col("phase") == "final"))
    sinks.write_new(state, table_path(run, "services"))
    sinks.write_new(refresh_reports(spark, run, outcomes, run), f"{run}/report_runs")
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out.select("service_id", "table_name", "rows", "newest_sync_id")
