"""Data-quality jobs: key audits, repeated rows, orphans, quarantine, late arrivals,
and header-versus-lines reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaysync.operators import audit, clock
from relaysync.plans.common import current_checks, sale_lines
from relaysync.session import new_run_dir
from relaysync.sources import sinks
from relaysync.sources.tables import read_table

DELIVERED_TABLES = ["sync_batches", "products", "check_headers", "check_lines", "stock_balances"]


def key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Check-line keys a primary key on (check_id, line_no) would refuse."""
    return audit.key_audit(read_table(spark, base, "check_lines"), ["check_id", "line_no"])


def duplicate_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Exact repeated rows in every delivered table."""
    parts = [audit.repeat_counts(read_table(spark, base, t), t) for t in DELIVERED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_lines(spark: SparkSession, base: str) -> DataFrame:
    """Check ids that have lines but no header, with line count and date range."""
    lines = read_table(spark, base, "check_lines")
    headers = read_table(spark, base, "check_headers").select("check_id").distinct()
    return (
        audit.orphans(lines, headers, ["check_id"])
        .groupBy("check_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
        )
    )


def quarantine_check_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that cannot be reported on, written to a side table with their reason.

    The other lines are written beside it, for the load.
    """
    clean, bad = audit.quarantine_lines(read_table(spark, base, "check_lines"), read_table(spark, base, "check_headers"))
    run = new_run_dir(spark, "lines_quarantine")
    sinks.write_new(clean, f"{run}/clean")
    return sinks.write_new(bad, f"{run}/quarantined")


def late_arrivals(spark: SparkSession, base: str, days: int = 5) -> DataFrame:
    """Checks delivered before their batch's window, which a window refresh cannot replace."""
    zones = clock.service_zones(read_table(spark, base, "services"), read_table(spark, base, "service_stores"))
    blt = clock.batch_local_time(read_table(spark, base, "sync_batches"), zones)
    batch_dates = blt.where(F.col("local_date").isNotNull()).select("sync_id", F.col("local_date").alias("batch_date"))
    h = read_table(spark, base, "check_headers").select("check_id", "sync_id", "service_id", "business_date").distinct()
    j = h.join(batch_dates, "sync_id")
    start = F.date_sub("batch_date", days)
    return j.where(F.col("business_date") < start).select(
        "check_id",
        "sync_id",
        "service_id",
        "business_date",
        "batch_date",
        F.datediff(start, "business_date").cast("int").alias("days_late"),
    )


def check_total_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Current checks whose total differs from the sum of their line amounts."""
    cur = current_checks(read_table(spark, base, "check_headers"))
    amounts = sale_lines(read_table(spark, base, "check_lines")).groupBy("check_id").agg(
        F.sum("amount").alias("_amt")
    )
    j = cur.select("check_id", "service_id", "total").join(amounts, "check_id", "left")
    amt = F.coalesce(F.col("_amt"), F.lit(0))
    rounded = F.round(amt, 2)
    return j.where(F.col("total").isNull() | (F.col("total") != rounded)).select(
        "check_id",
        "service_id",
        "total",
        amt.cast("decimal(38,4)").alias("lines_amount"),
        (F.col("total") - rounded).cast("decimal(38,2)").alias("diff"),
    )


def incomplete_runs(headers: DataFrame, lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Per service, unbroken runs of days with checks that lack lines or lines that lack their check."""
    day = F.col("business_date").alias("day")
    bare = current_checks(headers).join(lines, "check_id", "left_anti").select("service_id", day, "check_id", F.lit(True).alias("bare"))
    orphans = audit.orphans(lines, headers, ["check_id"]).where("business_date IS NOT NULL")
    orphans = orphans.select("sync_id", day, "check_id").distinct().join(batches.select("sync_id", "service_id").distinct(), "sync_id")
    found = bare.unionByName(orphans.select("service_id", "day", "check_id", F.lit(False).alias("bare")))
    # Days in a row less their number give one date for the whole run.
    nth = F.row_number().over(Window.partitionBy("service_id").orderBy("day"))
    runs = found.select("service_id", "day").distinct().withColumn("run", F.date_sub("day", nth))
    checks = found.join(runs, ["service_id", "day"]).groupBy("service_id", "run", "bare", "check_id")
    return (
        checks.agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .groupBy("service_id", "run")
        .agg(
            F.min("first").alias("from_date"), F.max("last").alias("to_date"),
            F.count_if("bare").alias("without_lines"), F.count_if(~F.col("bare")).alias("without_header"),
        )
        .drop("run")
    )


def resend_manifests(runs: DataFrame) -> DataFrame:
    """``service_id, manifest``: an extract manifest for each service that sends its runs of days again."""
    dates = F.format_string("business_date BETWEEN DATE'%s' AND DATE'%s'", F.col("from_date").cast("string"), F.col("to_date").cast("string"))
    entries = runs.select(
        "service_id", "from_date", F.explode(F.array(F.lit("check_headers"), F.lit("check_lines"))).alias("table"), dates.alias("filter")
    )
    entry = F.struct("from_date", "table", F.lit("true").alias("active"), F.lit("*").alias("fields"), "filter")
    # A service has at most one run for every other day.
    in_order = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e.dropFields("from_date"))
    return entries.groupBy("service_id").agg(F.to_json(in_order).alias("manifest"))


def plan_resends(spark: SparkSession, base: str) -> DataFrame:
    """Plan which days each service must send again, and write the manifests that ask for them."""
    names = ("check_headers", "check_lines", "sync_batches")
    folder = new_run_dir(spark, "resends")
    runs = sinks.write_new(incomplete_runs(*[read_table(spark, base, t) for t in names]), f"{folder}/runs")
    sinks.write_new(resend_manifests(runs), f"{folder}/manifests")
    return runs
