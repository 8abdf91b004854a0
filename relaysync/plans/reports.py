"""Sales and stock reports over the current version of every delivered row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaysync.functions.ordering import greatest_row
from relaysync.operators import calendar as cal
from relaysync.operators import sequence
from relaysync.operators.codes import code_labels
from relaysync.plans.common import current_checks, money, sale_lines
from relaysync.plans.refresh import STOCK_KEY, STOCK_ORDER
from relaysync.sources.tables import read_table


def _current(spark: SparkSession, base: str) -> DataFrame:
    return current_checks(read_table(spark, base, "check_headers"))


def monthly_revenue_working_days(spark: SparkSession, base: str) -> DataFrame:
    """Checks and revenue per calendar month, counted on working days only."""
    cur = _current(spark, base).withColumn("wd", cal.iso_weekday("business_date"))
    week = F.broadcast(cal.default_business_week(spark))
    kept = cur.join(week, "wd").where("business")
    g = kept.groupBy(
        F.year("business_date").cast("int").alias("y"), F.month("business_date").cast("int").alias("m")
    ).agg(F.count(F.lit(1)).alias("checks"), money(F.sum("total")).alias("revenue"))
    return g.select("y", "m", cal.month_name(F.col("m")).alias("mn"), "checks", "revenue")


def daily_sales_by_service(spark: SparkSession, base: str) -> DataFrame:
    """Checks, open checks, guests and revenue per service and business date."""
    return _current(spark, base).groupBy("service_id", "business_date").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count(F.when(F.col("closed_at").isNull(), F.lit(1))).alias("open_checks"),
        F.sum("guests").cast("bigint").alias("guests"),
        money(F.sum("total")).alias("revenue"),
    )


def previous_business_day_sales(spark: SparkSession, base: str) -> DataFrame:
    """Each service's sales on the working day before its stored sync date."""
    services = read_table(spark, base, "services")
    start, end = cal.covering_range(services, "sync_date", dt.date(2023, 1, 1), dt.date(2027, 1, 1))
    start = start - dt.timedelta(days=14)
    bcal = cal.business_calendar(cal.day_calendar(spark, start, end), cal.default_business_week(spark))
    prev = cal.calendar_broadcast(cal.last_working_day_before(bcal), (end - start).days)
    s = services.join(prev, services.sync_date == prev.t, "left").select(
        "service_id", F.col("yesterday").alias("report_date")
    )
    daily = (
        _current(spark, base)
        .groupBy("service_id", "business_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_rev"))
    )
    j = s.join(
        daily,
        (s.service_id == daily.service_id) & (s.report_date == daily.business_date),
        "left",
    )
    has = F.col("report_date").isNotNull()
    return j.select(
        s.service_id,
        "report_date",
        F.when(has, F.coalesce("_n", F.lit(0))).cast("bigint").alias("checks"),
        F.when(has, money(F.coalesce("_rev", F.lit(0)))).alias("revenue"),
    )


def hourly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Checks and revenue per service, business date and opening hour."""
    g = _current(spark, base).groupBy(
        "service_id", "business_date", F.hour("opened_at").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("checks"),
        F.sum("total").alias("_rev"),
        F.count("total").alias("_n"),
    )
    return g.select(
        "service_id",
        "business_date",
        "hour",
        "checks",
        money("_rev").alias("revenue"),
        (F.col("_rev").cast("double") / F.col("_n")).alias("avg_check"),
    )


def product_sales_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Quantity, amount and line count per product and month."""
    s = sale_lines(read_table(spark, base, "check_lines")).where(
        F.col("product_id").isNotNull() & F.col("business_date").isNotNull()
    )
    return s.groupBy(
        "product_id", F.year("business_date").cast("int").alias("y"), F.month("business_date").cast("int").alias("m")
    ).agg(
        money(F.sum("qty"), 3).alias("qty"),
        money(F.sum("amount"), 4).alias("amount"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_products_per_service(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k best-selling products of each service by amount (a top-k report)."""
    lines = sale_lines(read_table(spark, base, "check_lines")).where(F.col("product_id").isNotNull())
    owner = read_table(spark, base, "check_headers").groupBy("check_id").agg(F.min("service_id").alias("service_id"))
    per = lines.join(owner, "check_id").groupBy("service_id", "product_id").agg(F.sum("amount").alias("_amt"))
    w = Window.partitionBy("service_id").orderBy(F.col("_amt").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("service_id", "rank", "product_id", money("_amt", 4).alias("amount"))


def payment_mix(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per service and payment code, labelled, with its share of the service."""
    cur = _current(spark, base).withColumn("code", F.upper(F.trim("payment_code")))
    labels = code_labels(read_table(spark, base, "code_map"), "PAY", strip_both=True).select(
        F.col("_code").alias("code"), F.col("eq1").alias("label")
    )
    g = cur.groupBy("service_id", "code").agg(F.count(F.lit(1)).alias("checks"), F.sum("total").alias("_rev"))
    g = g.join(labels, "code", "left")
    svc_total = F.sum("_rev").over(Window.partitionBy("service_id"))
    return g.select(
        "service_id",
        "code",
        "label",
        "checks",
        money("_rev").alias("revenue"),
        F.when(svc_total != 0, F.col("_rev").cast("double") / svc_total.cast("double")).alias("share"),
    )


def rolling_7_day_sales(spark: SparkSession, base: str) -> DataFrame:
    """Seven-calendar-day rolling revenue per service for every day it sold."""
    daily = _current(spark, base).groupBy("service_id", "business_date").agg(F.sum("total").alias("_rev"))
    day_no = F.datediff("business_date", F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("service_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "service_id",
        "business_date",
        money(F.sum("_rev").over(w)).alias("revenue_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_sales"),
    )


def weekly_sales_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per service by calendar year and ISO week, as calendar-grouped reports see it."""
    return _current(spark, base).groupBy(
        "service_id",
        F.year("business_date").cast("int").alias("y"),
        F.weekofyear("business_date").cast("int").alias("w"),
    ).agg(
        F.count(F.lit(1)).alias("checks"),
        money(F.sum("total")).alias("revenue"),
        F.min("business_date").alias("first_day"),
        F.max("business_date").alias("last_day"),
    )


def month_to_date_sales(spark: SparkSession, base: str) -> DataFrame:
    """Month-to-date revenue at each service's sync date against the same days last month."""
    services = read_table(spark, base, "services").where(F.col("sync_date").isNotNull())
    s = services.select(
        "service_id",
        "sync_date",
        F.trunc("sync_date", "month").alias("_lo"),
        F.add_months("sync_date", -1).alias("_phi"),
    ).withColumn("_plo", F.trunc("_phi", "month"))
    cur = _current(spark, base).select(F.col("service_id").alias("_sid"), "business_date", "total")
    j = cur.join(s, (cur._sid == s.service_id) & cur.business_date.between(s._plo, s.sync_date))
    in_mtd = F.col("business_date").between(F.col("_lo"), F.col("sync_date"))
    in_prev = F.col("business_date").between(F.col("_plo"), F.col("_phi"))
    g = j.groupBy("service_id").agg(
        F.sum(F.when(in_mtd, F.col("total"))).alias("_mtd"),
        F.sum(F.when(in_prev, F.col("total"))).alias("_prev"),
    )
    out = services.select("service_id", "sync_date").join(g, "service_id", "left")
    mtd = money(F.coalesce("_mtd", F.lit(0)))
    prev = money(F.coalesce("_prev", F.lit(0)))
    return out.select(
        "service_id",
        "sync_date",
        mtd.alias("mtd"),
        prev.alias("prev_mtd"),
        F.when(prev != 0, mtd.cast("double") / prev.cast("double") - 1).alias("growth"),
    )


def void_rate_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Share of each product's distinct lines that were voided."""
    d = read_table(spark, base, "check_lines").distinct().where(F.col("product_id").isNotNull())
    g = d.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("voided"), F.lit(1))).alias("voided")
    )
    return g.withColumn("rate", F.col("voided") / F.col("lines"))


def current_stock(spark: SparkSession, base: str) -> DataFrame:
    return greatest_row(read_table(spark, base, "stock_balances"), STOCK_KEY, STOCK_ORDER)


def stock_movement_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly stock in, out and cost per warehouse from the current balances."""
    cur = current_stock(spark, base).where(F.col("mes").isNotNull())
    return cur.groupBy("warehouse", "ano", "mes").agg(
        F.countDistinct("product_id").alias("products"),
        money(F.sum("qty_in"), 3).alias("qty_in"),
        money(F.sum("qty_out"), 3).alias("qty_out"),
        money(F.sum("cost"), 4).alias("cost"),
    )


def peak_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """The most checks and guests present at one moment of each service's day, and when.

    Arrivals and departures are summed by moment first, then by hour, so a busy day
    is spread over tasks.
    """
    day = ["service_id", "business_date"]
    guests = F.greatest(F.coalesce("guests", F.lit(0)), F.lit(0)).cast("bigint")
    moves = F.array(
        F.struct(F.col("opened_at").alias("at"), F.lit(1).alias("checks"), guests.alias("guests")),
        F.struct(F.col("closed_at").alias("at"), F.lit(-1).alias("checks"), (-guests).alias("guests")),
    )
    moments = (
        _current(spark, base).where("closed_at > opened_at").select(*day, F.inline(moves))
        .groupBy(*day, "at").agg(F.sum("checks").alias("checks"), F.sum("guests").alias("guests"))
        .withColumn("hour", F.struct(F.to_date("at").alias("day"), F.hour("at").alias("hour")))
    )
    present = sequence.running_totals(moments, day, "at", "hour", ["checks", "guests"])
    fullest = F.min(F.struct((-F.col("guests")).alias("guests"), "at"))  # most guests first, then the earliest moment
    peaks = present.groupBy(*day).agg(F.max("checks").alias("peak_checks"), fullest.alias("fullest"))
    return peaks.select(*day, "peak_checks", (-F.col("fullest.guests")).alias("peak_guests"), F.col("fullest.at").alias("peak_at"))
