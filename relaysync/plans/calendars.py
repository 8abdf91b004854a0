"""Calendar jobs: day and month calendars, business week, previous business days,
and the named report dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaysync.operators import calendar as cal
from relaysync.operators.clock import override_for, service_day_adds_one
from relaysync.functions.keys import norm_key
from relaysync.session import new_run_dir
from relaysync.sources import sinks
from relaysync.sources.tables import read_table

# The report calendar's default span; builds widen it to whole years covering the data.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2027, 1, 1)


def data_calendar(spark: SparkSession, base: str) -> tuple[DataFrame, int]:
    """The day calendar widened to cover every check business date, and its length."""
    headers = read_table(spark, base, "check_headers")
    start, end = cal.covering_range(headers, "business_date", CALENDAR_START, CALENDAR_END)
    return cal.day_calendar(spark, start, end), (end - start).days


def build_day_calendar(spark: SparkSession, base: str, existing_path: str | None = None) -> DataFrame:
    """Write the day calendar reports join to; an existing calendar with rows is kept."""
    generated, _ = data_calendar(spark, base)
    if existing_path is not None:
        existing = spark.read.schema(cal.CALENDAR_SCHEMA).parquet(existing_path)
        if not existing.isEmpty():
            return existing
    return sinks.write_new(generated, new_run_dir(spark, "day_calendar"))


def build_month_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the month calendar from the day calendar (the whole table is replaced)."""
    days, _ = data_calendar(spark, base)
    return sinks.overwrite(cal.month_calendar(days), new_run_dir(spark, "month_calendar"))


def business_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Every calendar date with its weekday and working flag (factory business week)."""
    days, _ = data_calendar(spark, base)
    return cal.business_calendar(days, cal.default_business_week(spark))


def fixed_business_calendar(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> tuple[DataFrame, int]:
    days = cal.day_calendar(spark, start, end)
    return cal.business_calendar(days, cal.default_business_week(spark)), (end - start).days


def previous_business_day(spark: SparkSession, base: str) -> DataFrame:
    """For every business date checks carry: yesterday and the day before yesterday."""
    bcal, n = fixed_business_calendar(spark)
    prev = cal.calendar_broadcast(cal.previous_business_days(bcal), n)
    anchors = read_table(spark, base, "check_headers").select(F.col("business_date").alias("anchor"))
    anchors = anchors.where(F.col("anchor").isNotNull()).distinct()
    return anchors.join(prev, anchors.anchor == prev.t, "left").select(
        "anchor", "yesterday", "day_before_yesterday"
    )


def seed_business_week(spark: SparkSession, base: str, existing_path: str | None = None) -> DataFrame:
    """Give every service a Monday-Friday business week where its table is empty.

    Each service's table is a ``service_id=...`` folder of one output; services
    that already have rows keep them and nothing is written for them.
    """
    services = read_table(spark, base, "services")
    schema = "service_id string, wd int, business boolean"
    existing = (
        spark.read.schema(schema).parquet(existing_path).select("service_id", "wd", "business")
        if existing_path is not None
        else spark.createDataFrame([], schema)
    )
    seeded = cal.seed_business_week(services, existing)
    fresh = seeded.join(existing.select("service_id").distinct(), "service_id", "left_anti")
    out = new_run_dir(spark, "business_week")
    sinks.write_table(fresh, out, "errorifexists", ["service_id"])
    written = spark.read.schema(schema).parquet(out).select("service_id", "wd", "business")
    return existing.unionByName(written)


def named_dates(spark: SparkSession, base: str) -> DataFrame:
    """Per service: syncDate, serviceDate, yesterday and day before yesterday, with y and m."""
    services = read_table(spark, base, "services")
    overrides = read_table(spark, base, "date_overrides")
    bcal, n = fixed_business_calendar(spark)
    prev = cal.calendar_broadcast(cal.previous_business_days(bcal), n)
    pinned = override_for(overrides, "serviceDate")
    s = services.withColumn("_key", norm_key("service_id")).join(pinned, "_key", "left")
    s = s.join(prev, s.sync_date == prev.t, "left")
    service_dt = F.coalesce(
        F.to_date("_override"),
        F.date_add("sync_date", F.when(service_day_adds_one(), F.lit(1)).otherwise(F.lit(0))),
    )
    tags = F.array(
        F.struct(F.lit("syncDate").alias("tag"), F.col("sync_date").alias("c_date")),
        F.struct(F.lit("serviceDate").alias("tag"), service_dt.alias("c_date")),
        F.struct(F.lit("yesterday").alias("tag"), F.col("yesterday").alias("c_date")),
        F.struct(F.lit("day before yesterday").alias("tag"), F.col("day_before_yesterday").alias("c_date")),
    )
    rows = s.select("service_id", F.explode(tags).alias("_t")).select(
        "service_id", F.col("_t.tag").alias("tag"), F.col("_t.c_date").alias("c_date")
    )
    return rows.select(
        "service_id",
        "tag",
        "c_date",
        F.year("c_date").cast("int").alias("y"),
        F.month("c_date").cast("int").alias("m"),
    )
