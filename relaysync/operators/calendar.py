"""Day and month calendars, the business week and previous-business-day lookups.

Calendars are generated with ``spark.range`` and hold one row per day of the
requested range, so their size is known from the range alone; that bound is
checked before a calendar is broadcast into a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaysync.functions.calendar_names import DAY_NAMES_ES, MONTH_NAMES_ES

# A calendar longer than this is joined by shuffle instead of broadcast.
BROADCAST_MAX_DAYS = 400_000

CALENDAR_SCHEMA = (
    "t date, y int, m int, d int, w int, q int, wd int, mn string, smn string, dn string, sdn string"
)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def month_name(month_col) -> F.Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_ES]), month_col)


def day_name(weekday_col) -> F.Column:
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES_ES]), weekday_col)


def iso_weekday(date_col) -> F.Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(date_col) + 1).cast("int")


def day_calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per date in ``[start, end)`` with calendar parts and Spanish names.

    ``w`` is the ISO 8601 week while ``y`` is the calendar year, as reports
    grouped on the calendar expect (2016-01-01 is y 2016, w 53).
    """
    start, end = _as_date(start), _as_date(end)
    n = max((end - start).days, 0)
    parts = max(1, n // 50_000)
    days = spark.range(0, n, 1, numPartitions=parts)
    t = F.date_add(F.lit(start), F.col("id").cast("int"))
    cal = days.select(t.alias("t"))
    mn = month_name(F.month("t"))
    dn = day_name(iso_weekday("t"))
    return cal.select(
        "t",
        F.year("t").cast("int").alias("y"),
        F.month("t").cast("int").alias("m"),
        F.dayofmonth("t").cast("int").alias("d"),
        F.weekofyear("t").cast("int").alias("w"),
        F.quarter("t").cast("int").alias("q"),
        iso_weekday("t").alias("wd"),
        mn.alias("mn"),
        F.substring(mn, 1, 3).alias("smn"),
        dn.alias("dn"),
        F.substring(dn, 1, 3).alias("sdn"),
    )


def covering_range(dates: DataFrame, col: str, start, end) -> tuple[dt.date, dt.date]:
    """Widen ``[start, end)`` to whole years covering every value of ``col``."""
    start, end = _as_date(start), _as_date(end)
    lo, hi = dates.agg(F.min(col), F.max(col)).first()
    if lo is not None and lo < start:
        start = dt.date(lo.year, 1, 1)
    if hi is not None and hi >= end:
        end = dt.date(hi.year + 1, 1, 1) if hi.year < dt.MAXYEAR else dt.date.max
    return start, end


def seed_if_empty(existing: DataFrame, defaults: DataFrame) -> DataFrame:
    """``existing`` unchanged when it has any row, else ``defaults``."""
    return existing if not existing.isEmpty() else defaults


def month_calendar(calendar: DataFrame) -> DataFrame:
    """One row per year and month of ``calendar`` with a gapless serial id in date order.

    NULL or zero parts are dropped; ``control`` is left NULL.  The month table
    holds twelve rows per year, so the single ordered window is bounded.
    """
    months = (
        calendar.select("y", "m")
        .where(F.col("y").isNotNull() & F.col("m").isNotNull() & (F.col("y") != 0) & (F.col("m") != 0))
        .distinct()
    )
    mn = month_name(F.col("m"))
    return months.select(
        F.row_number().over(Window.orderBy("y", "m")).cast("int").alias("id"),
        F.col("y").cast("int").alias("y"),
        F.col("m").cast("int").alias("m"),
        mn.alias("mn"),
        F.substring(mn, 1, 3).alias("smn"),
        F.lit(None).cast("string").alias("control"),
    )


def default_business_week(spark: SparkSession) -> DataFrame:
    """Factory settings: Monday to Friday are working days."""
    return spark.createDataFrame([(wd, wd <= 5) for wd in range(1, 8)], "wd int, business boolean")


def default_week_array() -> F.Column:
    """The factory business week as an array of (wd, business) structs."""
    return F.array(
        *[F.struct(F.lit(wd).alias("wd"), F.lit(wd <= 5).alias("business")) for wd in range(1, 8)]
    )


def seed_business_week(services: DataFrame, existing: DataFrame) -> DataFrame:
    """Every service's business week: kept if it has rows, else the factory seven.

    ``existing`` holds ``service_id, wd, business`` rows; services without any
    row get Monday-Friday working.  Running it on its own output changes nothing.
    """
    empty = services.select("service_id").join(existing.select("service_id"), "service_id", "left_anti")
    seeded = empty.select("service_id", F.explode(default_week_array()).alias("_d")).select(
        "service_id", F.col("_d.wd").alias("wd"), F.col("_d.business").alias("business")
    )
    return existing.select("service_id", "wd", "business").unionByName(seeded)


def calendar_broadcast(calendar: DataFrame, days: int) -> DataFrame:
    """Broadcast hint for a calendar of known length, within the size bound."""
    return F.broadcast(calendar) if days <= BROADCAST_MAX_DAYS else calendar


def business_calendar(calendar: DataFrame, week: DataFrame) -> DataFrame:
    """``t, wd, business, y, w``: each date marked working or not by its weekday."""
    return calendar.join(F.broadcast(week.select("wd", "business")), "wd").select(
        "t", "wd", "business", "y", "w"
    )


def previous_business_days(bcal: DataFrame) -> DataFrame:
    """``t, yesterday, day_before_yesterday`` for every calendar date.

    yesterday is the latest working date strictly before ``t``; the day before
    yesterday is the latest working date before that.  Because "latest working
    date before" is monotone, the second is the greatest first-answer of the
    earlier working dates, so one ordered pass over the calendar gives both.
    NULL where no such date exists in the calendar.
    """
    earlier = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    p1 = bcal.select(
        "t", "business", F.max(F.when(F.col("business"), F.col("t"))).over(earlier).alias("yesterday")
    )
    return p1.select(
        "t",
        "yesterday",
        F.max(F.when(F.col("business"), F.col("yesterday"))).over(earlier).alias("day_before_yesterday"),
    )


def last_working_day_before(bcal: DataFrame) -> DataFrame:
    """``t, yesterday``: the latest working date strictly before each calendar date."""
    return previous_business_days(bcal).select("t", "yesterday")
