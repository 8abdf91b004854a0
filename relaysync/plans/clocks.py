"""Clock jobs: time zones, batch local times, sync dates, date overrides, latest loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaysync.functions.keys import norm_key
from relaysync.functions.zones import is_region_zone, utc_to_local
from relaysync.operators import clock
from relaysync.operators.matching import contains_pairs
from relaysync.sources.tables import read_table


def resolve_timezone(spark: SparkSession, base: str) -> DataFrame:
    """Zone per service: store's, else service's, else US/Eastern for registered ones."""
    z = clock.resolve_timezone(read_table(spark, base, "services"), read_table(spark, base, "service_stores"))
    return z.select("service_id", "zone", "source")


def batch_local_time(spark: SparkSession, base: str) -> DataFrame:
    """Local wall-clock time and date of every registered batch."""
    zones = clock.service_zones(read_table(spark, base, "services"), read_table(spark, base, "service_stores"))
    blt = clock.batch_local_time(read_table(spark, base, "sync_batches"), zones)
    return blt.select("sync_id", "service_id", "zone", "local_ts", "local_date")


def validate_service_config(spark: SparkSession, base: str) -> DataFrame:
    """Whether each service's zone can be used and what its service-day rule means."""
    services = read_table(spark, base, "services")
    z = clock.resolve_timezone(services, read_table(spark, base, "service_stores"))
    s = services.withColumn("_key", norm_key("service_id")).join(z.select("_key", "zone"), "_key", "left")
    rule = norm_key("service_day")
    return s.select(
        "service_id",
        "zone",
        is_region_zone("zone").alias("zone_ok"),
        F.when(clock.service_day_adds_one(), F.lit("tomorrow")).otherwise(F.lit("today")).alias("rule"),
        (rule.isNull() | rule.isin("", "today", "tomorrow")).alias("rule_known"),
    )


def resolve_date_overrides(spark: SparkSession, base: str) -> DataFrame:
    """Date overrides collapsed per service and tag spelling."""
    return clock.resolve_date_overrides(read_table(spark, base, "date_overrides"))


def service_loads(services: DataFrame, loads: DataFrame) -> DataFrame:
    """Load rows attributed to services: ``_key, service_id, file_name, load_utc`` (repeats kept)."""
    pairs = contains_pairs(loads, "file_name", services, "service_id")
    return pairs.join(loads, "file_name").withColumn("_key", norm_key("service_id"))


def newest_load(services: DataFrame, loads: DataFrame) -> DataFrame:
    """``_key, file_name, load_utc``: each service's newest load, smallest file name on ties."""
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', load_utc)")
    return (
        service_loads(services, loads)
        .groupBy("_key")
        .agg(F.min(F.struct((-micros).alias("_neg"), F.col("file_name"), F.col("load_utc"))).alias("_n"))
        .select("_key", F.col("_n.file_name").alias("file_name"), F.col("_n.load_utc").alias("load_utc"))
    )


def latest_load(spark: SparkSession, base: str) -> DataFrame:
    """For each service, the newest loaded file whose name carries its id."""
    services = read_table(spark, base, "services")
    newest = newest_load(services, read_table(spark, base, "load_history"))
    return (
        services.withColumn("_key", norm_key("service_id"))
        .join(newest, "_key", "left")
        .select("service_id", "file_name", "load_utc")
    )


def _local_newest(spark: SparkSession, base: str) -> DataFrame:
    services = read_table(spark, base, "services")
    newest = newest_load(services, read_table(spark, base, "load_history"))
    s = services.withColumn("_key", norm_key("service_id"))
    return s.join(newest, "_key", "left").join(clock.own_zone(services), "_key", "left").withColumn(
        "_local", utc_to_local("load_utc", "_zone_ok")
    )


def sync_datetime(spark: SparkSession, base: str) -> DataFrame:
    """Local wall-clock time of each service's newest file load; overrides do not apply."""
    return _local_newest(spark, base).select("service_id", F.col("_local").alias("sync_datetime"))


def sync_date(spark: SparkSession, base: str) -> DataFrame:
    """Local date of each service's newest file load, unless a syncDate override pins it."""
    pinned = clock.override_for(read_table(spark, base, "date_overrides"), "syncDate")
    j = _local_newest(spark, base).join(pinned, "_key", "left")
    return j.select("service_id", F.coalesce(F.to_date("_override"), F.to_date("_local")).alias("sync_date"))


def service_date(spark: SparkSession, base: str) -> DataFrame:
    """Stored sync date plus one day for a tomorrow rule, unless a serviceDate override pins it."""
    return clock.service_date(read_table(spark, base, "services"), read_table(spark, base, "date_overrides"))

