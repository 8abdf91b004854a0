"""Time zones, batch local time, sync dates and date overrides.

A service's zone is its store's zone if set, else its own, else US/Eastern when
the service is registered.  Blank names count as missing and names the JVM
zone database does not know give NULL local times instead of errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaysync.functions.keys import blank_as_null, norm_key
from relaysync.functions.zones import DEFAULT_ZONE, usable_zone, utc_to_local


def resolve_timezone(services: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per service in either table: ``service_id, zone, source, _key, _registered``.

    ``source`` names the rule that gave the zone: store, service or default.
    """
    svc = services.select(
        norm_key("service_id").alias("_key"),
        F.col("service_id").alias("_svc_id"),
        blank_as_null("timezone").alias("_svc_tz"),
        F.lit(True).alias("_registered"),
    )
    st = stores.select(
        norm_key("service_id").alias("_key"),
        F.col("service_id").alias("_st_id"),
        blank_as_null("timezone").alias("_st_tz"),
    )
    j = svc.join(st, "_key", "full")
    registered = F.coalesce(F.col("_registered"), F.lit(False))
    return j.select(
        F.coalesce("_svc_id", "_st_id").alias("service_id"),
        F.coalesce("_st_tz", "_svc_tz", F.when(registered, F.lit(DEFAULT_ZONE))).alias("zone"),
        F.when(F.col("_st_tz").isNotNull(), F.lit("store"))
        .when(F.col("_svc_tz").isNotNull(), F.lit("service"))
        .when(registered, F.lit("default"))
        .alias("source"),
        F.col("_key"),
        registered.alias("_registered"),
    )


def service_zones(services: DataFrame, stores: DataFrame) -> DataFrame:
    """``_key, zone, _zone_ok, _registered``: resolved zone plus its usable form."""
    z = resolve_timezone(services, stores)
    return z.select("_key", "zone", usable_zone("zone").alias("_zone_ok"), "_registered")


def batch_local_time(batches: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct batches with ``zone, local_ts, local_date, _key, _registered``.

    ``zones`` comes from :func:`service_zones`; it has one row per service, so
    the left join never multiplies batches.
    """
    b = batches.select("sync_id", "service_id", "sync_utc").distinct()
    j = b.withColumn("_key", norm_key("service_id")).join(zones, "_key", "left")
    local = utc_to_local("sync_utc", "_zone_ok")
    return j.select(
        "sync_id",
        "service_id",
        "sync_utc",
        "zone",
        local.alias("local_ts"),
        F.to_date(local).alias("local_date"),
        "_key",
        F.coalesce("_registered", F.lit(False)).alias("_registered"),
    )


def valid_batches(batches: DataFrame, services: DataFrame, stores: DataFrame) -> DataFrame:
    """Batches a replay applies: registered service and a known local date.

    Columns ``sync_id, service_id, local_ts, local_date, _key``; one row per
    sync_id (rows repeating a sync_id are copies of one registration).
    """
    blt = batch_local_time(batches, service_zones(services, stores))
    return blt.where(F.col("_registered") & F.col("local_date").isNotNull()).select(
        "sync_id", "service_id", "local_ts", "local_date", "_key"
    )


def own_zone(services: DataFrame) -> DataFrame:
    """``_key, _zone_ok``: the service's own zone (store ignored), US/Eastern if blank."""
    zone = F.coalesce(blank_as_null("timezone"), F.lit(DEFAULT_ZONE))
    return services.select(norm_key("service_id").alias("_key"), usable_zone(zone).alias("_zone_ok"))


def resolve_date_overrides(overrides: DataFrame) -> DataFrame:
    """One row per service and normalised tag: greatest non-NULL date, spellings, rows."""
    return overrides.groupBy("service_id", norm_key("tag").alias("tag")).agg(
        F.max("c_date").alias("c_date"),
        F.countDistinct("tag").alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
    )


def override_for(overrides: DataFrame, tag: str) -> DataFrame:
    """``_key, _override``: the greatest non-NULL pinned date per service for ``tag``."""
    return (
        overrides.where(norm_key("tag") == F.lit(tag.lower()))
        .where(F.col("c_date").isNotNull())
        .groupBy(norm_key("service_id").alias("_key"))
        .agg(F.max("c_date").alias("_override"))
    )


def service_day_adds_one(service_day_col: str = "service_day"):
    """True when the service-day rule means the next day: tomorrow, NULL or empty."""
    rule = norm_key(service_day_col)
    return rule.isNull() | rule.isin("tomorrow", "")


def service_date(services: DataFrame, overrides: DataFrame) -> DataFrame:
    """``service_id, service_date``: stored sync date, +1 for a tomorrow rule, unless pinned."""
    pinned = override_for(overrides, "serviceDate")
    base = F.date_add(
        F.col("sync_date"), F.when(service_day_adds_one(), F.lit(1)).otherwise(F.lit(0))
    )
    return (
        services.withColumn("_key", norm_key("service_id"))
        .join(pinned, "_key", "left")
        .select("service_id", F.coalesce(F.to_date("_override"), base).alias("service_date"))
    )
