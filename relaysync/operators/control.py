"""Batch control: request validation, phase outcomes, refresh policies, quarantine,
and the new sync state of each service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaysync.functions.keys import norm_key
from relaysync.functions.policy import comment_number, day_count, refresh_policy_expr

MISMATCH = "execution parameters do not match"
NO_LOCAL_DATE = "no local date"


def registry_keys(batches: DataFrame) -> DataFrame:
    """Distinct (sync_id, normalised service) pairs of the batch registry."""
    return batches.select("sync_id", norm_key("service_id").alias("_key")).distinct()


def validate_requests(requests: DataFrame, batches: DataFrame) -> DataFrame:
    """Requests with ``valid``: a registered batch has both their sync_id and service.

    The registry side is made distinct first, so repeated registrations never
    repeat a request; a NULL service never matches.
    """
    reg = registry_keys(batches).withColumn("_hit", F.lit(True))
    j = requests.withColumn("_key", norm_key("service_id")).join(reg, ["sync_id", "_key"], "left")
    return j.withColumn("valid", F.coalesce("_hit", F.lit(False))).drop("_hit")


def request_outcomes(requests: DataFrame, batches: DataFrame, local_times: DataFrame) -> DataFrame:
    """Requests with ``valid``, ``local_ts``, ``local_date`` and ``status``.

    ``local_times`` is :func:`clock.batch_local_time` output, one row per sync_id.
    status is ``rejected``, ``no_local_date`` or ``ok``.
    """
    v = validate_requests(requests, batches)
    lt = local_times.select("sync_id", F.col("local_ts").alias("_lts"), F.col("local_date").alias("_ld"))
    j = v.join(lt, "sync_id", "left")
    status = (
        F.when(~F.col("valid"), F.lit("rejected"))
        .when(F.col("_ld").isNull(), F.lit("no_local_date"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return j.select(
        *[c for c in requests.columns],
        "_key",
        "valid",
        status.alias("status"),
        F.when(ok, F.col("_lts")).alias("local_ts"),
        F.when(ok, F.col("_ld")).alias("local_date"),
    )


def audit_message(status_col: str = "status") -> F.Column:
    s = F.col(status_col)
    return (
        F.when(s == "rejected", F.lit(MISMATCH))
        .when(s == "no_local_date", F.lit(NO_LOCAL_DATE))
        .otherwise(F.lit("ok"))
    )


def refresh_policy(batch_tables: DataFrame) -> DataFrame:
    """``rid, sync_id, table_name, policy, days`` for every batch table row."""
    policy = refresh_policy_expr("comment1", "comment2")
    return batch_tables.select(
        "rid",
        "sync_id",
        "table_name",
        policy.alias("policy"),
        F.when(policy == "window", day_count("comment1")).alias("days"),
    )


def purge_action(policy_col: str = "policy") -> F.Column:
    """The pre-load action for a policy label."""
    p = F.col(policy_col)
    return (
        F.when(p == "full", F.lit("truncate"))
        .when(p == "window", F.lit("purge_days"))
        .when(p == "years", F.lit("purge_years"))
        .when(p == "months", F.lit("purge_months"))
        .otherwise(F.lit("none"))
    )


def quarantine_batch_tables(batch_tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split batch table rows into (clean, quarantined-with-reason).

    Reasons, first that applies: blank_table, bad_comment1 (text that is no
    number), day_fraction (a number with a fractional part).
    """
    c1 = F.col("comment1")
    n = comment_number("comment1")
    present = c1.isNotNull() & (F.trim(c1) != "")
    reason = (
        F.when(F.trim("table_name") == "", F.lit("blank_table"))
        .when(present & n.isNull(), F.lit("bad_comment1"))
        .when(present & (n != F.floor(n)), F.lit("day_fraction"))
    )
    tagged = batch_tables.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def advance_sync_state(
    services: DataFrame, final_outcomes: DataFrame
) -> DataFrame:
    """New sync state per service from its valid final requests.

    The greatest valid sync_id above the stored ``last_sync_id`` (NULL as 0)
    becomes the new last batch, with its local time and date; otherwise the
    stored values stay.  Only the services table changes; stores are untouched.
    """
    ok = final_outcomes.where(F.col("status") == "ok").select(
        "_key", "sync_id", "local_ts", "local_date"
    )
    stored = services.withColumn("_key", norm_key("service_id"))
    cand = ok.join(stored.select("_key", F.coalesce("last_sync_id", F.lit(0)).alias("_last")), "_key")
    newest = (
        cand.where(F.col("sync_id") > F.col("_last"))
        .groupBy("_key")
        .agg(F.max(F.struct("sync_id", "local_ts", "local_date")).alias("_n"))
    )
    j = stored.join(newest, "_key", "left")
    moved = F.col("_n").isNotNull()
    out = j.select(
        *[
            F.when(moved, F.col("_n.sync_id")).otherwise(F.col("last_sync_id")).alias("last_sync_id")
            if c == "last_sync_id"
            else F.when(moved, F.col("_n.local_ts")).otherwise(F.col("last_local_ts")).alias("last_local_ts")
            if c == "last_local_ts"
            else F.when(moved, F.col("_n.local_date")).otherwise(F.col("sync_date")).alias("sync_date")
            if c == "sync_date"
            else F.col(c)
            for c in services.columns
        ]
    )
    return out
