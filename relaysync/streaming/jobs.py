"""Streaming sync jobs.  Each ``start_*`` function starts a query and returns it;
``run_available`` drives one to the end of the files landed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relaysync.functions.keys import norm_key
from relaysync.functions.ordering import greatest_row
from relaysync.operators import clock, control, replay
from relaysync.operators.matching import contains_rows, gram_length
from relaysync.session import materialize
from relaysync.sources.tables import SCHEMAS
from relaysync.streaming import epochs


def read_stream(spark: SparkSession, landing: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``landing`` as a stream, with the table's fixed schema."""
    r = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(landing)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has processed all landed files."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


# ---------------------------------------------------------------------------
# Audit log of sync calls


def start_batch_audit(
    spark: SparkSession, requests_landing: str, registry: DataFrame, out: str, checkpoint: str
) -> StreamingQuery:
    """Log every arriving sync call as ok or refused against the batch registry.

    A stream-static join against the registry's distinct (sync_id, service)
    keys; the Parquet file sink with a checkpoint is exactly-once, so a
    restart neither loses nor repeats log rows.
    """
    req = read_stream(spark, requests_landing, "sync_requests")
    keys = control.registry_keys(registry).withColumn("_hit", F.lit(True))
    log = req.withColumn("_key", norm_key("service_id")).join(keys, ["sync_id", "_key"], "left").select(
        "request_id",
        "phase",
        "service_id",
        "sync_id",
        F.when(F.col("_hit"), F.lit("ok")).otherwise(F.lit(control.MISMATCH)).alias("message"),
        F.col("requested_utc").alias("logged_at"),
    )
    return (
        log.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


AUDIT_SCHEMA = (
    "request_id bigint, phase string, service_id string, sync_id bigint, message string, logged_at timestamp_ntz"
)


# ---------------------------------------------------------------------------
# Daily sales kept current as checks are re-sent

DAILY_SCHEMA = "service_id string, business_date date, checks bigint, revenue decimal(38,2)"
# A check's newest version with the one it replaced, logged by the micro-batch that brought it.
_VERSION = "sync_id bigint, service_id string, business_date date, total decimal(18,2)"
_CHANGE_SCHEMA = f"check_id bigint, newest struct<{_VERSION}>, replaced struct<{_VERSION}>"


def _newer_versions(headers: DataFrame, known: DataFrame) -> DataFrame:
    """Checks that ``headers`` brings a newer version of than ``known``, with the version it replaces.

    Only the range of check ids that landed is read from ``known``.
    """
    low, high = headers.agg(F.min("check_id"), F.max("check_id")).first()
    check = F.col("check_id")
    landed = headers.select(check, F.struct(*_names(_VERSION)).alias("landed"))
    earlier = known.where(check.between(low, high) | check.isNull()).select(check, F.col("newest").alias("earlier"))
    best = landed.unionByName(earlier, allowMissingColumns=True).groupBy(check).agg(
        F.max("landed").alias("newest"), F.max("earlier").alias("replaced")
    )
    newer = F.col("replaced").isNull() | (F.col("newest") > F.col("replaced"))
    return best.where(F.col("newest").isNotNull() & newer)


def start_daily_sales(spark: SparkSession, headers_landing: str, out: str, checkpoint: str) -> StreamingQuery:
    """Daily checks and revenue per service over the current version of every check.

    Each micro-batch logs the checks it brings a newer version of, with the
    version replaced.  From that it takes back the old figures and adds the new
    ones, so a check whose date changed moves days, and folds these deltas into
    the small daily table.
    """
    headers = read_stream(spark, headers_landing, "check_headers").select("check_id", *_names(_VERSION))
    totals_schema = "service_id string, business_date date, checks bigint, revenue_sum decimal(38,2), totals bigint"

    def fold(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        log = f"{out}/_changes"
        known = epochs.read_all(s, log, _CHANGE_SCHEMA).where(F.col(epochs.EPOCH) < epoch_id)
        epochs.write_epoch(_newer_versions(batch, known), log, epoch_id)
        changes = epochs.read_latest(s, log, _CHANGE_SCHEMA, before=epoch_id + 1)
        added = changes.select("newest.*", F.lit(1).alias("n"))
        taken = changes.where(F.col("replaced").isNotNull()).select("replaced.*", F.lit(-1).alias("n"))
        d = added.union(taken).groupBy("service_id", "business_date").agg(
            F.sum("n").alias("dc"),
            F.sum(F.col("total") * F.col("n")).alias("dr"),
            F.sum(F.when(F.col("total").isNotNull(), F.col("n"))).alias("dt"),
        )
        prev = epochs.read_latest(s, out, totals_schema, before=epoch_id)
        j = prev.join(d, ["service_id", "business_date"], "full")
        new = j.select(
            "service_id",
            "business_date",
            (F.coalesce("checks", F.lit(0)) + F.coalesce("dc", F.lit(0))).alias("checks"),
            (F.coalesce("revenue_sum", F.lit(0)) + F.coalesce("dr", F.lit(0))).cast("decimal(38,2)").alias("revenue_sum"),
            (F.coalesce("totals", F.lit(0)) + F.coalesce("dt", F.lit(0))).alias("totals"),
        ).where(F.col("checks") > 0)
        epochs.write_epoch(new, out, epoch_id)

    return (
        headers.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_daily_sales(spark: SparkSession, out: str) -> DataFrame:
    t = epochs.read_latest(
        spark, out, "service_id string, business_date date, checks bigint, revenue_sum decimal(38,2), totals bigint"
    )
    return t.select(
        "service_id",
        "business_date",
        "checks",
        F.when(F.col("totals") > 0, F.col("revenue_sum")).cast("decimal(38,2)").alias("revenue"),
    )


# ---------------------------------------------------------------------------
# Newest file load per service

LATEST_LOAD_SCHEMA = "service_id string, load_utc timestamp_ntz, files bigint"


def start_latest_load(
    spark: SparkSession, loads_landing: str, services: DataFrame, out: str, checkpoint: str
) -> StreamingQuery:
    """Newest load time and file count per service as load records land.

    Files are attributed by a gram join against the static services table; a
    streaming aggregate keeps max and count per service, so late, out-of-order
    loads still count.  Changed services are merged into the small result.
    """
    loads = read_stream(spark, loads_landing, "load_history")
    k = gram_length(services, "service_id")
    matched = contains_rows(loads, "file_name", services.select("service_id"), "service_id", k or 1)
    agg = matched.groupBy("service_id").agg(F.max("load_utc").alias("load_utc"), F.count(F.lit(1)).alias("files"))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        prev = epochs.read_latest(batch.sparkSession, out, LATEST_LOAD_SCHEMA, before=epoch_id)
        new = prev.join(batch.select("service_id"), "service_id", "left_anti").unionByName(batch)
        epochs.write_epoch(new, out, epoch_id)

    return (
        agg.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------------------
# Keyed product master

PRODUCT_ORDER = ["sync_id", "modified_at", "created_at", "price", "name", "unit", "service_id"]


def start_product_upsert(spark: SparkSession, products_landing: str, out: str, checkpoint: str) -> StreamingQuery:
    """Merge landing product rows into a target keyed by product_id.

    The state store keeps the greatest row per product; each micro-batch
    appends the products whose row changed as one epoch of a change log.  The
    current target is the greatest row per product over the log, which does
    not depend on arrival order.
    """
    products = read_stream(spark, products_landing, "products")
    packed = F.struct(*[F.col(c) for c in PRODUCT_ORDER])
    agg = products.groupBy("product_id").agg(F.max(packed).alias("_best"))
    flat = agg.select("product_id", *[F.col(f"_best.{c}").alias(c) for c in PRODUCT_ORDER])

    def log(batch: DataFrame, epoch_id: int) -> None:
        epochs.write_epoch(batch, out, epoch_id)

    return (
        flat.writeStream.foreachBatch(log)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


PRODUCT_LOG_SCHEMA = (
    "product_id bigint, sync_id bigint, modified_at timestamp_ntz, created_at timestamp_ntz, "
    "price decimal(18,4), name string, unit string, service_id string"
)


def read_product_target(spark: SparkSession, out: str) -> DataFrame:
    """The current keyed product target: the newest snapshot plus later change-log epochs."""
    snap = epochs.read_all(spark, f"{out}/_snapshot", PRODUCT_LOG_SCHEMA)
    upto = snap.agg(F.max(epochs.EPOCH)).first()[0]
    changes = epochs.read_all(spark, out, PRODUCT_LOG_SCHEMA)
    if upto is not None:
        snap = snap.where(F.col(epochs.EPOCH) == F.lit(upto))
        changes = changes.where(F.col(epochs.EPOCH) > F.lit(upto)).unionByName(snap)
    cur = greatest_row(changes.drop(epochs.EPOCH), ["product_id"], PRODUCT_ORDER)
    return cur.select("product_id", "sync_id", "service_id", "name", "unit", "price", "created_at", "modified_at")


def compact_product_log(spark: SparkSession, out: str) -> None:
    """Fold the change log into a snapshot at its newest epoch, so readers skip older epochs.

    The snapshot folder starts with an underscore, which Spark's file listing
    of the log ignores; older epochs are left in place for retention to handle.
    """
    newest = epochs.read_all(spark, out, PRODUCT_LOG_SCHEMA).agg(F.max(epochs.EPOCH)).first()[0]
    if newest is None:
        return
    cur = read_product_target(spark, out).select(*_names(PRODUCT_LOG_SCHEMA))
    epochs.write_epoch(cur, f"{out}/_snapshot", newest)


# ---------------------------------------------------------------------------
# Checks sync: window purge then upsert, per service, as batches land

CHECKS_TARGET_SCHEMA = (
    "target_service string, check_id bigint, sync_id bigint, service_id string, business_date date, "
    "opened_at timestamp_ntz, closed_at timestamp_ntz, modified_at timestamp_ntz, total decimal(18,2), "
    "guests int, payment_code string, rev_center string"
)
# Registrations and check rows land in one stream, told apart by ``kind``.
BATCH, CHECK = "batch", "check"
HISTORY = f"kind string, {SCHEMAS['check_headers']}, sync_utc timestamp_ntz"
# The epoch that holds each service's current target.
POINTERS = "_key string, target_epoch bigint"


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _read_targets(spark: SparkSession, out: str, pointers: DataFrame) -> DataFrame:
    """Each service's target as of its pointer's epoch (``target_service`` and check columns)."""
    t = epochs.read_all(spark, f"{out}/target", f"{CHECKS_TARGET_SCHEMA}, _svc string")
    p = pointers.select(F.col("_key").alias("_svc"), F.col("target_epoch").alias("epoch"))
    return t.join(p, ["_svc", "epoch"], "left_semi").select(*_names(CHECKS_TARGET_SCHEMA))


def start_check_sync(
    spark: SparkSession,
    batches_landing: str,
    checks_landing: str,
    services: DataFrame,
    stores: DataFrame,
    out: str,
    checkpoint: str,
    days: int = 5,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the per-service checks targets current as registrations and check rows land.

    Both are kept as a history, since a batch can land after batches with higher ids, and
    checks before or after their registration.  A micro-batch adds what landed, finds the
    services it concerns, and computes only their targets again, from all their batches in
    sync_id order.  So the targets don't depend on the order in which files land.

    The history, then the targets, then the pointers to them are written, each as one
    epoch.  After a stop at any point the micro-batch runs again: it skips what is
    complete, and readers keep the old targets until the pointers are there.
    """
    regs = read_stream(spark, batches_landing, "sync_batches", files_per_trigger)
    checks = read_stream(spark, checks_landing, "check_headers", files_per_trigger)
    landed = checks.withColumn("kind", F.lit(CHECK)).unionByName(regs.withColumn("kind", F.lit(BATCH)), allowMissingColumns=True)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        epochs.write_epoch(batch.select(*_names(HISTORY)), f"{out}/history", epoch_id)
        known = epochs.read_all(s, f"{out}/history", HISTORY).where(F.col(epochs.EPOCH) <= epoch_id)
        batches = known.where(F.col("kind") == BATCH).select("sync_id", "service_id", "sync_utc")
        valid = clock.valid_batches(batches, services, stores)
        new = known.where(F.col(epochs.EPOCH) == epoch_id).select("sync_id").distinct()
        touched = materialize(valid.join(new, "sync_id", "left_semi").select("_key").distinct())
        theirs = valid.join(touched, "_key", "left_semi")
        rows = known.where(F.col("kind") == CHECK).select(*_names(SCHEMAS["check_headers"]))
        target = replay.replay_window_upsert(theirs, rows, ["check_id"], ["opened_at", "modified_at"], days)
        target = target.withColumn("_svc", F.lower(F.rtrim("target_service")))
        epochs.write_epoch(target.select(*_names(CHECKS_TARGET_SCHEMA), "_svc"), f"{out}/target", epoch_id, partition_by=("_svc",))
        old = epochs.read_latest(s, f"{out}/pointers", POINTERS, before=epoch_id).join(touched, "_key", "left_anti")
        moved = touched.select("_key", F.lit(epoch_id).cast("bigint").alias("target_epoch"))
        epochs.write_epoch(old.unionByName(moved), f"{out}/pointers", epoch_id)

    return (
        landed.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_check_targets(spark: SparkSession, out: str) -> DataFrame:
    """The current per-service checks targets, with ``service_id`` the batch's service."""
    t = _read_targets(spark, out, epochs.read_latest(spark, f"{out}/pointers", POINTERS))
    cols = [c for c in _names(CHECKS_TARGET_SCHEMA) if c not in ("target_service", "service_id")]
    return t.select(F.col("target_service").alias("service_id"), *cols)
