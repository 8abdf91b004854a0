"""Tables that reports read instead of the deliveries: sales as sold, restated days,
stock against sales, and merged product masters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaysync.functions.keys import blank_as_null, norm_key
from relaysync.functions.ordering import greatest_row
from relaysync.operators import calendar, sequence
from relaysync.operators.codes import map_codes
from relaysync.plans.common import current_checks, money, sale_lines
from relaysync.plans.refresh import PRODUCT_ORDER, STOCK_KEY, STOCK_ORDER
from relaysync.session import new_run_dir
from relaysync.sources import sinks
from relaysync.sources.tables import read_table


def sales_fact_as_sold(spark: SparkSession, base: str) -> DataFrame:
    """Write every sold line with its current check and the product as known at its delivery.

    Products are looked up once for each different product and batch among the lines, in
    blocks of batches, so neither a product's lines nor its versions meet in one task.
    """
    lines = sale_lines(read_table(spark, base, "check_lines"))
    versions = greatest_row(read_table(spark, base, "products"), ["product_id", "sync_id"], PRODUCT_ORDER)
    versions = versions.select("product_id", "sync_id", F.struct("name", "price").alias("_product"))
    products = sequence.as_of(lines, versions, ["product_id"], "sync_id", "_product")
    checks = current_checks(read_table(spark, base, "check_headers"))
    checks = map_codes(checks, "payment_code", read_table(spark, base, "code_map"), "PAY")
    checks = checks.select("check_id", "service_id", "business_date", F.col("eq1").alias("payment_label"))
    fact = lines.drop("business_date").join(checks, "check_id").join(products, ["product_id", "sync_id"], "left")
    fact = fact.select(
        "check_id", "line_no", "sync_id", "service_id", "business_date",
        (calendar.iso_weekday("business_date") <= 5).alias("working_day"), "payment_label", "product_id",
        F.col("_product.name").alias("product_name"), F.col("_product.price").alias("list_price"), "qty",
        money("amount", 7).alias("amount"),
    )
    return sinks.write_new(fact, new_run_dir(spark, "sales_fact"))


def sales_restatements(spark: SparkSession, base: str) -> DataFrame:
    """How each day's checks and revenue changed from batch to batch.

    A check version adds to its day, and the next version takes it back from there.
    """
    sent = read_table(spark, base, "check_headers")
    versions = greatest_row(sent.select("check_id", "sync_id", "service_id", "business_date", "total"), ["check_id", "sync_id"], [])
    later = F.lead("sync_id").over(Window.partitionBy("check_id").orderBy("sync_id"))
    total = F.coalesce("total", F.lit(0).cast("decimal(18,2)"))
    steps = F.array(
        F.struct(F.col("sync_id").alias("at"), F.lit(1).alias("n"), total.alias("amount")),
        F.struct(F.col("_later").alias("at"), F.lit(-1).alias("n"), (-total).alias("amount")),
    )
    moves = versions.withColumn("_later", later).select("service_id", "business_date", F.inline(steps)).where("at is not null")
    changes = (
        moves.groupBy("service_id", "business_date", F.col("at").alias("sync_id"))
        .agg(F.sum("n").alias("checks_change"), money(F.sum("amount")).alias("revenue_change"))
        .where("checks_change != 0 or revenue_change != 0")
    )
    upto = Window.partitionBy("service_id", "business_date").orderBy("sync_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "service_id", "business_date", "sync_id", F.sum("checks_change").over(upto).alias("checks"),
        money(F.sum("revenue_change").over(upto)).alias("revenue"), "checks_change", "revenue_change",
    )


def stock_vs_sales(spark: SparkSession, base: str) -> DataFrame:
    """Stock that left by the balances against what was sold, per product and month."""
    stock = greatest_row(read_table(spark, base, "stock_balances").where(F.col("mes").isNotNull()), STOCK_KEY, STOCK_ORDER)
    out = stock.groupBy("product_id", F.col("ano").alias("y"), F.col("mes").alias("m")).agg(money(F.sum("qty_out"), 3).alias("qty_out"))
    lines = sale_lines(read_table(spark, base, "check_lines")).where("product_id is not null and business_date is not null")
    month = [F.year("business_date").alias("y"), F.month("business_date").alias("m")]
    sold = lines.groupBy("product_id", *month).agg(money(F.sum("qty"), 3).alias("qty_sold"))
    zero = F.lit(0).cast("decimal(38,3)")
    both = out.join(sold, ["product_id", "y", "m"], "full").select(
        "product_id", "y", "m", F.coalesce("qty_out", zero).alias("qty_out"), F.coalesce("qty_sold", zero).alias("qty_sold")
    )
    upto = Window.partitionBy("product_id").orderBy("y", "m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = both.withColumn("gap", money(F.col("qty_out") - F.col("qty_sold"), 3))
    return gap.withColumn("running_gap", money(F.sum("gap").over(upto), 3))


def merge_product_masters(spark: SparkSession, base: str) -> DataFrame:
    """One product table per merged database, with how far its services agree.

    ``variants`` counts the different names, units and prices that the services hold now.
    """
    services = read_table(spark, base, "services").select(
        norm_key("service_id").alias("_key"), F.lower(blank_as_null("mergedb")).alias("mergedb")
    )
    delivered = read_table(spark, base, "products").withColumn("_key", norm_key("service_id"))
    delivered = delivered.join(services.where(F.col("mergedb").isNotNull()), "_key")
    own = greatest_row(delivered, ["mergedb", "product_id", "_key"], PRODUCT_ORDER)
    text = lambda c: F.lower(F.trim(c))
    merged = own.groupBy("mergedb", "product_id").agg(
        F.max(F.struct(*PRODUCT_ORDER)).alias("_best"),
        F.count(F.lit(1)).alias("services"),
        F.countDistinct(F.struct(text("name"), text("unit"), "price")).alias("variants"),
    )
    best = [F.col(f"_best.{c}").alias(c) for c in ("sync_id", "name", "unit", "price")]
    merged = merged.select("mergedb", "product_id", *best, "services", "variants")
    return sinks.write_new(merged, new_run_dir(spark, "merged_products"), ["mergedb"])
