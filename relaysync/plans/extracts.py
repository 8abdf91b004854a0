"""Extract jobs: a manifest run, field lists, rolling windows, joined extracts,
sorted caps, staged loads, clustered layout and code labels."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaysync.operators.codes import map_codes as label_codes
from relaysync.session import new_run_dir
from relaysync.sources import manifest as mf
from relaysync.sources import sinks, staged
from relaysync.sources.tables import SCHEMAS, read_table

AS_OF = dt.date(2025, 6, 15)
ROLLING_FILTER = "business_date BETWEEN DATE() - 5 AND DATE()"

# The point-of-sale extract this job runs: checks in the rolling window, a
# listed subset of line columns, the whole product master, balances switched off.
POS_MANIFEST = [
    mf.ManifestEntry(table="check_headers", active="true", fields="*", filter=ROLLING_FILTER, comment1="5"),
    mf.ManifestEntry(table="check_lines", active="true", fields="check_id, line_no, product_id, qty", comment1="-1"),
    mf.ManifestEntry(table="products", active="TRUE", fields="*", comment1="-1"),
    mf.ManifestEntry(table="stock_balances", active="false", fields="*", comment1="-1"),
]


# Entries that depend on other tables: lines of checks in the window, the largest checks,
# and balances of products changed in the window.
JOINED_MANIFEST = [
    mf.ManifestEntry(
        table="check_lines",
        fields="check_lines.check_id, check_lines.sync_id, product_id, qty ",
        join="JOIN check_headers ON check_headers.check_id = check_lines.check_id",
        filter="check_headers.business_date BETWEEN DATE() - 5 AND DATE()",
    ),
    mf.ManifestEntry(
        table="check_headers", fields="check_id, sync_id, service_id", order="total DESC NULLS LAST, check_id, sync_id", limit="5000"
    ),
    mf.ManifestEntry(
        table="stock_balances",
        join="JOIN products ON products.product_id = stock_balances.product_id",
        filter="CAST(products.modified_at AS DATE) BETWEEN DATE() - 5 AND DATE()",
    ),
]


def _written_extracts(spark: SparkSession, base: str, manifest: list[mf.ManifestEntry], as_of) -> list[tuple[str, DataFrame]]:
    """Run a manifest and write each entry's extract; returns table names and what was written."""
    run = new_run_dir(spark, "extracts")
    extracts = mf.manifest_extract(lambda t: read_table(spark, base, t.lower()), manifest, as_of)
    return [(e.table, sinks.write_new(df, f"{run}/{i}-{e.table}")) for i, (e, df) in enumerate(extracts)]


def manifest_extract(spark: SparkSession, base: str, manifest=None, as_of=AS_OF) -> DataFrame:
    """Run every active manifest entry, write each extract, report rows and columns."""
    reports = [
        written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(written.columns)).alias("column_count")
        )
        for name, written in _written_extracts(spark, base, POS_MANIFEST if manifest is None else manifest, as_of)
    ]
    return reduce(DataFrame.unionByName, reports)


def manifest_joined_extracts(spark: SparkSession, base: str, manifest=None, as_of=AS_OF) -> DataFrame:
    """Run entries that join, sort and limit, and report which batches' rows each extract holds."""
    reports = [
        written.groupBy(F.lit(name).alias("table_name"), "sync_id").agg(
            F.count(F.lit(1)).alias("row_count"), F.first(F.lit(",".join(written.columns))).alias("columns")
        )
        for name, written in _written_extracts(spark, base, JOINED_MANIFEST if manifest is None else manifest, as_of)
    ]
    return reduce(DataFrame.unionByName, reports)


def extract_fields(spark: SparkSession, base: str) -> DataFrame:
    """Check lines reduced to a listed, partly table-qualified field list."""
    lines = read_table(spark, base, "check_lines")
    return mf.extract_fields(lines, "check_lines", "check_lines.check_id, check_lines.line_no, product_id, qty ")


def extract_rolling_window(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Check lines of the six business dates ending on the batch date."""
    return mf.extract_rolling_window(read_table(spark, base, "check_lines"), ROLLING_FILTER, as_of)


def extract_join(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Check lines whose check header falls in the rolling window (lines never multiply)."""
    return mf.extract_join(lambda t: read_table(spark, base, t), JOINED_MANIFEST[0], as_of)


def extract_order_limit(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    """The largest checks by total, ranked (a top-k extract)."""
    headers = read_table(spark, base, "check_headers")
    top = mf.extract_order_limit(headers, "total DESC NULLS LAST, check_id ASC, sync_id ASC", str(limit))
    return top.select("rank", *headers.columns)


def staged_file_load(spark: SparkSession, staging_path: str) -> DataFrame:
    """Load staged check-line files with the fixed schema and append their load history."""
    rows = staged.staged_file_load(spark, staging_path, SCHEMAS["check_lines"])
    history = staged.load_history(rows)
    return sinks.append(history, new_run_dir(spark, "load_history"))


def clustered_write(spark: SparkSession, base: str) -> DataFrame:
    """Check lines laid out by business date, sorted by check and line inside files."""
    lines = read_table(spark, base, "check_lines")
    return sinks.clustered_write(lines, new_run_dir(spark, "lines_by_date"), ["business_date"], ["check_id", "line_no"])


def map_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every check's payment code with its equivalence labels and sort order."""
    headers = read_table(spark, base, "check_headers")
    labelled = label_codes(headers, "payment_code", read_table(spark, base, "code_map"), "PAY")
    return labelled.select("check_id", "sync_id", "payment_code", "eq1", "eq2", "order1")
