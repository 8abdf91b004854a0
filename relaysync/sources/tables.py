"""Fixed schemas of the control and replicated tables, and a reader that applies them.

Every job reads its inputs with an explicit schema: no inference pass over the
files, stable types across batches, and only the columns a plan uses are read
(Parquet column pruning and filter pushdown still apply).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # Registered sending installations and their store records.
    "services": (
        "service_id string, last_local_ts timestamp_ntz, sync_date date, timezone string, "
        "service_day string, num_days int, last_sync_id bigint, company string, name string, "
        "group1 string, mergedb string"
    ),
    "service_stores": (
        "service_id string, store string, last_local_ts timestamp_ntz, sync_date date, "
        "timezone string, service_day string, num_days int, name string, group1 string, "
        "last_sync_id bigint"
    ),
    "date_overrides": "service_id string, tag string, c_date timestamp_ntz",
    "code_map": (
        "code_type string, code string, eq1 string, eq2 string, order1 int, "
        "last_change timestamp_ntz, applied tinyint"
    ),
    # Batch registry, phase calls, per-batch table policies, file loads.
    "sync_batches": "sync_id bigint, service_id string, sync_utc timestamp_ntz",
    "sync_requests": (
        "request_id bigint, service_id string, sync_id bigint, phase string, "
        "requested_utc timestamp_ntz"
    ),
    "batch_tables": (
        "rid bigint, sync_id bigint, table_name string, comment1 string, comment2 string"
    ),
    "load_history": "file_name string, load_utc timestamp_ntz",
    # Replicated business tables as delivered by batches.
    "products": (
        "product_id bigint, sync_id bigint, service_id string, name string, unit string, "
        "price decimal(18,4), created_at timestamp_ntz, modified_at timestamp_ntz"
    ),
    "check_headers": (
        "check_id bigint, sync_id bigint, service_id string, business_date date, "
        "opened_at timestamp_ntz, closed_at timestamp_ntz, modified_at timestamp_ntz, "
        "total decimal(18,2), guests int, payment_code string, rev_center string"
    ),
    "check_lines": (
        "check_id bigint, line_no int, sync_id bigint, business_date date, product_id bigint, "
        "qty decimal(12,3), unit_price decimal(18,4), discount decimal(18,4), voided boolean, "
        "note string"
    ),
    "stock_balances": (
        "product_id bigint, warehouse string, ano int, mes int, sync_id bigint, "
        "service_id string, qty_in decimal(18,3), qty_out decimal(18,3), cost decimal(18,4)"
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` below ``base`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).check_headers`` reads that table."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
