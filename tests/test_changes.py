"""Changes per batch, and manifests that ask for incomplete days again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relaysync.plans import quality
from relaysync.sources import manifest as mf
from relaysync.sources.tables import read_table


def test_resend_manifests_cover_every_incomplete_day(spark, small_dir):
    runs = quality.plan_resends(spark, small_dir)
    asked = {r.service_id: mf.load_manifest(r.manifest) for r in quality.resend_manifests(runs).collect()}
    expected = runs.groupBy("service_id").agg(F.count("*").alias("n"), F.sum("without_lines").alias("bare")).collect()
    assert {r.service_id: 2 * r.n for r in expected} == {s: len(entries) for s, entries in asked.items()}
    some = max(expected, key=lambda r: r.bare)
    headers = [rows for e, rows in mf.manifest_extract(lambda t: read_table(spark, small_dir, t), asked[some.service_id], "2024-01-01")
               if e.table == "check_headers"]
    sent = {r.check_id for rows in headers for r in rows.where(F.col("service_id") == some.service_id).select("check_id").collect()}
    lines = read_table(spark, small_dir, "check_lines")
    assert len(sent - {r.check_id for r in lines.select("check_id").distinct().collect()}) >= some.bare > 0
