"""The end-to-end run: every delivered table gets per-service targets drawn from its batches."""

from __future__ import annotations

from relaysync.plans import end_to_end
from relaysync.sources.tables import read_table


def test_end_to_end_summary(spark, odd_dir):
    out = end_to_end.sync_batch_end_to_end(spark, odd_dir).collect()
    keys = [(r.service_id, r.table_name) for r in out]
    assert len(keys) == len(set(keys))
    assert {r.table_name for r in out} <= set(end_to_end.POLICY_NAMES)
    assert all(r.rows > 0 for r in out)


def test_targets_hold_only_delivered_rows(spark, odd_dir):
    targets = end_to_end.apply_requested_batches(spark, odd_dir)
    for table, df in targets.items():
        delivered = read_table(spark, odd_dir, table)
        assert df.drop("target_service").subtract(delivered).count() == 0, table
