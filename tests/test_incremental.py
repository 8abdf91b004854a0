"""New batches applied to stored targets end where a replay of the whole history ends."""

from __future__ import annotations

from collections import Counter

from relaysync.plans import end_to_end, incremental
from relaysync.sources.tables import read_table
from tests.compare import norm_row


def test_new_batches_equal_a_full_replay(spark, odd_dir, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    outcomes = end_to_end.request_outcomes(spark, odd_dir)
    batches = end_to_end.table_batches(spark, odd_dir, outcomes)
    newest = batches.groupBy("_key").agg({"sync_id": "max"}).toDF("_key", "sync_id")
    last = batches.join(newest, ["_key", "sync_id"], "left_semi")

    def targets(read) -> dict[str, Counter]:
        columns = {t: ["target_service", *read_table(spark, odd_dir, t).columns] for t in incremental.TARGETS}
        return {t: Counter(norm_row(r) for r in read(t).select(c).collect()) for t, c in columns.items()}

    stored = lambda table: incremental.read_target(spark, store, table)
    incremental.start(spark, odd_dir, store, batches.join(newest, ["_key", "sync_id"], "left_anti"), outcomes)
    before = targets(stored)
    with monkeypatch.context() as crash:  # a run that stops before it writes the state
        crash.setattr(incremental, "_commit", lambda *a: None)
        incremental.apply_batches(spark, odd_dir, store, last, outcomes)
    assert targets(stored) == before

    report = incremental.apply_batches(spark, odd_dir, store, last, outcomes).collect()
    after, replayed = targets(stored), end_to_end.replay_tables(spark, odd_dir, batches)
    assert after == targets(replayed.__getitem__)
    assert len(report) == 4 * newest.count()
    for r in report:
        assert r.rows_after == r.rows_before - r.purged - r.replaced + r.loaded
    for table in incremental.TARGETS:
        mine = [r for r in report if r.table_name == table]
        assert sum(r.rows_before for r in mine) == before[table].total()
        assert sum(r.rows_after for r in mine) == after[table].total()

    # A second application changes nothing, also in tables without a key.
    assert incremental.apply_batches(spark, odd_dir, store, last, outcomes).count() == 0
    assert targets(stored) == after
