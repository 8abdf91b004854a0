"""Steps that write: calendars built once, business weeks seeded once, layouts that
keep content, loads that append or replace."""

from __future__ import annotations

from collections import Counter

from relaysync.plans import calendars, extracts, refresh
from relaysync.sources.tables import read_table


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_day_calendar_build_is_skipped_when_rows_exist(spark, small_dir):
    built = calendars.build_day_calendar(spark, small_dir)
    path = built.inputFiles()[0].rsplit("/", 1)[0]
    again = calendars.build_day_calendar(spark, small_dir, existing_path=path)
    assert set(again.inputFiles()) == set(built.inputFiles())
    assert _rows(again) == _rows(built)


def test_seed_business_week_twice_equals_once(spark, small_dir):
    once = calendars.seed_business_week(spark, small_dir)
    path = {f.split("/service_id=")[0] for f in once.inputFiles()}.pop()
    twice = calendars.seed_business_week(spark, small_dir, existing_path=path)
    assert _rows(twice) == _rows(once)
    assert once.count() == 7 * read_table(spark, small_dir, "services").count()


def test_clustered_write_keeps_content_and_sorts_files(spark, odd_dir):
    lines = read_table(spark, odd_dir, "check_lines")
    laid = extracts.clustered_write(spark, odd_dir)
    assert _rows(laid) == _rows(lines)
    for f in laid.inputFiles()[:20]:
        keys = [(r.check_id, r.line_no) for r in spark.read.parquet(f).select("check_id", "line_no").collect()]
        assert keys == sorted(keys, key=lambda k: (k[0] is not None, k[0], k[1] is not None, k[1]))


def test_append_and_full_refresh(spark, odd_dir):
    assert _rows(refresh.append_load(spark, odd_dir)) == _rows(read_table(spark, odd_dir, "check_lines"))
    products = read_table(spark, odd_dir, "products")
    newest = max(r.sync_id for r in products.select("sync_id").collect())
    assert _rows(refresh.full_refresh(spark, odd_dir)) == _rows(products.where(products.sync_id == newest))
