"""Stream results survive a crash before, during and after the write of a micro-batch."""

from __future__ import annotations

import datetime as dt

import pytest

from relaysync.streaming import epochs, jobs


def test_an_attempt_cut_short_does_not_count(spark, tmp_path):
    path, rows = str(tmp_path / "out"), spark.range(100)
    # Made up for the test: what a crash leaves of an epoch, without and with some of its files.
    (tmp_path / "out" / "epoch=0" / "attempt=a0" / "_temporary").mkdir(parents=True)
    rows.limit(25).write.parquet(f"{path}/epoch=0/attempt=a1")
    assert epochs.read_latest(spark, path, "id long").count() == epochs.read_all(spark, path, "id long").count() == 0
    epochs.write_epoch(rows, path, 0)
    epochs.write_epoch(rows.limit(3), path, 0)
    assert epochs.read_latest(spark, path, "id long").count() == epochs.read_all(spark, path, "id long").count() == 100
    epochs.write_epoch(rows.limit(7), path, 1)
    assert epochs.read_latest(spark, path, "id long").count() == 7
    assert epochs.read_latest(spark, path, "id long", before=1).count() == 100


def _products(spark, landing, out, checkpoint):
    at = dt.datetime(2024, 1, 1)
    rows = [(i % 50, 7, "s", "n", "u", None, at, at) for i in range(100)]
    spark.createDataFrame(rows, "product_id long, sync_id long, service_id string, name string, unit string, "
                          "price decimal(18,4), created_at timestamp_ntz, modified_at timestamp_ntz").write.parquet(landing)  # fmt: skip
    return lambda: jobs.start_product_upsert(spark, landing, out, checkpoint), lambda: jobs.read_product_target(spark, out), 50


def _headers(spark, landing, out, checkpoint):
    rows = [(i, 1, "s", dt.date(2024, 1, 1 + i % 5), 2.0) for i in range(40)]
    df = spark.createDataFrame(rows, "check_id long, sync_id long, service_id string, business_date date, total double")
    df.withColumn("total", df.total.cast("decimal(18,2)")).write.parquet(landing)
    return lambda: jobs.start_daily_sales(spark, landing, out, checkpoint), lambda: jobs.read_daily_sales(spark, out), 5


def _loads(spark, landing, out, checkpoint):
    names = ["first-service", "other-service"]
    rows = [(f"{names[i % 2]}-{i}.csv", dt.datetime(2024, 1, 1, i)) for i in range(20)]
    spark.createDataFrame(rows, "file_name string, load_utc timestamp_ntz").write.parquet(landing)
    services = spark.createDataFrame([(n,) for n in names], "service_id string")
    return (
        lambda: jobs.start_latest_load(spark, landing, services, out, checkpoint),
        lambda: epochs.read_latest(spark, out, jobs.LATEST_LOAD_SCHEMA),
        2,
    )


@pytest.mark.parametrize("made", [_products, _headers, _loads])
@pytest.mark.parametrize("written", [False, True])
def test_a_restarted_stream_is_complete(spark, tmp_path, monkeypatch, made, written):
    start, read, expected = made(spark, *(str(tmp_path / n) for n in ("landing", "out", "checkpoint")))
    commit = epochs.commit

    def crash(*args):
        if written:
            commit(*args)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(epochs, "commit", crash)
    with pytest.raises(Exception, match="stopped by the test"):
        jobs.run_available(start())
    monkeypatch.setattr(epochs, "commit", commit)
    jobs.run_available(start())
    assert read().count() == expected


def test_daily_sales_follow_check_versions_without_python_per_check(spark, tmp_path, capsys):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    # Made up for the test: (check, batch, date, total), as they land in each micro-batch.
    landed = [
        [(1, 5, first, 10), (1, 5, first, 10), (1, 4, second, 99), (2, 5, first, None), (None, 5, second, 3)],
        [(1, 3, second, 99), (1, 5, first, 10), (2, 6, first, 7), (3, 6, second, 1), (None, 6, second, 4)],
        [(1, 7, second, 20), (2, 8, first, None), (1, 6, first, 50)],
    ]
    expected = [
        {("s", first, 2, 10), ("s", second, 1, 3)},
        {("s", first, 2, 17), ("s", second, 2, 5)},
        {("s", first, 1, None), ("s", second, 3, 25)},
    ]
    for i, (rows, days) in enumerate(zip(landed, expected)):
        df = spark.createDataFrame(rows, "check_id long, sync_id long, business_date date, total int")
        df = df.selectExpr("check_id", "sync_id", "'s' service_id", "business_date", "cast(total as decimal(18,2)) total")
        df.write.parquet(f"{landing}/{i}")
        query = jobs.start_daily_sales(spark, f"{landing}/*", out, checkpoint)
        jobs.run_available(query)
        query.explain()
        assert "Pandas" not in capsys.readouterr().out
        assert {tuple(r) for r in jobs.read_daily_sales(spark, out).collect()} == days
