"""Edge cases of the date, zone, purge and policy logic, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from relaysync.functions.ordering import greatest_row
from relaysync.operators import audit, calendar as cal, clock, control, purge

D = dt.date
T = dt.datetime


def test_calendar_sizes_and_rows(spark):
    days = cal.day_calendar(spark, "2011-01-01", "2022-01-01")
    assert days.count() == 4018
    assert cal.month_calendar(days).count() == 132
    rows = {r.t: r for r in days.where(F.col("t").isin(D(2011, 1, 1), D(2016, 1, 1), D(2017, 3, 29), D(2018, 12, 31))).collect()}
    assert tuple(rows[D(2011, 1, 1)])[1:] == (2011, 1, 1, 52, 1, 6, "Enero", "Ene", "Sábado", "Sáb")
    assert tuple(rows[D(2016, 1, 1)])[1:] == (2016, 1, 1, 53, 1, 5, "Enero", "Ene", "Viernes", "Vie")
    assert tuple(rows[D(2017, 3, 29)])[1:] == (2017, 3, 29, 13, 1, 3, "Marzo", "Mar", "Miércoles", "Mié")
    assert tuple(rows[D(2018, 12, 31)])[1:] == (2018, 12, 31, 1, 4, 1, "Diciembre", "Dic", "Lunes", "Lun")


def test_month_calendar_ids_are_gapless_in_date_order(spark):
    months = cal.month_calendar(cal.day_calendar(spark, "2023-11-01", "2024-03-01")).orderBy("id").collect()
    assert [(r.id, r.y, r.m, r.mn, r.smn, r.control) for r in months] == [
        (1, 2023, 11, "Noviembre", "Nov", None),
        (2, 2023, 12, "Diciembre", "Dic", None),
        (3, 2024, 1, "Enero", "Ene", None),
        (4, 2024, 2, "Febrero", "Feb", None),
    ]


def test_previous_business_day(spark):
    bcal = cal.business_calendar(cal.day_calendar(spark, "2011-01-01", "2022-01-01"), cal.default_business_week(spark))
    prev = cal.previous_business_days(bcal)
    anchors = spark.createDataFrame(
        [(D(2017, 3, 26),), (D(2017, 3, 27),), (D(2017, 3, 28),), (D(2011, 1, 3),), (D(2024, 1, 10),)], "anchor date"
    )
    got = {
        r.anchor: (r.yesterday, r.day_before_yesterday)
        for r in anchors.join(prev, anchors.anchor == prev.t, "left").collect()
    }
    assert got == {
        D(2017, 3, 26): (D(2017, 3, 24), D(2017, 3, 23)),
        D(2017, 3, 27): (D(2017, 3, 24), D(2017, 3, 23)),
        D(2017, 3, 28): (D(2017, 3, 27), D(2017, 3, 24)),
        D(2011, 1, 3): (None, None),
        D(2024, 1, 10): (None, None),
    }


def _services(spark, rows):
    return spark.createDataFrame(rows, "service_id string, timezone string, sync_date date, service_day string")


def test_local_time_rules(spark):
    services = _services(spark, [("a", "UTC", None, None), ("b", "UTC", None, None), ("c", None, None, None),
                                 ("e", "Central Standard", None, None)])
    stores = spark.createDataFrame(
        [("a", "America/Mexico_City"), ("b", "  "), ("x", None)], "service_id string, timezone string"
    )
    batches = spark.createDataFrame(
        [(1, "a", T(2017, 3, 30, 2, 30)), (2, "b", T(2017, 3, 30, 2, 30)), (3, "c", T(2017, 3, 30, 2, 30)),
         (4, "d", T(2017, 3, 30, 2, 30)), (5, "e", T(2017, 3, 30, 2, 30)), (5, "e", T(2017, 3, 30, 2, 30))],
        "sync_id bigint, service_id string, sync_utc timestamp_ntz",
    )
    blt = clock.batch_local_time(batches, clock.service_zones(services, stores))
    got = {r.sync_id: (r.zone, r.local_ts) for r in blt.collect()}
    assert got == {
        1: ("America/Mexico_City", T(2017, 3, 29, 20, 30)),
        2: ("UTC", T(2017, 3, 30, 2, 30)),
        3: ("US/Eastern", T(2017, 3, 29, 22, 30)),
        4: (None, None),
        5: ("Central Standard", None),
    }


def test_service_date_rules(spark):
    s = _services(spark, [
        ("today", None, D(2017, 3, 29), "today"), ("odd", None, D(2017, 3, 29), "next"),
        ("tom", None, D(2017, 3, 29), "Tomorrow "), ("null", None, D(2017, 3, 29), None),
        ("empty", None, D(2017, 3, 29), ""), ("pinned", None, D(2017, 3, 29), "today"),
        ("nodate", None, None, "tomorrow"),
    ])
    o = spark.createDataFrame(
        [("pinned", "servicedate ", T(2017, 1, 2)), ("pinned", "serviceDate", T(2017, 1, 5)),
         ("today", "serviceDate", None)],
        "service_id string, tag string, c_date timestamp_ntz",
    )
    got = {r.service_id: r.service_date for r in clock.service_date(s, o).collect()}
    assert got == {
        "today": D(2017, 3, 29), "odd": D(2017, 3, 29), "tom": D(2017, 3, 30), "null": D(2017, 3, 30),
        "empty": D(2017, 3, 30), "pinned": D(2017, 1, 5), "nodate": None,
    }


def test_window_purge_and_children(spark):
    parents = spark.createDataFrame(
        [(1, T(2017, 3, 24), None), (2, T(2017, 3, 23, 23, 59, 59), None), (3, T(2016, 1, 1), T(2017, 3, 29, 23, 59, 59)),
         (4, T(2017, 3, 30), None), (5, None, None)],
        "id int, created timestamp_ntz, modified timestamp_ntz",
    )
    kept = purge.purge_window(parents, ["created", "modified"], "2017-03-29", 5)
    assert sorted(r.id for r in kept.collect()) == [2, 4, 5]
    assert purge.purge_window(parents, ["created", "modified"], "2017-03-29", 0).count() == 5
    children = spark.createDataFrame([(1,), (2,), (3,), (3,), (9,)], "id int")
    left = purge.purge_children(children, parents, ["id"], ["created", "modified"], "2017-03-29", 5)
    assert sorted(r.id for r in left.collect()) == [2, 9]


def test_period_purges(spark):
    rows = spark.createDataFrame(
        [(2015, 12), (2016, 11), (2016, 12), (2017, 1), (2017, 2), (2030, 5), (None, 1), (2017, None)],
        "ano int, mes int",
    )
    years = {(r.ano, r.mes) for r in purge.purge_years(rows, "ano", "2017-01-10").collect()}
    assert years == {(2015, 12), (None, 1)}
    months = {(r.ano, r.mes) for r in purge.purge_months(rows, "ano", "mes", "2017-01-10").collect()}
    assert months == {(2015, 12), (2016, 11), (2017, 2), (2030, 5), (None, 1), (2017, None)}
    same_year = {(r.ano, r.mes) for r in purge.purge_months(rows, "ano", "mes", "2017-01-10", cross_year=False).collect()}
    assert (2016, 12) in same_year and (2017, 1) not in same_year


def test_policy_labels(spark):
    bt = spark.createDataFrame(
        [(1, "-1", ""), (2, "5", None), (3, "0", None), (4, "-2", ""), (5, "", ""), (6, "0", "Last Year + YTD "),
         (7, None, "last month + mtd"), (8, "-1", "last month + mtd"), (9, " 5", None), (10, "5.0", None),
         (11, "abc", None), (12, "-1 ", None), (13, "2.5", None)],
        "rid bigint, comment1 string, comment2 string",
    ).withColumn("sync_id", F.lit(1).cast("bigint")).withColumn("table_name", F.lit("T"))
    got = {r.rid: (r.policy, r.days) for r in control.refresh_policy(bt).collect()}
    assert got == {
        1: ("full", None), 2: ("window", 5), 3: ("none", None), 4: ("none", None), 5: ("none", None),
        6: ("years", None), 7: ("months", None), 8: ("full", None), 9: ("window", 5), 10: ("window", 5),
        11: ("none", None), 12: ("full", None), 13: ("window", 3),
    }
    _, bad = control.quarantine_batch_tables(bt.unionByName(
        spark.createDataFrame([(14, "1", None, 1, "  ")], "rid bigint, comment1 string, comment2 string, sync_id bigint, table_name string")
    ))
    assert {r.rid: r.reason for r in bad.collect()} == {11: "bad_comment1", 13: "day_fraction", 14: "blank_table"}


def test_greatest_row_puts_null_lowest(spark):
    df = spark.createDataFrame(
        [(1, 5, None, "b"), (1, 5, 3, "a"), (1, 4, 9, "z"), (2, None, None, "x"), (2, None, None, "x")],
        "k int, s int, m int, v string",
    )
    got = {r.k: (r.s, r.m, r.v) for r in greatest_row(df, ["k"], ["s", "m"]).collect()}
    assert got == {1: (5, 3, "a"), 2: (None, None, "x")}


def test_key_audit_counts_repeats_and_nulls(spark):
    # Made-up check lines: an exact repeat, a key clash with other content, a NULL key part.
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 1, "a"), (2, 1, "a"), (2, 1, "b"), (3, None, "c"), (4, 1, "d")],
        "check_id bigint, line_no int, note string",
    )
    got = {(r.check_id, r.line_no): (r.rows, r.distinct_rows, r.reason) for r in audit.key_audit(df, ["check_id", "line_no"]).collect()}
    assert got == {(1, 1): (2, 1, "duplicate"), (2, 1): (2, 2, "duplicate"), (3, None): (1, 1, "null")}
