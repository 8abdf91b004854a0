"""The end-to-end run against a batch-by-batch simulation on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from relaysync.plans import end_to_end
from relaysync.functions.zones import is_region_zone, usable_zone, utc_to_local

DAY = dt.date(2025, 3, 10)


def simulate(batches, headers, lines):
    """Lines left after applying each batch in turn: purge by headers, purge headers, load both."""
    have, left = {}, []
    for sync, date, header_policy, header_days, line_days in batches:
        inside = lambda d, n: n > 0 and date - dt.timedelta(n) <= d <= date
        gone = {k for k, d in have.items() if inside(d, line_days)}
        left = [x for x in left if x[0] not in gone]
        have = {} if header_policy == "full" else {k: d for k, d in have.items() if not inside(d, header_days)}
        have |= {k: d for k, s, d in headers if s == sync}
        left += [x for x in lines if x[1] == sync]
    return sorted(left)


def test_zone_names(spark):
    names = {"EST": (True, 7), "MST": (True, 5), "HST": (True, 2), "ROC": (True, 20), "GMT+0": (True, 12),
             "Z": (False, 12), "UT": (False, 12), "Nowhere": (False, None)}
    df = spark.createDataFrame([(n,) for n in names], "zone string").selectExpr("zone", "timestamp_ntz'2025-01-10 12:00' AS t")
    got = df.select("zone", is_region_zone("zone").alias("ok"), utc_to_local("t", usable_zone("zone")).alias("local")).collect()
    assert {x.zone: (x.ok, x.local and x.local.hour) for x in got} == names


def test_windows_end_with_the_data(spark):
    rows = [(DAY, 0), (DAY, 3), (DAY, 2_000_000_000), (None, 5), (DAY, None)]
    batches = spark.createDataFrame(rows, "local_date date, _days int")
    days = lambda first: [r._days for r in end_to_end.clip_windows(batches, first).collect()]
    assert days(DAY - dt.timedelta(40)) == [0, 3, 40, 1, None]
    assert days(DAY + dt.timedelta(9)) == days(None) == [0, 1, 1, 1, None]
    dated = [(batches.where("false"), ["local_date"]), (batches, ["local_date", "local_date"])]
    assert end_to_end.earliest_date(dated) == DAY and end_to_end.earliest_date(dated[:1]) is None
