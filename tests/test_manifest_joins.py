"""Manifest entries that join, sort and cap, on rows the tests make up."""

from __future__ import annotations

import datetime as dt

import pytest

from relaysync.sources.manifest import ManifestEntry, manifest_extract

DAY = dt.date(2025, 6, 15)


@pytest.fixture(scope="module")
def reader(spark):
    tables = {
        "lines": spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")], "id long, name string"),
        "heads": spark.createDataFrame(
            [(1, DAY), (1, DAY), (2, dt.date(2025, 6, 9)), (3, None), (None, DAY)], "id long, day date"
        ),
        "kinds": spark.createDataFrame([("a", "{x}"), ("a", "{x}"), ("b", "y")], "name string, kind string"),
    }
    return tables.__getitem__


def names(reader, *entries: ManifestEntry) -> list[list[str]]:
    return [[r.name for r in df.collect()] for _, df in manifest_extract(reader, list(entries), DAY)]


HEADS = "JOIN heads ON heads.id = lines.id"


def test_a_row_comes_once_for_all_its_matches_and_repeats_stay(reader):
    window = ManifestEntry("lines", join=HEADS, filter="heads.day BETWEEN DATE() - 5 AND DATE()")
    assert names(reader, window) == [["a", "a"]]
    never = ManifestEntry("lines", join=HEADS, filter="false")
    assert names(reader, never) == [[]]


def test_several_joins_and_entries_for_one_table(reader):
    both = ManifestEntry("lines", join=f"{HEADS} INNER JOIN kinds ON kinds.name = lines.name", filter="kinds.kind IN ('{x}', 'y')")
    plain = ManifestEntry("lines", filter="name = 'd'")
    skipped = ManifestEntry("lines", active="false")
    assert [sorted(x) for x in names(reader, both, plain, skipped)] == [["a", "a", "b"], ["d"]]


def test_sorting_by_a_column_that_is_not_extracted(reader):
    entry = ManifestEntry("lines", fields="lines.name ", order="id DESC NULLS LAST", limit="2")
    [(_, df)] = manifest_extract(reader, [entry], DAY)
    assert df.columns == ["name"] and [r.name for r in df.collect()] == ["c", "b"]


def test_unreadable_joins_and_caps_without_order_are_refused(reader):
    for entry in (ManifestEntry("lines", join="heads"), ManifestEntry("lines", join="JOIN heads"), ManifestEntry("lines", limit="3")):
        with pytest.raises(ValueError):
            manifest_extract(reader, [entry], DAY)
