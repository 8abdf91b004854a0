"""Blocked sequence helpers equal the plain per-key windows they replace."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from relaysync.operators import sequence


@pytest.fixture(scope="module")
def seq(spark):
    rnd = random.Random(7)
    rows = []
    for key in ["hot", "a", "b"]:
        n = 60 if key == "hot" else 7
        for o in rnd.sample(range(200), n):
            rows.append((key, o, rnd.choice([None, 1, 2, 3]), rnd.randint(0, 9)))
    return spark.createDataFrame(rows, "k string, o int, v int, x int")


@pytest.mark.parametrize("block", [1, 3, 16, 4096])
def test_previous_row(spark, seq, block):
    w = Window.partitionBy("k").orderBy("o")
    want = {(r.k, r.o): (r.p is not None or r.po is not None, r.p) for r in seq.select(
        "k", "o", F.lag("v").over(w).alias("p"), F.lag("o").over(w).alias("po")).collect()}
    got = {(r.k, r.o): (r._has_prev, r._prev_v) for r in sequence.previous_row(seq, ["k"], "o", ["v"], block).collect()}
    assert got == want


@pytest.mark.parametrize("block", [1, 3, 16, 4096])
def test_next_value(spark, seq, block):
    w = Window.partitionBy("k").orderBy("o")
    want = {(r.k, r.o): r.n for r in seq.select("k", "o", F.lead("o").over(w).alias("n")).collect()}
    got = {(r.k, r.o): r._next for r in sequence.next_value(seq, ["k"], "o", block).collect()}
    assert got == want


@pytest.mark.parametrize("block", [1, 5, 4096])
def test_prefix_sums(spark, seq, block):
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = {
        (r.k, r.o): (r.n, r.s or 0, r.q or 0)
        for r in seq.select(
            "k", "o", F.count(F.lit(1)).over(w).alias("n"), F.sum("x").over(w).alias("s"),
            F.sum(F.col("x") * F.col("x")).over(w).alias("q"),
        ).collect()
    }
    got = {(r.k, r.o): (r._n_before, r._s_x, r._q_x) for r in sequence.prefix_sums(seq, ["k"], "o", ["x"], block).collect()}
    assert got == want


@pytest.mark.parametrize("block", [1, 7, 4096])
def test_as_of_finds_the_newest_version_not_above(spark, block):
    r = random.Random(3)
    versions = {(k, o): f"{k}-{o}" for k, o in {(r.randint(0, 3), r.randint(-5, 60)) for _ in range(40)}}
    asked = [(r.randint(0, 4), r.randint(-9, 70)) for _ in range(80)]
    known = spark.createDataFrame([(*k, v) for k, v in versions.items()], "k long, o long, v string")
    found = sequence.as_of(spark.createDataFrame(asked, "k long, o long"), known, ["k"], "o", "v", block).collect()
    newest = lambda k, o: versions.get((k, max((b for a, b in versions if a == k and b <= o), default=None)))
    assert sorted((x.k, x.o, x.v) for x in found) == sorted((k, o, newest(k, o)) for k, o in set(asked))
