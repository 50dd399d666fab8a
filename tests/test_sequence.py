"""Bucketed lead and row numbering equal the plain per-key windows, for any bucket width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators.sequence import (bucketed_last_before, bucketed_lead,
                                         bucketed_row_number)


def frame(spark, seed, n=400):
    rnd = random.Random(seed)
    rows, used = [], set()
    while len(rows) < n:
        key, t = rnd.choice("abcd"), rnd.randrange(0, 5000)
        if (key, t) in used:
            continue
        used.add((key, t))
        rows.append((key, t, rnd.choice([None, "x", "y", "z"])))
    return spark.createDataFrame(rows, "k string, t long, v string")


@pytest.mark.parametrize("width", [1, 7, 100, 10_000])
@pytest.mark.parametrize("seed", [1, 2])
def test_bucketed_lead_equals_window_lead(spark, width, seed):
    df = frame(spark, seed).withColumn("bucket", F.floor(F.col("t") / width))
    got = bucketed_lead(df, ["k"], "t", ["v"]).select("k", "t", "next_t", "next_v")
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lead("t").over(w).alias("next_t"),
                     F.lead("v").over(w).alias("next_v"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("width", [1, 50, 10_000])
def test_bucketed_row_number_equals_row_number(spark, width):
    df = frame(spark, 3).withColumn("bucket", F.floor(F.col("t") / width))
    got = bucketed_row_number(df, ["k"], "t", "n").select("k", "t", "n")
    want = df.select("k", "t", F.row_number().over(Window.partitionBy("k").orderBy("t"))
                     .alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("width", [1, 13, 10_000])
def test_bucketed_last_before_equals_brute_force(spark, descending, width):
    rnd = random.Random(width + descending)
    rows = []
    for key in "ab":
        for t in rnd.sample(range(0, 3000), 150):
            value = rnd.choice([None, None, None, rnd.randrange(100)])
            rows.append((key, t, value))
    df = spark.createDataFrame(rows, "k string, t long, v long") \
        .withColumn("bucket", F.floor(F.col("t") / width))
    got = {(r.k, r.t): r.out for r in
           bucketed_last_before(df, ["k"], ["t"], "v", "out", descending=descending).collect()}
    for key in "ab":
        seq = sorted((t, v) for k, t, v in rows if k == key)
        if descending:
            seq = seq[::-1]
        last = None
        for t, v in seq:
            assert got[(key, t)] == last, (key, t)
            if v is not None:
                last = v
