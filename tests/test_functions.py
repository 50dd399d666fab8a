"""Exact half-up rounding, zoneless hour truncation and month labels."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from quayside.functions.timecols import (ceil_hour, epoch_seconds, minus_hours, month_of,
                                         round_hours, round_ratio_2, seconds_between,
                                         time_text, trunc_hour)


def half_up(value: Fraction) -> float:
    sign = -1 if value < 0 else 1
    q = (abs(value) * 100 + Fraction(1, 2)).__floor__()
    return sign * q / 100


def test_round_hours_is_exact(spark):
    secs = list(range(0, 200_000, 7)) + [18, 36, 54, 90, 162, 172_818, -18, -19, -17]
    df = spark.createDataFrame([(s,) for s in secs], "s long")
    got = {r.s: r.h for r in df.select("s", round_hours(F.col("s")).alias("h")).collect()}
    for s in secs:
        assert got[s] == half_up(Fraction(s, 3600)), s


def test_round_ratio(spark):
    rows = [(1, 3), (2, 3), (1, 8), (5, 6), (7, 16), (0, 5)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select(round_ratio_2(F.col("a"), F.col("b"), scale=100).alias("p")).collect()
    assert [r.p for r in got] == [half_up(Fraction(100 * a, b)) for a, b in rows]


def test_trunc_hour_and_month(spark):
    ts = [dt.datetime(2026, 2, 28, 23, 59, 59), dt.datetime(2026, 3, 1, 0, 0, 0),
          dt.datetime(1969, 12, 31, 23, 30, 5), None]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    got = df.select(trunc_hour(F.col("ts")).alias("h"), month_of(F.col("ts")).alias("m")).collect()
    assert [r.h for r in got] == [dt.datetime(2026, 2, 28, 23), dt.datetime(2026, 3, 1, 0),
                                  dt.datetime(1969, 12, 31, 23), None]
    assert [r.m for r in got] == ["2026-02", "2026-03", "1969-12", None]


def test_time_helpers_ignore_the_session_time_zone(spark):
    # 02:10:45 on 2026-03-08 does not exist on New York clocks; zoneless values must not move
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 0, 28, 43),
                                     dt.datetime(2026, 3, 8, 2, 10, 45))],
                                   "a timestamp_ntz, b timestamp_ntz")
        r = df.select(seconds_between(F.col("a"), F.col("b")).alias("s"),
                      epoch_seconds(F.col("b")).alias("e"),
                      trunc_hour(F.col("b")).alias("h"), ceil_hour(F.col("b")).alias("c"),
                      month_of(F.col("b")).alias("m"), time_text(F.col("b")).alias("t"),
                      minus_hours(F.col("b"), 24).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.s == 6122
    assert r.e == int((dt.datetime(2026, 3, 8, 2, 10, 45) - dt.datetime(1970, 1, 1)).total_seconds())
    assert r.h == dt.datetime(2026, 3, 8, 2) and r.c == dt.datetime(2026, 3, 8, 3)
    assert r.m == "2026-03" and r.t == "2026-03-08 02:10:45"
    assert r.d == dt.datetime(2026, 3, 7, 2, 10, 45)
