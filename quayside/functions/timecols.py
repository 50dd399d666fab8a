"""Column expressions for zoneless timestamps, elapsed time and rounding.

All timestamps are ``timestamp_ntz`` in UTC with whole seconds. Elapsed time is
kept as integer seconds; hours are derived from it, and rounding is done in
exact integer arithmetic (half away from zero), so results never depend on
binary floating-point representation.

Every expression here reads only calendar and clock fields, intervals and
string casts of the zoneless value. Spark's ``timestamp_diff`` and
``date_format`` reinterpret a zoneless time in the session time zone, which
moves wall-clock times that fall in a daylight-saving gap; these helpers give
the same answer whatever the session zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"

# Text layout of a whole-second time.
TIME_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def ntz(value: str | dt.datetime | Column) -> Column:
    """A ``timestamp_ntz`` literal (or column) from text like '2026-03-01 00:00:00'."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zoneless time, from its fields."""
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return (days * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
            + F.floor(F.second(ts)).cast("long"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``; null if either is null."""
    return epoch_seconds(end) - epoch_seconds(start)


def seconds_interval(seconds: int | Column) -> Column:
    """A day-time interval of ``seconds``."""
    secs = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def minus_hours(ts: Column, hours: float) -> Column:
    return ts - seconds_interval(int(round(hours * 3600)))


def hours_of(seconds: Column) -> Column:
    """Unrounded hours from integer seconds."""
    return seconds / F.lit(3600.0)


def _half_up_div(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to an integer, for integer inputs, den > 0."""
    return F.when(num >= 0, F.floor((num * 2 + den) / (den * 2))) \
        .otherwise(-F.floor((-num * 2 + den) / (den * 2))).cast("long")


def round_hours(seconds: Column) -> Column:
    """Hours from integer seconds, rounded half up to two decimals."""
    return _half_up_div(seconds, F.lit(36)) / F.lit(100.0)


def round_ratio_2(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half up to two decimals.

    Both inputs are integers, so the result is the exact half-up rounding of
    the rational value.
    """
    return _half_up_div(numerator.cast("long") * (scale * 100), denominator.cast("long")) \
        / F.lit(100.0)


def trunc_hour(ts: Column) -> Column:
    """``ts`` truncated to the hour, staying zoneless."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def ceil_hour(ts: Column) -> Column:
    """The first hour start at or after ``ts``."""
    floor = trunc_hour(ts)
    return F.when(floor == ts, ts).otherwise(floor + seconds_interval(3600))


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Integer bucket number of ``ts`` for buckets of ``bucket_seconds``."""
    return F.floor(epoch_seconds(ts) / F.lit(bucket_seconds)).cast("long")


def month_of(ts: Column) -> Column:
    """Calendar month of ``ts`` as yyyy-MM; null when ``ts`` is null."""
    return F.substring(ts.cast("string"), 1, 7)


def time_text(ts: Column) -> Column:
    """``ts`` as 'yyyy-MM-dd HH:mm:ss'."""
    return F.substring(ts.cast("string"), 1, 19)


def parse_whole_seconds(text: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' strictly; anything else gives null."""
    return F.when(text.rlike(TIME_LAYOUT), text.try_cast("timestamp_ntz"))


def cut_feed_time(time_utc: Column) -> Column:
    """The feed's nanosecond time text cut to whole seconds.

    Text before the first '.', or the first 19 characters when there is none;
    fractions are truncated, never rounded. The zone suffix is dropped.
    """
    return F.when(F.instr(time_utc, ".") > 0, F.substring_index(time_utc, ".", 1)) \
        .otherwise(F.substring(time_utc, 1, 19))


def feed_time_to_ts(time_utc: Column) -> Column:
    return parse_whole_seconds(cut_feed_time(time_utc))
