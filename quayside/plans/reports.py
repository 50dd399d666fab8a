"""Dashboard and report jobs over the stored port-call fact and its dimensions.

Reports read the warehouse as the last refresh left it and evaluate every
elapsed time at that refresh's clock (``WAREHOUSE_CLOCK`` by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import OVERSTAY_HOURS, OVERSTAY_HOURS_HISTORY, WAREHOUSE_CLOCK
from quayside.functions.timecols import ntz
from quayside.operators import kpis, quality, tracks
from quayside.sources.tables import Tables


def port_times(spark: SparkSession, data_dir: str, as_of: str = WAREHOUSE_CLOCK,
               overstay_hours: float = OVERSTAY_HOURS) -> DataFrame:
    """Time in port of every terminal call, with overstay flag and status."""
    t = Tables(spark, data_dir)
    return kpis.port_times(t.port_calls, t.vessels, t.terminals, ntz(as_of), overstay_hours)


def port_times_rounded(spark: SparkSession, data_dir: str, as_of: str = WAREHOUSE_CLOCK,
                       overstay_hours: float = OVERSTAY_HOURS_HISTORY) -> DataFrame:
    """Time in port of every stored call, rounded, with the history overstay flag."""
    t = Tables(spark, data_dir)
    return kpis.port_times_rounded(t.port_calls, t.vessels, t.terminals, ntz(as_of),
                                   overstay_hours)


def active_overstays(spark: SparkSession, data_dir: str, as_of: str = WAREHOUSE_CLOCK) -> DataFrame:
    """Vessels still in port beyond the overstay threshold."""
    return kpis.active_overstays(port_times(spark, data_dir, as_of))


def overstay_history(spark: SparkSession, data_dir: str, as_of: str = WAREHOUSE_CLOCK) -> DataFrame:
    """Every call above the history threshold, departed or not, longest first."""
    return kpis.overstay_history(port_times_rounded(spark, data_dir, as_of))


def terminal_scorecard(spark: SparkSession, data_dir: str,
                       as_of: str = WAREHOUSE_CLOCK) -> DataFrame:
    """Calls, mean rounded hours and overstays per terminal name, open calls included."""
    return kpis.terminal_scorecard(port_times_rounded(spark, data_dir, as_of))


def terminal_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vessels and mean dwell hours per zone code over completed calls."""
    return kpis.terminal_dwell(Tables(spark, data_dir).port_calls)


def call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, completed and open calls per terminal zone."""
    return kpis.call_counts(Tables(spark, data_dir).port_calls)


def arrivals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per hour and terminal zone."""
    return kpis.arrivals_trend(Tables(spark, data_dir).port_calls)


def arrivals_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals by hour of day and terminal zone."""
    return kpis.arrivals_by_hour_of_day(Tables(spark, data_dir).port_calls)


def vessels_in_port(spark: SparkSession, data_dir: str, as_of: str = WAREHOUSE_CLOCK) -> DataFrame:
    """Open terminal calls of known vessels at known terminals."""
    t = Tables(spark, data_dir)
    return kpis.vessels_in_port(t.port_calls, t.vessels, t.terminals, ntz(as_of))


def terminal_occupancy(spark: SparkSession, data_dir: str,
                       as_of: str = WAREHOUSE_CLOCK) -> DataFrame:
    """Vessels in port per terminal and each terminal's share."""
    return kpis.terminal_occupancy(vessels_in_port(spark, data_dir, as_of))


def vessels_in_port_recent(spark: SparkSession, data_dir: str,
                           as_of: str = WAREHOUSE_CLOCK) -> DataFrame:
    """Open calls that began in the last 24 hours."""
    t = Tables(spark, data_dir)
    return kpis.vessels_in_port_recent(t.port_calls, t.vessels, t.terminals, ntz(as_of))


def vessels_in_port_recent_last_ping(spark: SparkSession, data_dir: str,
                                     as_of: str = WAREHOUSE_CLOCK) -> DataFrame:
    """Open calls of vessels heard in the last 24 hours before ``as_of``."""
    t = Tables(spark, data_dir)
    clock = ntz(as_of)
    heard = tracks.complete_pings(t.positions).where(F.col("ts") <= clock)
    last_ping = heard.groupBy("mmsi").agg(F.max("ts").alias("last_ping_ts"))
    return kpis.vessels_in_port_recent_last_ping(t.port_calls, last_ping, t.vessels,
                                                 t.terminals, clock)


def anchorage_from_calls(spark: SparkSession, data_dir: str,
                         as_of: str = WAREHOUSE_CLOCK) -> DataFrame:
    """Open-water rows of the fact table and how long each lasted."""
    t = Tables(spark, data_dir)
    return kpis.anchorage_from_calls(t.port_calls, t.vessels, ntz(as_of))


def dwell_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile dwell per terminal zone."""
    return kpis.dwell_time_quantiles(Tables(spark, data_dir).port_calls)


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls referring to vessels or zones missing from their dimensions."""
    t = Tables(spark, data_dir)
    return quality.find_orphans(t.port_calls, t.vessels, t.terminals)


def find_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, uniqueness and not-null violations in the dimensions and the fact."""
    t = Tables(spark, data_dir)
    return quality.find_key_violations(t.vessels, t.terminals, t.port_calls)


def terminal_occupancy_by_hour(spark: SparkSession, data_dir: str,
                               as_of: str = WAREHOUSE_CLOCK) -> DataFrame:
    """Vessels in port per terminal zone over time, at every hour the count changes."""
    return kpis.occupancy_timeline(Tables(spark, data_dir).port_calls, ntz(as_of))


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day spanned by the port-call fact, with date parts, the day's
    name padded to nine characters, and a weekend flag (Saturday, Sunday)."""
    calls = Tables(spark, data_dir).port_calls
    span = calls.agg(F.min(F.to_date("arrival_ts")).alias("first"),
                     F.max(F.to_date(F.coalesce("departure_ts", "arrival_ts"))).alias("last"))
    days = span.select(F.explode(kpis.calendar(F.col("first"), F.col("last"))).alias("date"))
    return days.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                       F.dayofmonth("date").alias("day"),
                       F.rpad(F.date_format("date", "EEEE"), 9, " ").alias("day_name"),
                       (F.weekday("date") >= 5).alias("is_weekend"))


def berth_overlap(spark: SparkSession, data_dir: str, as_of: str = WAREHOUSE_CLOCK) -> DataFrame:
    """Per terminal and hour, the peak number of simultaneous calls against its berths."""
    t = Tables(spark, data_dir)
    return kpis.berth_overlap(t.port_calls, t.berth_capacity, ntz(as_of))


def predict_dwell(spark: SparkSession, data_dir: str, learn_until: str = "2026-02-01 00:00:00") -> DataFrame:
    """The expected hours of every call that arrives from ``learn_until`` on, beside the actual ones."""
    return kpis.predict_dwell(Tables(spark, data_dir).port_calls, ntz(learn_until))
