"""Dashboard and report KPIs: dwell, overstay, occupancy, arrivals and waits.

Every function takes the clock ``as_of`` explicitly (a ``timestamp_ntz``
column, see ``timecols.ntz``) so one refresh evaluates every KPI at the same
instant. Elapsed time is integer seconds; hours derive from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.config import (LONG_WAIT_HOURS, OVERSTAY_HOURS, OVERSTAY_HOURS_HISTORY,
                             RECENT_HOURS, SEA_ZONE, STATUS_DEPARTED, STATUS_IN_PORT)
from quayside.functions.timecols import (ceil_hour, hours_of, minus_hours, round_hours,
                                         round_ratio_2, seconds_between, seconds_interval,
                                         trunc_hour)
from quayside.operators.sequence import bucketed_lead, bucketed_running_sum


def not_sea(zone: Column, sea: str = SEA_ZONE) -> Column:
    """Every zone but exactly open water."""
    return ~zone.eqNullSafe(F.lit(sea))


def _with_names(calls: DataFrame, vessels: DataFrame | None, terminals: DataFrame | None,
                how: str = "left") -> DataFrame:
    """Attach ``ship_name`` (by mmsi) and ``terminal`` (by zone), exact matches."""
    out = calls
    if vessels is not None:
        out = out.join(vessels.select("mmsi", "ship_name"), "mmsi", how)
    if terminals is not None:
        out = out.join(terminals.select("zone", "terminal"), "zone", how)
    return out


def _dwell_seconds(as_of: Column) -> Column:
    return seconds_between(F.col("arrival_ts"), F.coalesce(F.col("departure_ts"), as_of))


def port_times(calls: DataFrame, vessels: DataFrame, terminals: DataFrame, as_of: Column,
               overstay_hours: float = OVERSTAY_HOURS, sea: str = SEA_ZONE) -> DataFrame:
    """Every terminal call with dwell, the overstay flag and its status; open calls run to as_of."""
    named = _with_names(calls.where(not_sea(F.col("zone"), sea)), vessels, terminals)
    secs = _dwell_seconds(as_of)
    return named.select(
        "mmsi", "ship_name", "terminal", "arrival_ts", "departure_ts",
        secs.alias("dwell_seconds"), hours_of(secs).alias("hours"),
        F.coalesce(secs > F.lit(int(overstay_hours * 3600)), F.lit(False)).alias("overstay"),
        F.when(F.col("departure_ts").isNull(), F.lit(STATUS_IN_PORT))
        .otherwise(F.lit(STATUS_DEPARTED)).alias("status"))


def call_times(calls: DataFrame, names: DataFrame, terminals: DataFrame, as_of: Column,
               overstay_hours: float = OVERSTAY_HOURS) -> DataFrame:
    """Time in port of calls without ids; a zone that has no terminal is shown by its code."""
    named = _with_names(calls, names, terminals)
    secs = _dwell_seconds(as_of)
    return named.select(
        "mmsi", "ship_name", "zone", F.coalesce("terminal", "zone").alias("terminal"), "arrival_ts",
        "departure_ts", secs.alias("dwell_seconds"), hours_of(secs).alias("hours"),
        (secs > F.lit(int(overstay_hours * 3600))).alias("overstay"),
        F.when(F.col("departure_ts").isNull(), F.lit(STATUS_IN_PORT))
        .otherwise(F.lit(STATUS_DEPARTED)).alias("status"))


def port_times_rounded(calls: DataFrame, vessels: DataFrame, terminals: DataFrame,
                       as_of: Column, overstay_hours: float = OVERSTAY_HOURS_HISTORY) -> DataFrame:
    """Every stored call, every zone, with rounded hours; the flag uses unrounded time."""
    named = _with_names(calls, vessels, terminals)
    secs = _dwell_seconds(as_of)
    return named.select(
        "call_id", "mmsi", "ship_name", "terminal", "arrival_ts", "departure_ts",
        round_hours(secs).alias("hours"),
        F.coalesce(secs > F.lit(int(overstay_hours * 3600)), F.lit(False)).alias("overstay"))


def active_overstays(times: DataFrame) -> DataFrame:
    """Overstays still in port, from ``port_times``."""
    return (times.where(F.col("overstay") & (F.col("status") == STATUS_IN_PORT))
            .select("mmsi", "ship_name", "terminal", "arrival_ts", "hours"))


def overstay_history(rounded: DataFrame) -> DataFrame:
    """Every overstay of ``port_times_rounded``, departed or not, longest first."""
    return (rounded.where(F.col("overstay"))
            .select("call_id", "ship_name", "terminal", "arrival_ts", "departure_ts", "hours")
            .orderBy(F.col("hours").desc()))


def vessels_in_port(calls: DataFrame, vessels: DataFrame, terminals: DataFrame,
                    as_of: Column, sea: str = SEA_ZONE) -> DataFrame:
    """Open terminal calls with a known vessel and terminal, and the time since arrival."""
    open_calls = calls.where(F.col("departure_ts").isNull() & not_sea(F.col("zone"), sea))
    named = _with_names(open_calls, vessels, terminals, how="inner")
    secs = seconds_between(F.col("arrival_ts"), as_of)
    return named.select("mmsi", "ship_name", "terminal", "arrival_ts",
                        secs.alias("elapsed_seconds"), hours_of(secs).alias("hours"))


def vessels_in_port_recent(calls: DataFrame, vessels: DataFrame, terminals: DataFrame,
                           as_of: Column, hours: float = RECENT_HOURS) -> DataFrame:
    """Open calls that began strictly within the last ``hours``, any zone."""
    recent = calls.where(F.col("departure_ts").isNull()
                         & (F.col("arrival_ts") > minus_hours(as_of, hours)))
    named = _with_names(recent, vessels, terminals)
    return named.select("mmsi", "ship_name", "terminal", "arrival_ts",
                        round_hours(seconds_between(F.col("arrival_ts"), as_of)).alias("hours"))


def vessels_in_port_recent_last_ping(calls: DataFrame, last_ping: DataFrame, vessels: DataFrame,
                                     terminals: DataFrame, as_of: Column,
                                     hours: float = RECENT_HOURS) -> DataFrame:
    """Open calls of vessels whose last ping (``mmsi, last_ping_ts``) is within ``hours``."""
    heard = last_ping.where(F.col("last_ping_ts") > minus_hours(as_of, hours))
    recent = calls.where(F.col("departure_ts").isNull()).join(heard, "mmsi")
    named = _with_names(recent, vessels, terminals)
    return named.select("mmsi", "ship_name", "terminal", "arrival_ts", "last_ping_ts",
                        round_hours(seconds_between(F.col("arrival_ts"), as_of)).alias("hours"))


def anchorage_from_calls(calls: DataFrame, vessels: DataFrame, as_of: Column,
                         sea: str = SEA_ZONE) -> DataFrame:
    """Open-water rows of the fact table and how long each wait lasted (to as_of if open)."""
    sea_calls = calls.where(F.col("zone") == F.lit(sea))
    named = _with_names(sea_calls, vessels, None)
    return named.select("mmsi", "ship_name", F.col("arrival_ts").alias("wait_start"),
                        _dwell_seconds(as_of).alias("wait_seconds"))


def _completed_terminal_calls(calls: DataFrame, sea: str) -> DataFrame:
    return calls.where(F.col("departure_ts").isNotNull() & not_sea(F.col("zone"), sea))


def terminal_dwell(calls: DataFrame, sea: str = SEA_ZONE) -> DataFrame:
    """Per zone code over completed calls: distinct vessels and mean dwell hours."""
    done = _completed_terminal_calls(calls, sea)
    secs = seconds_between(F.col("arrival_ts"), F.col("departure_ts"))
    return (done.groupBy("zone")
            .agg(F.count_distinct("mmsi").alias("vessel_count"),
                 F.sum(secs).alias("_secs"), F.count(F.lit(1)).alias("_n"))
            .select("zone", "vessel_count",
                    (F.col("_secs") / F.col("_n") / F.lit(3600.0)).alias("mean_hours")))


def terminal_scorecard(rounded: DataFrame) -> DataFrame:
    """Per terminal name over all calls: call count, mean rounded hours, overstays."""
    hundredths = F.round(F.col("hours") * 100).cast("long")
    return (rounded.groupBy("terminal")
            .agg(F.count(F.lit(1)).alias("call_count"), F.sum(hundredths).alias("_h"),
                 F.count_if(F.col("overstay")).alias("overstays"))
            .select("terminal", "call_count",
                    round_ratio_2(F.col("_h"), F.col("call_count") * 100).alias("mean_hours"),
                    "overstays"))


def call_counts(calls: DataFrame, sea: str = SEA_ZONE) -> DataFrame:
    """Per terminal zone: total, completed and still-open calls."""
    return (calls.where(not_sea(F.col("zone"), sea)).groupBy("zone")
            .agg(F.count(F.lit(1)).alias("total_calls"),
                 F.count("departure_ts").alias("closed_calls"),
                 F.count_if(F.col("departure_ts").isNull()).alias("open_calls")))


def arrivals_trend(calls: DataFrame, sea: str = SEA_ZONE) -> DataFrame:
    """Arrivals per hour bucket and terminal zone; hours without arrivals have no row."""
    return (calls.where(not_sea(F.col("zone"), sea))
            .groupBy(trunc_hour(F.col("arrival_ts")).alias("bucket_start"), "zone")
            .agg(F.count(F.lit(1)).alias("arrivals")))


def arrivals_by_hour_of_day(calls: DataFrame, sea: str = SEA_ZONE) -> DataFrame:
    """Arrivals by hour of day (UTC) and terminal zone over the whole history."""
    return (calls.where(not_sea(F.col("zone"), sea))
            .groupBy(F.hour("arrival_ts").alias("hour"), "zone")
            .agg(F.count(F.lit(1)).alias("arrivals")))


def terminal_occupancy(in_port: DataFrame) -> DataFrame:
    """Vessels in port per terminal, the total, and each terminal's share in percent.

    The per-terminal counts are a handful of rows, so the total is a window
    over that small result.
    """
    per = in_port.groupBy("terminal").agg(F.count(F.lit(1)).alias("vessels"))
    total = F.sum("vessels").over(Window.partitionBy())
    return (per.withColumn("total_vessels", total)
            .withColumn("share_pct", round_ratio_2(F.col("vessels"), F.col("total_vessels"),
                                                   scale=100)))


def dwell_time_quantiles(calls: DataFrame, accuracy: int = 10_000,
                         sea: str = SEA_ZONE) -> DataFrame:
    """Approximate median and 90th percentile of dwell hours per zone, completed calls.

    ``percentile_approx`` merges fixed-size sketches map-side, so the cost
    does not grow with a zone's number of calls; rank error is about 1/accuracy.
    """
    done = _completed_terminal_calls(calls, sea)
    hours = hours_of(seconds_between(F.col("arrival_ts"), F.col("departure_ts")))
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (done.groupBy("zone").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
            .select("zone", "calls", F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p90_hours")))


def anchorage_waits(runs: DataFrame, vessels: DataFrame, sea: str = SEA_ZONE) -> DataFrame:
    """Finished open-water runs (waits or passages) with rounded hours."""
    waits = runs.where((F.col("zone") == F.lit(sea)) & F.col("end_ts").isNotNull())
    named = _with_names(waits, vessels, None)
    return named.select("mmsi", "ship_name", F.col("start_ts").alias("wait_start"),
                        F.col("end_ts").alias("wait_end"),
                        round_hours(F.col("run_seconds")).alias("hours"))


def long_waits(waits: DataFrame, min_hours: float = LONG_WAIT_HOURS) -> DataFrame:
    """Waits whose rounded hours exceed ``min_hours``, longest first."""
    return (waits.where(F.col("hours") > F.lit(min_hours))
            .select("mmsi", "ship_name", "wait_start", "wait_end", "hours")
            .orderBy(F.col("hours").desc()))


def waiting_by_terminal(runs: DataFrame, sea: str = SEA_ZONE) -> DataFrame:
    """Finished open-water waits charged to the zone entered next: count and mean hours."""
    waits = runs.where((F.col("zone") == F.lit(sea)) & F.col("end_ts").isNotNull())
    return (waits.groupBy(F.col("next_zone").alias("zone"))
            .agg(F.count(F.lit(1)).alias("waits"), F.sum("run_seconds").alias("_secs"))
            .select("zone", "waits",
                    round_ratio_2(F.col("_secs"), F.col("waits") * 3600).alias("mean_hours")))


def ping_count_recent(cleaned: DataFrame, as_of: Column, hours: float = RECENT_HOURS) -> DataFrame:
    """Pings strictly after ``as_of - hours`` (no upper bound) and their distinct vessels."""
    recent = cleaned.where(F.col("ts") > minus_hours(as_of, hours))
    per_vessel = recent.groupBy("mmsi").agg(F.count(F.lit(1)).alias("_n"))
    return per_vessel.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("pings"),
                          F.count(F.lit(1)).alias("vessels"))


def daily_unique_vessels(track: DataFrame) -> DataFrame:
    """Distinct vessels and pings per UTC day of the track.

    Counted from (day, vessel) pairs pre-aggregated map-side, which is exact
    and costs one small shuffle of pairs rather than of pings.
    """
    pairs = (track.groupBy(F.to_date("ts").alias("day"), "mmsi")
             .agg(F.count(F.lit(1)).alias("_n")))
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("vessels"),
                                    F.sum("_n").cast("long").alias("pings"))


def dwell_from_calls(calls: DataFrame) -> DataFrame:
    """Per zone over closed calls with ``dwell_seconds``: distinct vessels and mean hours."""
    done = calls.where(F.col("departure_ts").isNotNull())
    return (done.groupBy("zone")
            .agg(F.count_distinct("mmsi").alias("vessel_count"),
                 F.sum("dwell_seconds").alias("_secs"), F.count(F.lit(1)).alias("_n"))
            .select("zone", "vessel_count",
                    (F.col("_secs") / F.col("_n") / F.lit(3600.0)).alias("mean_hours")))


def occupancy_timeline(calls: DataFrame, as_of: Column, sea: str = SEA_ZONE) -> DataFrame:
    """Vessels in port per terminal zone at each hour start where the count changes.

    A call counts at hour ``h`` when arrival <= h < departure (or ``as_of``
    while open). Each call contributes +1 at the first hour start at or after
    its arrival and -1 at the first at or after its end; a running sum per
    zone over those few event hours gives the count, so no call is expanded
    into hours. Hours where arrivals and departures cancel have no row, and a
    call that does not end after it arrives never counts.
    """
    end = F.coalesce(F.col("departure_ts"), as_of)
    terminal = calls.where(not_sea(F.col("zone"), sea) & (end > F.col("arrival_ts")))

    events = (terminal.select("zone", ceil_hour(F.col("arrival_ts")).alias("hour"),
                              F.lit(1).alias("delta"))
              .unionByName(terminal.select("zone", ceil_hour(end).alias("hour"),
                                   F.lit(-1).alias("delta"))))
    per_hour = events.groupBy("zone", "hour").agg(F.sum("delta").alias("_d")).where("_d != 0")
    running = Window.partitionBy("zone").orderBy("hour")
    return per_hour.select("zone", F.col("hour").alias("hour_start"),
                           F.sum("_d").over(running).cast("long").alias("vessels_in_port"))


def berth_overlap(calls: DataFrame, capacity: DataFrame, as_of: Column, sea: str = SEA_ZONE) -> DataFrame:
    """Per terminal zone and hour, the most calls present at one moment, against the berths.

    Arrivals and ends are swept in order of time. The count that holds from one such
    moment to the next belongs to every hour in between, so that hours in which nothing
    happens are there as well. A call that ends when another begins doesn't overlap it.
    """
    end = F.coalesce(F.col("departure_ts"), as_of)
    present = calls.where(not_sea(F.col("zone"), sea) & (end > F.col("arrival_ts")))
    moments = (present.select("zone", F.col("arrival_ts").alias("ts"), F.lit(1).alias("change"))
               .unionByName(present.select("zone", end.alias("ts"), F.lit(-1).alias("change")))
               .groupBy("zone", "ts").agg(F.sum("change").alias("change"))
               .withColumn("bucket", F.to_date("ts")))
    counted = bucketed_lead(bucketed_running_sum(moments, ["zone"], "ts", "change", "calls"), ["zone"], "ts", [])
    hours = F.sequence(trunc_hour(F.col("ts")), trunc_hour(F.col("next_ts") - seconds_interval(1)),
                       F.expr("INTERVAL 1 HOUR"))
    peaks = (counted.where("calls > 0").select("zone", "calls", F.explode(hours).alias("hour_start"))
             .groupBy("zone", "hour_start").agg(F.max("calls").alias("peak_calls")))
    return peaks.join(capacity, "zone", "left").select(
        "zone", "hour_start", "peak_calls", "berths",
        F.when(F.col("berths") > 0, F.col("peak_calls") / F.col("berths")).alias("load"))


#: Known calls of a vessel, in one zone or at all, that weigh as much as what is usual for others.
USUAL_CALLS = 5


def predict_dwell(calls: DataFrame, learn_until: Column, sea: str = SEA_ZONE) -> DataFrame:
    """How many hours each call that arrives from ``learn_until`` on will last.

    Learned from the calls that had departed before. The median dwell of the zone, or of
    all calls where the zone has none, is drawn towards the vessel's own median there the
    more of its calls are known. Medians merge from sketches, so that no zone or vessel
    has to fit into one task.
    """
    terminal = calls.where(not_sea(F.col("zone"), sea)).withColumn(
        "actual_hours", hours_of(seconds_between(F.col("arrival_ts"), F.col("departure_ts"))))
    known = terminal.where(F.col("departure_ts") < learn_until)
    median = F.percentile_approx("actual_hours", 0.5, 10_000)
    overall = known.agg(median.alias("_all"))
    zones = known.groupBy("zone").agg(median.alias("_zone"))
    own = known.groupBy("mmsi", "zone").agg(median.alias("_own"), F.count("*").alias("_n"))
    usual = F.coalesce("_zone", "_all", F.lit(0.0))
    share = F.coalesce(F.col("_n") / (F.col("_n") + USUAL_CALLS), F.lit(0.0))
    asked = terminal.where(F.col("arrival_ts") >= learn_until)
    return (asked.join(own, ["mmsi", "zone"], "left").join(zones, "zone", "left")
            .join(F.broadcast(overall), F.lit(True), "left")  # one row
            .select("call_id", "mmsi", "zone", "arrival_ts",
                    F.greatest(usual + share * (F.coalesce("_own", usual) - usual), F.lit(0.0))
                    .alias("predicted_hours"), "actual_hours"))


def compare_calls(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per zone of the calls ``before``, how many calls and mean hours there were and are."""
    def figures(calls: DataFrame, name: str) -> DataFrame:
        return calls.groupBy("zone").agg(
            F.count("*").alias(f"calls_{name}"),
            (F.sum("dwell_seconds") / F.count("dwell_seconds") / F.lit(3600.0)).alias(f"mean_hours_{name}"))
    return figures(before, "before").join(figures(after, "after"), "zone", "left").select(
        "zone", "calls_before", F.coalesce("calls_after", F.lit(0)).alias("calls_after"),
        "mean_hours_before", "mean_hours_after")


def terminal_panel(zones: DataFrame, track: DataFrame, calls: DataFrame, as_of: Column,
                   hours: float = RECENT_HOURS) -> DataFrame:
    """One row for each of ``zones`` with its vessels, recent pings, calls, occupancy and dwell."""
    recent = F.col("ts") > minus_hours(as_of, hours)
    last = track.groupBy("mmsi").agg(F.max(F.struct("ts", "zone")).alias("last")).select("last.*")
    vessels = last.where(recent).groupBy("zone").agg(F.count("*").alias("vessels_on_map"))
    pings = track.where(recent).groupBy("zone").agg(F.count("*").alias("pings_24h"))
    counted = calls.groupBy("zone").agg(
        F.count("*").alias("total_calls"), F.count("departure_ts").alias("closed_calls"),
        (F.sum("dwell_seconds") / F.count("dwell_seconds") / F.lit(3600.0)).alias("mean_hours"))
    joined = zones.join(vessels, "zone", "left").join(pings, "zone", "left").join(counted, "zone", "left")
    filled = joined.fillna(0, ["vessels_on_map", "pings_24h", "total_calls", "closed_calls"]).withColumn(
        "open_calls", F.col("total_calls") - F.col("closed_calls"))
    all_open = F.sum("open_calls").over(Window.partitionBy())  # a row for each configured terminal
    return filled.select(
        "zone", "vessels_on_map", "pings_24h", "total_calls", "closed_calls", "open_calls",
        F.when(all_open > 0, 100 * F.col("open_calls") / all_open).alias("share_pct"), "mean_hours")


def calendar(first: Column, last: Column) -> Column:
    """Days from ``first`` to ``last`` inclusive, as an array to explode."""
    return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))
