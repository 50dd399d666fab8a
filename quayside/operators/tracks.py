"""Vessel tracks: cleaned pings in time order, zone changes, visits and port calls.

A track is every staging row with a vessel id, both coordinates and a time,
keeping per vessel and second only the copy stored last (highest
``ingest_seq``). Pings are shuffled once, by vessel and time bucket, and in the
same stage become *stays*: runs of neighbouring pings in one zone. Zone changes,
visits and calls follow from the few stays. These too are bucketed in time (see
``sequence``), so one vessel with a large share of the rows is still spread
over many tasks.

Port calls follow the departure rule of the warehouse refresh, applied as if
the refresh ran after every ping:

* an arrival is a ping in a terminal zone whose zone differs (null-safely)
  from the vessel's previous ping; a vessel's first ping counts;
* a terminal stay's *leg* is the number of the vessel's open-water stays
  before it; the stays of one zone and leg form a *group*, which is *closed*
  once an open-water ping follows its last ping;
* the departure of arrival ``a`` is the last time of the group of the
  vessel's next ping in ``a``'s zone, if that group is closed.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quayside.config import DEFAULT_SHIP_NAME, SEA_ZONE, TRACK_BUCKET_SECONDS
from quayside.functions.timecols import minus_hours, month_of, seconds_between, time_bucket
from quayside.operators.sequence import (bucketed_last_before, bucketed_lead,
                                         bucketed_row_number, deal)
from quayside.session import work_dir
from quayside.sources.warehouse import write_and_read

TRACK_COLUMNS = ["mmsi", "ts", "ingest_seq", "ship_name", "zone", "lat", "lon"]


def is_sea(zone: Column, sea: str = SEA_ZONE) -> Column:
    """True for open water, false otherwise; a null zone is not sea."""
    return F.coalesce(zone == F.lit(sea), F.lit(False))


def is_terminal(zone: Column, sea: str = SEA_ZONE) -> Column:
    """True for a non-null zone other than open water (exact, case-sensitive)."""
    return zone.isNotNull() & (zone != F.lit(sea))


def complete_pings(positions: DataFrame) -> DataFrame:
    """Rows with a vessel id, both coordinates and a time."""
    return positions.where(F.col("mmsi").isNotNull() & F.col("lat").isNotNull()
                           & F.col("lon").isNotNull() & F.col("ts").isNotNull())


def track_pings(positions: DataFrame, bucket_seconds: int = TRACK_BUCKET_SECONDS,
                merge_small: bool = False) -> DataFrame:
    """Cleaned, deduplicated pings, hash-clustered by ``(mmsi, bucket)``.

    One shuffle places each vessel-bucket in one partition; the dedup and all
    later per-track windows then run without further shuffles of the pings.
    With ``merge_small`` Spark may merge partitions, so that a small batch is
    stored in few files.
    """
    cols = [c for c in TRACK_COLUMNS if c in positions.columns]
    pings = complete_pings(positions).select(*cols).withColumn("bucket", time_bucket(F.col("ts"), bucket_seconds))
    pings = pings.repartition("mmsi", "bucket") if merge_small else deal(pings, "mmsi", "bucket")
    last_copy = Window.partitionBy("mmsi", "bucket", "ts").orderBy(F.col("ingest_seq").desc())
    return (pings.withColumn("_copy", F.row_number().over(last_copy))
                 .where(F.col("_copy") == 1).drop("_copy"))


def zone_stays(track: DataFrame) -> DataFrame:
    """Runs of a vessel's neighbouring pings in one zone, cut at bucket ends.

    Columns: mmsi, bucket, zone, ts (first ping) and last_ts. Computed where the
    track's pings lie, without another shuffle.
    """
    in_bucket = Window.partitionBy("mmsi", "bucket").orderBy("ts")
    goes_on = F.lag("ts").over(in_bucket).isNotNull() & F.lag("zone").over(in_bucket).eqNullSafe(F.col("zone"))
    return (track.withColumn("_new", (~goes_on).cast("int"))
            .withColumn("_stay", F.sum("_new").over(in_bucket))
            .groupBy("mmsi", "bucket", "_stay", "zone")
            .agg(F.min("ts").alias("ts"), F.max("ts").alias("last_ts"))
            .select("mmsi", "bucket", "zone", "ts", "last_ts"))


def annotate_track(track: DataFrame, sea: str = SEA_ZONE) -> DataFrame:
    """The stays of ``track``, see ``annotate_stays``."""
    return annotate_stays(zone_stays(track), sea)


def annotate_stays(stays: DataFrame, sea: str = SEA_ZONE) -> DataFrame:
    """Add ``previous_zone``, ``is_first``, ``is_sea``, ``is_terminal``, ``leg`` and
    ``total_sea`` (the vessel's open-water stays) to each stay."""
    sea_flag = is_sea(F.col("zone"), sea)
    flagged = stays.withColumns({"is_sea": sea_flag, "is_terminal": is_terminal(F.col("zone"), sea)})
    local = Window.partitionBy("mmsi", "bucket").orderBy("ts")
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (flagged
               .withColumn("_lprev_zone", F.lag("zone").over(local))
               .withColumn("_lhas_prev", F.lag("ts").over(local).isNotNull())
               .withColumn("_lsea", F.coalesce(F.sum(F.col("is_sea").cast("long")).over(before),
                                               F.lit(0))))
    by_bucket = Window.partitionBy("mmsi").orderBy("bucket")
    summary = (stays.groupBy("mmsi", "bucket")
               .agg(F.sum(sea_flag.cast("long")).alias("_n_sea"),
                    F.max(F.struct("ts", "zone")).alias("_last"))
               .select("mmsi", "bucket",
                       F.coalesce(F.sum("_n_sea").over(
                           by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_sea_before"),
                       F.lag(F.col("_last")["zone"]).over(by_bucket).alias("_bprev_zone"),
                       F.lag("bucket").over(by_bucket).isNotNull().alias("_bhas_prev"),
                       F.sum("_n_sea").over(Window.partitionBy("mmsi")).alias("total_sea")))
    return (flagged.join(summary, ["mmsi", "bucket"])
            .withColumn("previous_zone", F.when(F.col("_lhas_prev"), F.col("_lprev_zone"))
                        .otherwise(F.col("_bprev_zone")))
            .withColumn("is_first", ~F.col("_lhas_prev") & ~F.col("_bhas_prev"))
            .withColumn("leg", F.col("_sea_before") + F.col("_lsea"))
            .drop("_lprev_zone", "_lhas_prev", "_lsea", "_sea_before", "_bprev_zone",
                  "_bhas_prev"))


def is_transition() -> Column:
    """A stay whose zone differs null-safely from the previous one, or a vessel's first stay."""
    return F.col("is_first") | ~F.col("zone").eqNullSafe(F.col("previous_zone"))


def zone_transitions(annotated: DataFrame) -> DataFrame:
    """Pings whose zone differs null-safely from the previous ping; first pings count."""
    return (annotated.where(is_transition())
            .select("mmsi", "ts", "zone", "previous_zone", "bucket"))


def detect_arrivals(annotated: DataFrame) -> DataFrame:
    """Transitions into a terminal zone, from open water or another terminal."""
    return (annotated.where(is_transition() & F.col("is_terminal"))
            .select("mmsi", "zone", F.col("ts").alias("arrival_ts"), "previous_zone"))


def zone_runs(annotated: DataFrame) -> DataFrame:
    """Consecutive zone intervals: each run ends at the first ping of the next zone."""
    runs = bucketed_lead(zone_transitions(annotated), ["mmsi"], "ts", ["zone"])
    return runs.select("mmsi", "zone", F.col("ts").alias("start_ts"),
                       F.col("next_ts").alias("end_ts"), "next_zone",
                       seconds_between(F.col("ts"), F.col("next_ts")).alias("run_seconds"))


def pings_before_sea(track: DataFrame, sea: str = SEA_ZONE) -> DataFrame:
    """Terminal pings of ``track`` followed, at any later time, by an open-water ping of the vessel."""
    pings = track.select("mmsi", "zone", "ts")
    last_sea = pings.where(is_sea(F.col("zone"), sea)).groupBy("mmsi").agg(F.max("ts").alias("_last_sea"))
    return (pings.where(is_terminal(F.col("zone"), sea)).join(last_sea, "mmsi")
            .where(F.col("ts") < F.col("_last_sea")).select("mmsi", "zone", "ts"))


def last_seen_at_terminal(annotated: DataFrame) -> DataFrame:
    """Per vessel and terminal zone, the latest ping there later followed by open water."""
    return (annotated.where(F.col("is_terminal") & (F.col("total_sea") > F.col("leg")))
            .groupBy("mmsi", "zone").agg(F.max("last_ts").alias("last_seen")))


def with_next_in_zone(terminal: DataFrame, column: str) -> DataFrame:
    """Add ``next_`` + ``column``: its value at the vessel's next ping in the zone after a stay's first.

    That ping is of the same stay unless the stay has only one.
    """
    following = bucketed_lead(terminal, ["mmsi", "zone"], "ts", [column])
    return following.withColumn(f"next_{column}", F.when(F.col("last_ts") > F.col("ts"), F.col(column))
                                .otherwise(F.col(f"next_{column}")))


def port_calls(annotated: DataFrame) -> DataFrame:
    """Port calls as if the refresh had run after every ping, in time order.

    Columns: mmsi, zone, arrival_ts, departure_ts (null while open), dwell_seconds.
    """
    terminal = annotated.where(F.col("is_terminal"))
    groups = (terminal.groupBy("mmsi", "zone", "leg", "total_sea")
              .agg(F.max("last_ts").alias("group_end"))
              .select("mmsi", "zone", F.col("leg").alias("next_leg"),
                      F.when(F.col("total_sea") > F.col("leg"), F.col("group_end"))
                      .alias("departure_ts")))
    arrivals = with_next_in_zone(terminal, "leg").where(is_transition()).select(
        "mmsi", "zone", F.col("ts").alias("arrival_ts"), "next_leg")
    return (arrivals.join(groups, ["mmsi", "zone", "next_leg"], "left")
            .select("mmsi", "zone", "arrival_ts", "departure_ts",
                    seconds_between(F.col("arrival_ts"), F.col("departure_ts"))
                    .alias("dwell_seconds")))


def signal_losses(track: DataFrame, as_of: Column, hours: int = 24) -> DataFrame:
    """Silences of strictly more than ``hours`` that begin inside a terminal.

    ``track`` must be bucketed by ``hours`` or less: then such a silence runs from the
    last ping of one bucket to the first of the vessel's next one (or to ``as_of``), and
    only those two pings of each bucket are looked at.
    """
    ping = F.struct("ts", "zone")
    ends = track.groupBy("mmsi", "bucket").agg(F.min(ping).alias("first"), F.max(ping).alias("last"))
    following = F.lead("first").over(Window.partitionBy("mmsi").orderBy("bucket"))
    gaps = ends.withColumn("next", following).select(
        "mmsi", "last.zone", F.col("last.ts").alias("last_ts"), F.col("next.ts").alias("next_ts"),
        F.col("next.zone").alias("next_zone"),
        seconds_between(F.col("last.ts"), F.coalesce("next.ts", as_of)).alias("silent_seconds"))
    return gaps.where(is_terminal(F.col("zone")) & (F.col("silent_seconds") > hours * 3600))


def name_history(track: DataFrame, unnamed: str = DEFAULT_SHIP_NAME) -> DataFrame:
    """Every name that a vessel has carried, with when: versions 1, 2, 3 and so on.

    A version is an unbroken run of equal names. Pings without a name, or with the
    default one, neither start nor end it.
    """
    name = F.btrim("ship_name", F.lit(" "))
    named = track.withColumn("zone", name).where((name != "") & (name != F.lit(unnamed)))
    starts = zone_transitions(annotate_track(named))
    numbered = bucketed_row_number(bucketed_lead(starts, ["mmsi"], "ts", []), ["mmsi"], "ts", "version")
    return numbered.select("mmsi", "version", F.col("zone").alias("ship_name"),
                           F.col("ts").alias("valid_from"), F.col("next_ts").alias("valid_to"))


def map_cell(degrees: Column, cells_per_degree: int = 1000) -> Column:
    """The number of the map cell that a latitude or longitude lies in."""
    return F.floor(degrees * cells_per_degree).cast("long")


def traffic_density(track: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Vessel-hours, vessels and pings for each month and map cell.

    Counted in levels, day by day and vessel by vessel, so that a crowded cell is
    merged from few rows and never lands in one task. The clock hours of a day are
    the bits of one number. Nearly every ping is in a cell of its own, so the days
    are dealt to all partitions: merged by their packed size, they would fill a task.
    """
    cell = lambda c: map_cell(F.col(c), cells_per_degree)
    place = ["month", "lat_cell", "lon_cell"]
    hour = F.call_function("shiftleft", F.lit(1), F.hour("ts"))
    by_day = (track.select("mmsi", "bucket", F.to_date("ts").alias("day"), cell("lat").alias("lat_cell"),
                           cell("lon").alias("lon_cell"), hour.alias("hour"))
              .groupBy("mmsi", "bucket", "day", "lat_cell", "lon_cell")
              .agg(F.bit_or("hour").alias("hours"), F.count("*").alias("pings"))
              .select("mmsi", month_of(F.col("day")).alias("month"), "lat_cell", "lon_cell",
                      F.bit_count("hours").alias("hours"), "pings"))
    by_vessel = (deal(by_day, "mmsi", *place).groupBy("mmsi", *place)
                 .agg(F.sum("hours").alias("hours"), F.sum("pings").alias("pings")))
    return by_vessel.groupBy(*place).agg(F.sum("hours").alias("vessel_hours"), F.count("*").alias("vessels"),
                                         F.sum("pings").alias("pings"))


def mark_archivable(positions: DataFrame, closed_until: Column,
                    bucket_seconds: int = TRACK_BUCKET_SECONDS) -> DataFrame:
    """``positions`` with ``archived``: true for rows before ``closed_until`` that no port call depends on.

    These are pings inside a run of one zone, ghost pings and superseded copies. The
    first and last ping of each run stay, so every result that follows from changes of
    zone or from a vessel's last ping is the same without the archived rows.
    """
    closed = F.coalesce(F.col("ts") < closed_until, F.lit(False))
    ghosts = positions.where("mmsi IS NULL OR lat IS NULL OR lon IS NULL OR ts IS NULL")
    pings = deal(complete_pings(positions).withColumn("bucket", time_bucket(F.col("ts"), bucket_seconds)), "mmsi", "bucket")
    last_copy = Window.partitionBy("mmsi", "bucket", "ts").orderBy(F.col("ingest_seq").desc())
    pings = pings.withColumn("on_track", F.row_number().over(last_copy) == 1)
    # A zone is wrapped in a struct, as a missing neighbour differs from one without a zone.
    place, ping = F.struct("zone"), F.when(F.col("on_track"), F.struct("ts", F.struct("zone").alias("place")))
    by_bucket = Window.partitionBy("mmsi").orderBy("bucket")
    ends = (pings.groupBy("mmsi", "bucket").agg(F.min(ping).alias("first"), F.max(ping).alias("last"))
            .select("mmsi", "bucket", F.lag("last.place").over(by_bucket).alias("bucket_before"),
                    F.lead("first.place").over(by_bucket).alias("bucket_after")))
    in_bucket = Window.partitionBy("mmsi", "bucket", "on_track").orderBy("ts")
    around = (pings.withColumns({"before": F.lag(place).over(in_bucket), "after": F.lead(place).over(in_bucket)})
              .join(ends, ["mmsi", "bucket"])
              .withColumns({"before": F.coalesce("before", "bucket_before"), "after": F.coalesce("after", "bucket_after")}))
    inner = F.lit(True)
    for side in ("before", "after"):
        inner = inner & F.col(side).isNotNull() & F.col(side)["zone"].eqNullSafe(F.col("zone"))
    return (around.withColumn("archived", closed & (~F.col("on_track") | inner)).select(*positions.columns, "archived")
            .unionByName(ghosts.withColumn("archived", closed)))


def latest_ping_per_vessel(pings: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Per vessel, the ping with the latest ts (highest ingest_seq among copies).

    A plain aggregate: partial maxima are combined map-side, so a vessel with
    many pings costs no more than any other.
    """
    cols = list(cols)
    return (pings.groupBy("mmsi")
            .agg(F.max(F.struct("ts", "ingest_seq", *cols)).alias("_last"))
            .select("mmsi", F.col("_last")["ts"].alias("ts"),
                    *[F.col("_last")[c].alias(c) for c in cols]))


def last_positions(positions: DataFrame) -> DataFrame:
    """Last known position, zone and name of every vessel."""
    return latest_ping_per_vessel(complete_pings(positions),
                                  ["lat", "lon", "zone", "ship_name"])


def live_positions(positions: DataFrame, as_of, hours: float = 24,
                   zones: Iterable[str] | None = None) -> DataFrame:
    """Latest ping of each vessel heard strictly after ``as_of - hours`` (no upper bound).

    With ``zones`` only the vessels whose latest ping lies in one of them.
    """
    recent = complete_pings(positions).where(F.col("ts") > minus_hours(as_of, hours))
    latest = latest_ping_per_vessel(recent, ["lat", "lon", "zone", "ship_name"])
    return latest if zones is None else latest.where(F.col("zone").isin(list(zones)))


def vessel_track(positions: DataFrame, vessel_ids: Iterable[str],
                 bucket_seconds: int = TRACK_BUCKET_SECONDS) -> DataFrame:
    """The cleaned pings of chosen vessels with their 1-based ``step`` in time order."""
    chosen = positions.where(F.col("mmsi").isin(list(vessel_ids)))
    track = track_pings(chosen, bucket_seconds)
    return (bucketed_row_number(track, ["mmsi"], "ts", "step")
            .select("mmsi", "ts", "step", "lat", "lon", "zone"))


# Mean Earth radius in nautical miles, for great-circle distances.
EARTH_RADIUS_NM = 3440.065


def distance_nm(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle (haversine) distance in nautical miles between two points."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_NM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _knots(a: Column, b: Column) -> Column:
    secs = seconds_between(a["ts"], b["ts"])
    dist = distance_nm(a["lat"].cast("double"), a["lon"].cast("double"),
                       b["lat"].cast("double"), b["lon"].cast("double"))
    return dist / (secs / F.lit(3600.0))


def nearest_longer(sizes: list[int]) -> list[int | None]:
    """For each size, the place of the nearest larger one before it, if any."""
    found, open_ = [], []
    for at, size in enumerate(sizes):
        while open_ and sizes[open_[-1]] <= size:
            open_.pop()
        found.append(open_[-1] if open_ else None)
        open_.append(at)
    return found


def _between_longer(stretches: pa.Table) -> pa.Table:
    """Stretches of one vessel, with the last ping of the longer one before and the first of the one after."""
    stretches = stretches.sort_by("_stretch").combine_chunks()
    sizes = stretches["_n"].to_pylist()
    before = nearest_longer(sizes)
    after = [None if i is None else len(sizes) - 1 - i for i in reversed(nearest_longer(sizes[::-1]))]
    return (stretches.append_column("_from", stretches["_last"].take(pa.array(before, pa.int64())))
            .append_column("_to", stretches["_first"].take(pa.array(after, pa.int64()))))


def between_longer(stretches: DataFrame, block_size: int = 10_000) -> DataFrame:
    """Each vessel's ``stretches`` with ``_from`` and ``_to``: the end of the nearest longer one before and the start of the one after.

    They are compared in blocks of ``block_size``. Where a block has no longer one on a
    side, the nearest is found among the few stretches that can be seen from outside
    their block: for each length the first without a longer one before it and the last
    without one after it. So no vessel's stretches ever come together in one task.
    """
    spark, block = stretches.sparkSession, ["mmsi", "_block", "_n"]
    blocks = stretches.withColumn("_block", F.floor(F.col("_stretch") / block_size))
    point = blocks.schema["_first"].dataType
    schema = StructType([*blocks.schema, StructField("_from", point), StructField("_to", point)])
    near = write_and_read(spark, blocks.groupBy("mmsi", "_block").applyInArrow(_between_longer, schema),
                          work_dir(spark, "stretches"))
    row = F.struct("_stretch", "_first", "_last")
    long_tracks = near.where("_block > 0").select("mmsi").distinct()  # few, as each has thousands of jumps
    seen = (near.join(F.broadcast(long_tracks), "mmsi", "left_semi").groupBy(*block)
            .agg(F.array_distinct(F.array_compact(F.array(
                F.min(F.when(F.col("_from").isNull(), row)), F.max(F.when(F.col("_to").isNull(), row))))).alias("_seen"))
            .select(*block, F.explode("_seen").alias("_row")).select(*block, "_row.*").select(*blocks.columns))
    far = seen.groupBy("mmsi").applyInArrow(_between_longer, schema).groupBy(*block).agg(
        F.min(F.struct("_stretch", "_from"))["_from"].alias("_far_from"),
        F.max(F.struct("_stretch", "_to"))["_to"].alias("_far_to"))
    return near.join(far, block, "left").select(
        *stretches.columns, F.coalesce("_from", "_far_from").alias("_from"), F.coalesce("_to", "_far_to").alias("_to"))


def drop_position_jumps(track: DataFrame, max_knots: float = 60.0) -> DataFrame:
    """Remove GPS bounces: stretches that jump away from the track and back.

    The track is cut wherever a leg is faster than ``max_knots``. A stretch is
    dropped if it can be reached neither from the nearest stretch of more pings
    before it nor, in turn, reach the nearest such one after it. So a good ping
    between two bounces stays, and so do stretches without a longer one on both
    sides, where nothing tells which side is wrong.
    """
    legs = bucketed_last_before(deal(track, "mmsi", "bucket").withColumn("_pt", F.struct("ts", "lat", "lon")), ["mmsi"],
                                ["ts"], "_pt", "_prev")
    jump = F.coalesce(_knots(F.col("_prev"), F.col("_pt")) > max_knots, F.lit(False)).cast("long")
    in_bucket = Window.partitionBy("mmsi", "bucket").orderBy("ts")
    earlier = Window.partitionBy("mmsi").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counted = legs.withColumn("_jump", jump).withColumn("_jumps", F.sum("_jump").over(in_bucket))
    before = counted.groupBy("mmsi", "bucket").agg(F.sum("_jump").alias("_n")).select(
        "mmsi", "bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    cut = counted.join(before, ["mmsi", "bucket"]).withColumn("_stretch", F.col("_before") + F.col("_jumps"))

    stretches = cut.groupBy("mmsi", "_stretch").agg(
        F.count("*").alias("_n"), F.min("_pt").alias("_first"), F.max("_pt").alias("_last"))
    bounces = between_longer(stretches).where((_knots(F.col("_from"), F.col("_first")) > max_knots)
                           & (_knots(F.col("_last"), F.col("_to")) > max_knots))
    return cut.join(bounces.select("mmsi", "_stretch"), ["mmsi", "_stretch"], "left_anti").select(
        *track.columns)


def terminal_transfers(annotated: DataFrame) -> DataFrame:
    """Direct moves between terminals: arrivals whose previous ping was in another
    terminal zone, counted per ordered pair of zones, with distinct vessels."""
    moves = detect_arrivals(annotated).where(is_terminal(F.col("previous_zone")))
    return (moves.groupBy(F.col("previous_zone").alias("from_zone"),
                          F.col("zone").alias("to_zone"))
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.count_distinct("mmsi").alias("vessels")))


def turnarounds(calls: DataFrame) -> DataFrame:
    """For every completed call, the vessel's next arrival anywhere strictly after
    its departure, and the time in between (nulls when it never arrives again).

    An as-of search over each vessel's calls, bucketed by day, so a vessel with
    a long history is still spread over many tasks.
    """
    done = calls.where(F.col("departure_ts").isNotNull()).select(
        "mmsi", "zone", F.col("departure_ts").alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast("struct<arrival_ts:timestamp_ntz,zone:string>").alias("ref"))
    arrivals = calls.select(
        "mmsi", F.lit(None).cast("string").alias("zone"), F.col("arrival_ts").alias("t"),
        F.lit(0).alias("kind"), F.struct("arrival_ts", "zone").alias("ref"))
    probe = done.unionByName(arrivals).withColumn("bucket", F.to_date("t"))
    found = (bucketed_last_before(probe, ["mmsi"], ["t", "kind"], "ref", "next",
                                  descending=True)
             .where(F.col("kind") == 1))
    return found.select("mmsi", "zone", F.col("t").alias("departure_ts"),
                        F.col("next")["zone"].alias("next_zone"),
                        F.col("next")["arrival_ts"].alias("next_arrival_ts"),
                        seconds_between(F.col("t"), F.col("next")["arrival_ts"])
                        .alias("turnaround_seconds"))
