"""Jobs over the staging positions: cleanup, tracks, zone runs and port calls.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that maintain a table also write it under the session's
shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import STAGING_CLOCK, TRACK_BUCKET_SECONDS
from quayside.functions.geo import locate, with_terminal_box
from quayside.functions.timecols import ntz
from quayside.operators import areas, kpis, movement, quality, tracks, warehouse
from quayside.session import work_dir
from quayside.sources.staging import read_staging, scan_range, split_by_month, write_by_month
from quayside.sources.tables import POSITION_COLUMNS, Tables
from quayside.sources.warehouse import write_and_read

CALL_COLUMNS = ["mmsi", "zone", "arrival_ts", "departure_ts", "dwell_seconds"]


def annotated_positions(spark: SparkSession, positions: DataFrame,
                        bucket_seconds: int = TRACK_BUCKET_SECONDS) -> DataFrame:
    """The annotated stays of every vessel (previous zone, legs, open-water totals).

    They are stored, as jobs read them from many branches. The pings themselves are
    shuffled once and never written.
    """
    stays = write_and_read(spark, tracks.zone_stays(tracks.track_pings(positions, bucket_seconds)),
                           work_dir(spark, "stays"))
    return write_and_read(spark, tracks.annotate_stays(stays), work_dir(spark, "annotated"))


def annotated_track(spark: SparkSession, data_dir: str,
                    bucket_seconds: int = TRACK_BUCKET_SECONDS) -> DataFrame:
    return annotated_positions(spark, Tables(spark, data_dir).positions, bucket_seconds)


def deduplicate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging without repeated copies of a vessel's second; the copy stored last wins."""
    return quality.deduplicate_positions(Tables(spark, data_dir).positions) \
        .select(*POSITION_COLUMNS)


def drop_ghost_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging without rows lacking a vessel id or a coordinate."""
    return quality.drop_ghost_pings(Tables(spark, data_dir).positions)


def exclude_service_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging without the listed service craft."""
    t = Tables(spark, data_dir)
    return quality.exclude_service_vessels(t.positions, t.excluded_vessels)


def _located(positions: DataFrame, geofences: DataFrame) -> DataFrame:
    """Positions with the zone that the fences give them, as ``fence_zone``."""
    exact = positions.withColumns({f"exact_{c}": F.col(c).cast("double") for c in ("lat", "lon")})
    return locate(exact, geofences, "exact_lat", "exact_lon")


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored positions re-labelled by the current fence configuration."""
    t = Tables(spark, data_dir)
    return _located(t.positions, t.geofences).select(
        "ingest_seq", F.col("fence_zone").alias("zone"), F.col("zone").alias("previous_zone"))


def partition_positions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging partitioned by month of ts and return the stored rows."""
    path = work_dir(spark, "staging")
    write_by_month(Tables(spark, data_dir).positions, path, mode="overwrite")
    return read_staging(spark, path).select(*POSITION_COLUMNS, "month")


def scan_positions_range(spark: SparkSession, data_dir: str,
                         start: str = "2026-03-01 00:00:00",
                         end: str = "2026-04-01 00:00:00") -> DataFrame:
    """Positions with start <= ts < end, read from the month-partitioned layout."""
    path = work_dir(spark, "staging")
    write_by_month(Tables(spark, data_dir).positions, path, mode="overwrite")
    return scan_range(spark, path, start, end)


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings where a vessel's zone changes along its track."""
    return tracks.zone_transitions(annotated_track(spark, data_dir)) \
        .select("mmsi", "ts", "zone", "previous_zone")


def detect_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals into terminal zones, from open water or another terminal."""
    return tracks.detect_arrivals(annotated_track(spark, data_dir))


def zone_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive zone intervals of every vessel's track."""
    return tracks.zone_runs(annotated_track(spark, data_dir))


def pings_before_sea(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal pings that the vessel later follows with an open-water ping."""
    return tracks.pings_before_sea(tracks.track_pings(Tables(spark, data_dir).positions))


def last_seen_at_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel and terminal zone, the last ping there that preceded open water."""
    return tracks.last_seen_at_terminal(annotated_track(spark, data_dir))


def backfill_port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole port-call table from staging and store it, replacing earlier contents."""
    calls = tracks.port_calls(annotated_track(spark, data_dir)).select(*CALL_COLUMNS)
    return write_and_read(spark, calls, work_dir(spark, "port_calls"))


def rebuild_calls_with_fences(spark: SparkSession, data_dir: str,
                              zone: str = "NORD_CONTAINER",
                              box: tuple[float, float, float, float] = (41.865, 41.880,
                                                                        12.050, 12.085)
                              ) -> DataFrame:
    """Re-zone every position with a revised terminal box and rebuild the port calls."""
    t = Tables(spark, data_dir)
    located = _located(t.positions, with_terminal_box(t.geofences, zone, box))
    rezoned = located.withColumn("zone", F.col("fence_zone")).select(*t.positions.columns)
    annotated = annotated_positions(spark, rezoned)
    return tracks.port_calls(annotated).select(*CALL_COLUMNS)


def last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known position, zone and name of every vessel."""
    return tracks.last_positions(Tables(spark, data_dir).positions)


def live_positions(spark: SparkSession, data_dir: str, as_of: str = STAGING_CLOCK,
                   hours: float = 24) -> DataFrame:
    """Latest position of each vessel heard in the last ``hours`` before ``as_of``."""
    return tracks.live_positions(Tables(spark, data_dir).positions, ntz(as_of), hours)


def vessel_track(spark: SparkSession, data_dir: str,
                 vessel_ids: tuple[str, ...] = ("247900001", "247000000")) -> DataFrame:
    """The cleaned route of chosen vessels, step by step."""
    return tracks.vessel_track(Tables(spark, data_dir).positions, vessel_ids)


def latest_vessel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name on each vessel's latest ping; a ping without time ranks latest."""
    return warehouse.latest_names(quality.drop_ghost_pings(Tables(spark, data_dir).positions))


def distinct_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct terminal zone codes in cleaned staging."""
    return warehouse.observed_zones(quality.clean_staging(Tables(spark, data_dir).positions))


def ping_count_recent(spark: SparkSession, data_dir: str, as_of: str = STAGING_CLOCK) -> DataFrame:
    """Pings and vessels heard in the 24 hours before ``as_of``."""
    cleaned = quality.clean_staging(Tables(spark, data_dir).positions)
    return kpis.ping_count_recent(cleaned, ntz(as_of))


def approx_daily_unique_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vessels and pings per day of the track."""
    track = tracks.track_pings(Tables(spark, data_dir).positions)
    return kpis.daily_unique_vessels(track)


def anchorage_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished open-water runs with their length in hours."""
    t = Tables(spark, data_dir)
    runs = tracks.zone_runs(annotated_track(spark, data_dir))
    return kpis.anchorage_waits(runs, t.vessels)


def long_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-water waits above one hour, longest first."""
    return kpis.long_waits(anchorage_waits(spark, data_dir))


def waiting_by_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waits charged to the zone entered next: count and mean hours."""
    return kpis.waiting_by_terminal(tracks.zone_runs(annotated_track(spark, data_dir)))


def terminal_dwell_from_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels served and mean dwell per zone, from calls rebuilt from the track."""
    calls = tracks.port_calls(annotated_track(spark, data_dir))
    return kpis.dwell_from_calls(calls)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of staging defects for monitoring."""
    t = Tables(spark, data_dir)
    return quality.data_quality_report(t.positions, t.excluded_vessels, t.terminals)



def remove_gps_outliers(spark: SparkSession, data_dir: str, max_knots: float = 60.0) -> DataFrame:
    """The cleaned track without GPS bounces (pings only reachable above ``max_knots``)."""
    track = tracks.track_pings(Tables(spark, data_dir).positions)
    stored = write_and_read(spark, track, work_dir(spark, "track"))
    return tracks.drop_position_jumps(stored, max_knots).select(*POSITION_COLUMNS)


def terminal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal-to-terminal moves per ordered pair of zones, from the track."""
    return tracks.terminal_transfers(annotated_track(spark, data_dir))


def vessel_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from each completed call's departure to the vessel's next arrival."""
    return tracks.turnarounds(tracks.port_calls(annotated_track(spark, data_dir)))


def signal_losses(spark: SparkSession, data_dir: str, as_of: str = STAGING_CLOCK) -> DataFrame:
    """Silences of more than a day that begin inside a terminal, also those still going on."""
    track = tracks.track_pings(Tables(spark, data_dir).positions)
    return tracks.signal_losses(track, ntz(as_of)).select(
        "mmsi", "zone", "last_ts", "next_ts", "next_zone", "silent_seconds")


def vessel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name a vessel has carried, and from when to when."""
    return tracks.name_history(tracks.track_pings(Tables(spark, data_dir).positions))


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel-hours per month and map cell of a thousandth of a degree."""
    return tracks.traffic_density(tracks.track_pings(Tables(spark, data_dir).positions))


def archive_positions(spark: SparkSession, data_dir: str,
                      closed_until: str = "2026-04-01 00:00:00") -> DataFrame:
    """Move the pings of closed months that no port call depends on to an archive, and
    return the staging rows that stay. Both tables are stored by month."""
    marked = tracks.mark_archivable(Tables(spark, data_dir).positions, ntz(closed_until))
    return split_by_month(spark, marked, work_dir(spark, "split_staging"))[0]


def propose_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connected busy areas of the map, each with the zone that the fences in force give it."""
    t = Tables(spark, data_dir)
    track = tracks.track_pings(t.positions)
    cell = {c: tracks.map_cell(F.col(c)).alias(f"{c}_cell") for c in ("lat", "lon")}
    zone_pings = (_located(track, t.geofences).groupBy(*cell.values(), F.col("fence_zone").alias("zone"))
                  .agg(F.count("*").alias("pings")))
    return areas.propose_fences(tracks.traffic_density(track), zone_pings)


def find_service_craft(spark: SparkSession, data_dir: str, listed_before: str = "2026-02-01") -> DataFrame:
    """Vessels that are not on the exclusion list, ranked by how much they move like those listed before a day."""
    t = Tables(spark, data_dir)
    vessels = write_and_read(spark, movement.movement(tracks.track_pings(t.positions)), work_dir(spark, "movement"))
    return movement.find_service_craft(vessels, t.excluded_vessels, F.lit(listed_before).cast("date"))
