"""Keeping port calls up to date as positions arrive, batch after batch.

What is kept between batches are the stays of every vessel and day (see
``operators.tracks``). A batch re-reads only the pings of the vessel-days that it
touches, replaces their stays, and derives calls from the stays again. So late
pings and re-sent copies count wherever their time puts them, and the cost follows
the batch, not the history.

All tables of a batch are published together as one version. A run that stops at any
point leaves the version before it in force, and is simply repeated.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from quayside.config import TRACK_BUCKET_SECONDS
from quayside.functions.timecols import ntz, time_bucket
from quayside.operators import kpis, quality, tracks, warehouse
from quayside.operators.joins import upsert
from quayside.session import work_dir
from quayside.sources.feed import AIS_FEED
from quayside.sources.staging import MONTH, with_month
from quayside.sources.tables import PORT_CALLS, POSITION_COLUMNS, POSITIONS, TERMINALS, VESSELS
from quayside.sources.versions import Draft, VersionedTables, newest
from quayside.sources.warehouse import write_and_read

STAYS = StructType([StructField("mmsi", StringType()), StructField("bucket", LongType()),
                    StructField("zone", StringType()), StructField("ts", TimestampNTZType()),
                    StructField("last_ts", TimestampNTZType())])
#: The latest name of each vessel, and the row that it comes from.
NAMES = StructType([StructField("mmsi", StringType()), StructField("untimed", BooleanType()),
                    StructField("ts", TimestampNTZType()), StructField("ingest_seq", LongType()),
                    StructField("ship_name", StringType())])
STAGING = StructType([*POSITIONS.fields, StructField(MONTH, StringType())])
REJECTS = StructType([*[f for f in AIS_FEED.fields if f.name != "receiver"],
                      StructField("reason", StringType())])

CALLS = StructType([*[f for f in PORT_CALLS.fields if f.name not in ("call_id", "processed_at")],
                    StructField("dwell_seconds", LongType())])

#: Tables that every batch keeps, whatever is derived from them.
KEPT = {"staging": STAGING, "stays": STAYS, "names": NAMES}
WAREHOUSE = {**KEPT, "vessels": VESSELS, "terminals": TERMINALS, "port_calls": PORT_CALLS}


def _in_days(ts: Column, buckets: list[int]) -> Column:
    """Whether ``ts`` lies in one of the days, as few ranges that a Parquet scan can skip by."""
    ranges: list[list[int]] = []
    for b in sorted(buckets):
        if ranges and ranges[-1][1] == b:
            ranges[-1][1] = b + 1
        else:
            ranges.append([b, b + 1])
    start = lambda b: ntz(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=b * TRACK_BUCKET_SECONDS))
    return reduce(Column.__or__, [(ts >= start(a)) & (ts < start(b)) for a, b in ranges], F.lit(False))


def keep_positions(draft: Draft, rows: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store new staging rows and the stays of the vessel-days that they touch.

    ``history`` holds the positions from before the first version, which are read in
    place. Returns the stored rows, the vessels that they have pings of, and all current
    stays of these vessels.
    """
    spark = draft.tables.spark
    earlier = draft.tables.log("staging", whole=True).drop("version").select(*POSITION_COLUMNS)
    new = draft.write("staging", with_month(rows), partition_by=MONTH).select(*POSITION_COLUMNS)
    day = time_bucket(F.col("ts"), TRACK_BUCKET_SECONDS)
    touched = write_and_read(spark, tracks.complete_pings(new).select("mmsi", day.alias("bucket")).distinct(),
                             work_dir(spark, "touched"))
    days = [r.bucket for r in touched.select("bucket").distinct().collect()]
    pings = tracks.complete_pings(history.select(*POSITION_COLUMNS).unionByName(earlier)).where(
        _in_days(F.col("ts"), days))
    again = pings.withColumn("bucket", day).join(touched, ["mmsi", "bucket"], "left_semi").select(*POSITION_COLUMNS)
    stays = tracks.zone_stays(tracks.track_pings(again.unionByName(new), merge_small=True))
    vessels = touched.select("mmsi").distinct()
    return new, vessels, draft.write_changes("stays", stays, ["mmsi", "bucket"], only=vessels)


def _names(rows: DataFrame) -> DataFrame:
    """Rows of the table of names, one for each staging row with an id and coordinates."""
    return quality.drop_ghost_pings(rows).select(
        "mmsi", F.col("ts").isNull().alias("untimed"), "ts", "ingest_seq", "ship_name")


def keep_names(draft: Draft, rows: DataFrame) -> DataFrame:
    """Store each vessel's latest name, by the rules of ``warehouse.latest_names``."""
    known = _names(rows)
    if draft.version.number:
        known = draft.tables.read("names").unionByName(known)
    last = known.groupBy("mmsi").agg(F.max(F.struct("untimed", "ts", "ingest_seq", "ship_name")).alias("last"))
    return draft.write("names", last.select("mmsi", "last.*"))


def keep_history(draft: Draft, history: DataFrame, stays: DataFrame | None = None) -> DataFrame:
    """Store and return the stays of the positions from before the first version, and no staging rows.

    ``stays`` saves finding them where they are known.
    """
    if stays is None:
        stays = tracks.zone_stays(tracks.track_pings(history, merge_small=True))
    draft.write("staging", with_month(history.limit(0)), partition_by=MONTH)
    return draft.write_changes("stays", stays, ["mmsi", "bucket"])


def start(tables: VersionedTables, history: DataFrame, label: str, stays: DataFrame | None = None,
          **whole: DataFrame) -> None:
    """Publish the first version: the stays and names of ``history``, and the tables given whole.

    Port calls must be as a refresh over ``history`` leaves them: later refreshes look
    only at vessels with new pings.
    """
    draft = tables.begin()
    keep_history(draft, history, stays)
    keep_names(draft, history)
    for name, df in whole.items():
        draft.write(name, df)
    draft.publish(label)


def keep_calls(draft: Draft, vessels: DataFrame, stays: DataFrame) -> DataFrame:
    """Derive the calls of ``vessels`` from their stays again; returns all current calls.

    A vessel left without calls gets a row without an arrival, which replaces those it had.
    """
    annotated = annotated_stays(draft.tables.spark, stays)
    calls = vessels.join(tracks.port_calls(annotated), "mmsi", "left")
    return draft.write_changes("calls", calls, ["mmsi"]).where(F.col("arrival_ts").isNotNull())


def current_calls(tables: VersionedTables) -> DataFrame:
    """The calls of the current version, as kept by ``keep_calls``."""
    return newest(tables.log("calls"), ["mmsi"]).where(F.col("arrival_ts").isNotNull())


def refresh(draft: Draft, rows: DataFrame, history: DataFrame, as_of: Column) -> dict[str, DataFrame]:
    """One warehouse refresh of the current version with new staging rows.

    Vessels and terminals come first, so that no call refers to an unknown one. Then
    new arrivals are inserted and open calls closed; a closed call is never revised.
    Calls of vessels without new pings stay as they are, since a refresh repeated on the
    same track changes nothing.
    """
    tables = draft.tables
    new, heard, stays = keep_positions(draft, rows, history)
    names = keep_names(draft, new)
    vessels = draft.write("vessels", upsert(tables.read("vessels"), names, ["mmsi"], ["ship_name"],
                                            defaults={"inserted_at": as_of}))
    zones = warehouse.observed_zones(quality.clean_staging(new))
    terminals = draft.write("terminals", warehouse.discover_terminals(tables.read("terminals"), zones))
    annotated = annotated_stays(tables.spark, stays)
    stored = tables.read("port_calls")
    refreshed = warehouse.refresh_calls(stored.join(heard, "mmsi", "left_semi"), annotated, as_of,
                                        warehouse.max_id(tables.spark, stored))
    calls = draft.write("port_calls", stored.join(heard, "mmsi", "left_anti").unionByName(refreshed))
    return {"vessels": vessels, "terminals": terminals, "port_calls": calls}


def annotated_stays(spark: SparkSession, stays: DataFrame) -> DataFrame:
    """The stays with previous zones and legs, stored for this run."""
    return write_and_read(spark, tracks.annotate_stays(stays), work_dir(spark, "annotated"))


def kpi_snapshots(calls: DataFrame, vessels: DataFrame, terminals: DataFrame,
                  clock: Column) -> dict[str, DataFrame]:
    """The dashboard's port-times and terminal-comparison results at one clock."""
    rounded = kpis.port_times_rounded(calls, vessels, terminals, clock)
    return {name: df.withColumn("computed_at", clock) for name, df in (
        ("port_times", kpis.port_times(calls, vessels, terminals, clock)),
        ("terminal_dwell", kpis.terminal_dwell(calls)),
        ("terminal_scorecard", kpis.terminal_scorecard(rounded)))}
