"""Hand-derived tracks: arrivals, departures under both cadences, waits and late pings.

A track like ``A0 V3 V5 A6`` means pings in open water at hour 0, in zone V at
hours 3 and 5, and in open water again at hour 6 after 2026-03-01 00:00.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.functions.timecols import ntz
from quayside.operators import kpis, tracks, warehouse
from quayside.sources.tables import PORT_CALLS, POSITIONS, Tables

T0 = dt.datetime(2026, 3, 1)
SEA = "FUORI_PORTO"
CODES = {"A": SEA, "V": "V", "S": "S", "D": "D"}

TRACKS = {
    1: "A0 A1 V3 V5 A6",
    2: "V0 V2 A3 V10 V12 A13",
    3: "A0 S1 A2",
    4: "V0 V1 S2 S4 A5",
    5: "D48 D95",
    6: "D0 D60 A61",
    7: "A88 S90 S95",
    8: "V0 A1 V4 V6 A7",
    9: "V0 V1 S2 V3 V4 A5",
}

# Calls as if the refresh ran after every ping: zone, arrival hour, departure hour or None.
PER_PING = {
    1: [("V", 3, 5)],
    2: [("V", 0, 2), ("V", 10, 12)],
    3: [("S", 1, None)],
    4: [("V", 0, 1), ("S", 2, 4)],
    5: [("D", 48, None)],
    6: [("D", 0, 60)],
    7: [("S", 90, None)],
    8: [("V", 0, 6), ("V", 4, 6)],
    9: [("V", 0, 4), ("S", 2, None), ("V", 3, 4)],
}

# Calls from a single refresh over the whole track.
ONE_RUN = dict(PER_PING)
ONE_RUN[2] = [("V", 0, 12), ("V", 10, 12)]

WAITS = {1: [(0, 3)], 2: [(3, 10)], 3: [(0, 1)], 7: [(88, 90)]}


def hours(h):
    return T0 + dt.timedelta(hours=h)


def positions(spark, track_map, seq_start=1):
    rows, seq = [], seq_start
    for vessel, track in track_map.items():
        for ping in track.split():
            rows.append((seq, str(vessel), f"SHIP {vessel}", CODES[ping[0]], 1, 1,
                         hours(int(ping[1:]))))
            seq += 1
    df = spark.createDataFrame(rows, "ingest_seq long, mmsi string, ship_name string, "
                                     "zone string, lat int, lon int, ts timestamp_ntz")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in POSITIONS.fields])


def as_calls(rows):
    out = {}
    for r in rows:
        dep = None if r.departure_ts is None else int((r.departure_ts - T0).total_seconds() // 3600)
        out.setdefault(int(r.mmsi), []).append(
            (r.zone, int((r.arrival_ts - T0).total_seconds() // 3600), dep))
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("bucket_seconds", [3600, 7200, 86_400, 10**9])
def test_port_calls_as_if_refreshed_after_every_ping(spark, bucket_seconds):
    annotated = tracks.annotate_track(tracks.track_pings(positions(spark, TRACKS), bucket_seconds))
    got = as_calls(tracks.port_calls(annotated).collect())
    assert got == {k: sorted(v) for k, v in PER_PING.items()}


def test_one_refresh_over_whole_history(spark):
    annotated = tracks.annotate_track(tracks.track_pings(positions(spark, TRACKS), 7200))
    empty = spark.createDataFrame([], PORT_CALLS)
    got = as_calls(warehouse.refresh_calls(empty, annotated, ntz(hours(96)), 0).collect())
    assert got == {k: sorted(v) for k, v in ONE_RUN.items()}


def test_anchorage_waits(spark):
    subset = {k: v for k, v in TRACKS.items() if k <= 7}
    runs = tracks.zone_runs(tracks.annotate_track(tracks.track_pings(positions(spark, subset),
                                                                       7200)))
    vessels = spark.createDataFrame([], "mmsi string, ship_name string, inserted_at timestamp_ntz")
    waits = kpis.anchorage_waits(runs, vessels).collect()
    got = {}
    for w in waits:
        got.setdefault(int(w.mmsi), []).append(
            (int((w.wait_start - T0).total_seconds() // 3600),
             int((w.wait_end - T0).total_seconds() // 3600)))
    assert got == WAITS
    assert {int(w.mmsi): w.hours for w in waits} == {1: 3.0, 2: 7.0, 3: 1.0, 7: 2.0}


def test_late_ping_adds_an_earlier_call_to_stored_facts(spark):
    first = positions(spark, {1: "V3 V5 A6"})
    late = positions(spark, {1: "V2"}, seq_start=100)
    empty = spark.createDataFrame([], PORT_CALLS)
    after_first = warehouse.refresh_calls(
        empty, tracks.annotate_track(tracks.track_pings(first)), ntz(hours(7)), 0)
    both = first.unionByName(late)
    after_late = warehouse.refresh_calls(
        after_first, tracks.annotate_track(tracks.track_pings(both)), ntz(hours(8)),
        warehouse.max_id(spark, after_first))
    assert as_calls(after_late.collect()) == {1: [("V", 2, 5), ("V", 3, 5)]}
    rebuilt = tracks.port_calls(tracks.annotate_track(tracks.track_pings(both)))
    assert as_calls(rebuilt.collect()) == {1: [("V", 2, 5)]}


def test_refresh_is_idempotent(spark):
    annotated = tracks.annotate_track(tracks.track_pings(positions(spark, TRACKS)))
    empty = spark.createDataFrame([], PORT_CALLS)
    once = warehouse.refresh_calls(empty, annotated, ntz(hours(96)), 0)
    once_rows = sorted(once.collect())
    twice = warehouse.refresh_calls(once, annotated, ntz(hours(96)),
                                    warehouse.max_id(spark, once))
    assert sorted(twice.collect()) == once_rows
    ids = [r.call_id for r in once_rows]
    assert len(ids) == len(set(ids))


def test_duplicate_copies_and_incomplete_rows(spark):
    # made-up rows: a re-sent copy with another zone, a ghost ping and a ping without time
    rows = [(1, "9", "X", SEA, 1, 1, hours(0)), (2, "9", "X", "V", 1, 1, hours(1)),
            (3, "9", "X", SEA, 1, 1, hours(1)), (4, "9", "X", "V", None, 1, hours(2)),
            (5, "9", "X", "V", 1, 1, None), (6, "9", "X", "V", 1, 1, hours(3)),
            (7, "9", "X", SEA, 1, 1, hours(4))]
    df = spark.createDataFrame(rows, "ingest_seq long, mmsi string, ship_name string, "
                                     "zone string, lat int, lon int, ts timestamp_ntz") \
        .select(*[F.col(f.name).cast(f.dataType) for f in POSITIONS.fields])
    track = tracks.track_pings(df)
    assert sorted(r.ingest_seq for r in track.collect()) == [1, 3, 6, 7]
    annotated = tracks.annotate_track(track)
    # a one-ping visit stays open until a later visit to the same zone closes it
    assert as_calls(tracks.port_calls(annotated).collect()) == {9: [("V", 3, None)]}


def test_track_fills_the_partitions_of_the_session(spark, small_dir):
    track = tracks.track_pings(Tables(spark, small_dir).positions)
    assert track.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
