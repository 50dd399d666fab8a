"""Dimension loads, arrival merge, departure close and audits on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quayside.functions.timecols import ntz
from quayside.operators import quality, warehouse
from quayside.sources.tables import PORT_CALLS, POSITIONS, TERMINALS, VESSELS

T = dt.datetime(2026, 3, 1)


def as_of():
    return ntz("2026-05-01 00:00:00")


def positions(spark, rows):
    df = spark.createDataFrame(rows, "ingest_seq long, mmsi string, ship_name string, "
                                     "zone string, lat int, lon int, ts timestamp_ntz")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in POSITIONS.fields])


def test_upsert_and_register_names(spark):
    vessels = spark.createDataFrame([("1", "OLD", T), ("2", "KEEP", T)], VESSELS)
    pos = positions(spark, [
        (1, "1", "FIRST", "V", 1, 1, T), (2, "1", None, "V", 1, 1, T + dt.timedelta(hours=1)),
        (3, "3", "EARLY", "V", 1, 1, T), (4, "3", "LATE  ", "V", 1, 1, T + dt.timedelta(hours=2)),
        (5, "3", "NO TIME", "V", 1, 1, None),
        (6, "4", "ONLY UNTIMED", "V", 1, 1, None), (7, "4", "SECOND UNTIMED", "V", 1, 1, None),
        (8, "5", "GHOST", "V", None, 1, T)])
    cleaned = quality.clean_staging(pos)
    up = {r.mmsi: (r.ship_name, r.inserted_at) for r in
          warehouse.upsert_vessels(vessels, cleaned, as_of()).collect()}
    # the latest row wins even when its name is null; a row without time ranks latest
    assert up["1"] == (None, T)
    assert up["2"] == ("KEEP", T)
    assert up["3"][0] == "NO TIME" and up["3"][1] == dt.datetime(2026, 5, 1)
    assert up["4"][0] == "SECOND UNTIMED"
    assert "5" not in up
    reg = {r.mmsi: r.ship_name for r in
           warehouse.register_vessels(vessels, cleaned, as_of()).collect()}
    assert reg == {"1": "OLD", "2": "KEEP", "3": "EARLY", "4": "ONLY UNTIMED"}


def test_terminal_loads_are_exact_and_idempotent(spark):
    terminals = spark.createDataFrame([("V", "Vee", "X")], TERMINALS)
    zones = spark.createDataFrame([("V",), ("v",), ("S ",)], "zone string")
    once = warehouse.discover_terminals(terminals, zones)
    twice = warehouse.discover_terminals(once, zones)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.zone: r.terminal for r in once.collect()} == {"V": "Vee", "v": "v", "S ": "S "}
    seed = spark.createDataFrame([("V", "Other", "Y"), ("N", "New", None)], TERMINALS)
    seeded = {r.zone: r.terminal for r in warehouse.seed_terminals(terminals, seed).collect()}
    assert seeded == {"V": "Vee", "N": "New"}


def test_merge_keeps_stored_calls_and_close_never_revises(spark):
    calls = spark.createDataFrame([
        (10, "1", "S", T, None, T),
        (11, "1", "V", T - dt.timedelta(days=1), T - dt.timedelta(hours=20), T)], PORT_CALLS)
    arrivals = spark.createDataFrame([("1", "V", T), ("1", "V", T + dt.timedelta(hours=5))],
                                     "mmsi string, zone string, arrival_ts timestamp_ntz")
    merged = warehouse.merge_arrivals(calls, arrivals, as_of(), 11).collect()
    by_arrival = {r.arrival_ts: r for r in merged}
    assert len(merged) == 3
    assert by_arrival[T].zone == "S" and by_arrival[T].call_id == 10
    new = by_arrival[T + dt.timedelta(hours=5)]
    assert new.call_id == 12 and new.departure_ts is None
    last_seen = spark.createDataFrame([("1", "V", T + dt.timedelta(hours=9))],
                                      "mmsi string, zone string, last_seen timestamp_ntz")
    closed = {r.call_id: r.departure_ts for r in
              warehouse.close_departures(spark.createDataFrame(merged, PORT_CALLS),
                                         last_seen).collect()}
    assert closed == {10: None, 11: T - dt.timedelta(hours=20), 12: T + dt.timedelta(hours=9)}


def test_audits_find_duplicates_nulls_and_orphans(spark):
    vessels = spark.createDataFrame([("1", "A", T), ("1", "B", T), (None, "C", T)], VESSELS)
    terminals = spark.createDataFrame([("V", "Vee", None)], TERMINALS)
    calls = spark.createDataFrame([
        (1, "1", "V", T, None, T), (1, "9", "v", T, None, T), (2, "1", "V", T, None, T),
        (3, None, None, None, None, T)], PORT_CALLS)
    got = {(r.table_name, r.rule, r.key_value): r.row_count for r in
           quality.find_key_violations(vessels, terminals, calls).collect()}
    assert got == {("vessels", "duplicate_key", "1"): 2, ("vessels", "null_key", None): 1,
                   ("port_calls", "duplicate_key", "1"): 2,
                   ("port_calls", "duplicate_unique", "1|2026-03-01 00:00:00"): 2,
                   ("port_calls", "null_required", None): 1}
    orphans = sorted((r.call_id, r.kind, r.value) for r in
                     quality.find_orphans(calls, vessels, terminals).collect())
    assert orphans == [(1, "vessel", "9"), (1, "zone", "v")]


def test_quality_report_counts(spark):
    excluded = spark.createDataFrame([(247900101, "tug", dt.date(2026, 1, 1))],
                                     "mmsi long, vessel_type string, added_on date")
    terminals = spark.createDataFrame([("V", "Vee", None)], TERMINALS)
    pos = positions(spark, [
        (1, "1", "A", "V", 1, 1, T), (2, "1", "A", "S", 1, 1, T), (3, "1", "A", "V", 1, 1, T),
        (4, None, "A", "V", 1, 1, T), (5, "2", "A", None, None, 1, None),
        (6, "247900101", "T", "v", 1, 1, T), (7, "x12", "A", "V", 1, 1, T)])
    got = {r.metric: r.value for r in
           quality.data_quality_report(pos, excluded, terminals).collect()}
    assert got == {"rows": 7, "ghost_pings": 2, "duplicate_pings": 2, "null_time": 1,
                   "excluded_vessel_rows": 1, "unknown_zone_rows": 2}
    kept = sorted(r.ingest_seq for r in quality.exclude_service_vessels(pos, excluded).collect())
    assert kept == [1, 2, 3, 4, 5, 7]
    dedup = sorted(r.ingest_seq for r in quality.deduplicate_positions(pos).collect())
    assert dedup == [3, 4, 5, 6, 7]
