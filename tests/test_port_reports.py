"""Reports on rows written by hand: overlapping calls, silences, names, density, audits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.functions.timecols import ntz
from quayside.operators import kpis, quality, tracks
from quayside.sources.tables import BERTH_CAPACITY, EXCLUDED_VESSELS, PORT_CALLS, POSITIONS

T0 = dt.datetime(2026, 3, 1)
SEA = "FUORI_PORTO"


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=round(hours * 3600))


def calls(spark, rows):
    """Calls from (mmsi, zone, arrival hour, departure hour or None)."""
    return spark.createDataFrame(
        [(i, m, z, at(a), None if b is None else at(b), T0) for i, (m, z, a, b) in enumerate(rows, 1)], PORT_CALLS)


def pings(spark, rows):
    """Positions from (mmsi, hour, zone, name, lat), stored in this order."""
    df = spark.createDataFrame(
        [(i, m, name, zone, lat, "12.0", None if h is None else at(h)) for i, (m, h, zone, name, lat) in enumerate(rows)],
        "ingest_seq long, mmsi string, ship_name string, zone string, lat string, lon string, ts timestamp_ntz")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in POSITIONS.fields])


def test_berth_overlap(spark):
    table = calls(spark, [
        ("1", "V", 0.5, 3.25), ("2", "V", 1.0, 1.5), ("3", "V", 1.5, 1.75),  # 2 leaves as 3 comes
        ("1", "V", 2.0, 2.0), ("4", SEA, 0, 9), ("5", "v", 5.0, None), ("6", "X", 7.9, 8.0), ("7", "V", 4, 3)])
    berths = spark.createDataFrame([("V", 4), ("X", 0), ("Y", 9)], BERTH_CAPACITY)
    got = {tuple(r) for r in kpis.berth_overlap(table, berths, ntz(at(6.5))).collect()}
    assert got == {("V", at(0), 1, 4, 0.25), ("V", at(1), 2, 4, 0.5), ("V", at(2), 1, 4, 0.25), ("V", at(3), 1, 4, 0.25),
                   ("v", at(5), 1, None, None), ("v", at(6), 1, None, None), ("X", at(7), 1, 0, None)}


def test_overlap_over_many_days(spark):
    table = calls(spark, [("1", "V", 0, 100), ("2", "V", 50, 51)])
    got = kpis.berth_overlap(table, spark.createDataFrame([], BERTH_CAPACITY), ntz(at(0)))
    assert {(r.hour_start, r.peak_calls) for r in got.collect()} == {(at(h), 2 if h == 50 else 1) for h in range(100)}


def test_signal_losses(spark):
    track = tracks.track_pings(pings(spark, [
        ("1", 0, "V", "", "1"), ("1", 24, "V", "", "1"),            # exactly a day: no loss
        ("1", 50, SEA, "", "1"), ("1", 90, "V", "", "1"),           # from the terminal; then from open water
        ("2", 1, "V", "", "1"), ("2", 1, "S", "", "1"),             # the later copy counts
        ("3", 80, "V", "", "1"), ("4", 0, None, "", "1"), ("5", 2, "V", "", None)]))
    got = {tuple(r) for r in tracks.signal_losses(track, ntz(at(100))).select(
        "mmsi", "zone", "last_ts", "next_ts", "next_zone", "silent_seconds").collect()}
    assert got == {("1", "V", at(24), at(50), SEA, 26 * 3600), ("2", "S", at(1), None, None, 99 * 3600)}


def test_name_history(spark):
    names = [(0, "ALBA"), (1, " ALBA  "), (2, None), (3, "Sconosciuta"), (4, "ALBA"), (30, "Alba"), (31, ""), (60, "ALBA")]
    rows = [("1", h, SEA, name, "1") for h, name in names] + [("2", 5, SEA, "Sconosciuta", "1"), ("1", 29, SEA, "ÉVA", "1")]
    got = tracks.name_history(tracks.track_pings(pings(spark, rows))).orderBy("version").collect()
    assert [tuple(r) for r in got] == [("1", 1, "ALBA", at(0), at(29)), ("1", 2, "ÉVA", at(29), at(30)),
                                       ("1", 3, "Alba", at(30), at(60)), ("1", 4, "ALBA", at(60), None)]


def test_traffic_density(spark):
    rows = [("1", 0.1, SEA, "", "1.0009"), ("1", 0.2, SEA, "", "1.000001"), ("1", 1.1, SEA, "", "1"),
            ("2", 0.1, SEA, "", "1"), ("2", 0.1, SEA, "", "1.0005"), ("1", 0.3, SEA, "", "-0.0005"), ("1", 800, SEA, "", "1")]
    got = {tuple(r) for r in tracks.traffic_density(tracks.track_pings(pings(spark, rows))).collect()}
    assert got == {("2026-03", 1000, 12000, 3, 2, 4), ("2026-03", -1, 12000, 1, 1, 1), ("2026-04", 1000, 12000, 1, 1, 1)}


def test_traffic_density_is_counted_in_all_partitions(spark):
    """A vessel's cells are not merged into few partitions, however small they are when packed."""
    track = tracks.track_pings(pings(spark, [("1", 0.1, SEA, "", "1")]))
    plan = tracks.traffic_density(track)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2


def test_predicted_dwell(spark):
    """A regular vessel keeps its own time, others get what is usual; later departures teach nothing."""
    known = [("1", "V", h, h + 2) for h in range(0, 60, 3)] + [("2", "V", h, h + 10) for h in range(0, 42, 2)]
    asked = [("1", "V", 100, 102), ("3", "V", 100, None), ("3", "new", 100, 101), ("4", SEA, 100, 101), ("2", "V", 70, 900)]
    got = {(r.mmsi, r.zone): (r.predicted_hours, r.actual_hours)
           for r in kpis.predict_dwell(calls(spark, known + asked), ntz(at(99))).collect()}
    assert got == {("1", "V"): (pytest.approx(10 - 8 * 20 / 25), 2.0), ("3", "V"): (10.0, None), ("3", "new"): (10.0, 1.0)}
    nothing = kpis.predict_dwell(calls(spark, asked), ntz(at(60))).collect()
    assert [r.predicted_hours for r in nothing] == [0.0] * 4


def test_audit_of_kept_calls(spark):
    kept = calls(spark, [("1", "V", 0, 2), ("2", "V", 0, 2), ("3", "V", 0, None), ("4", "V", 0, 2), ("5", "V", 0, 5),
                         ("6", "V", 0, 2), ("7", "V", 0, None)])
    rebuilt = calls(spark, [("2", "v", 0, None), ("3", "V", 0, 2), ("4", "V", 0, None), ("5", "V", 0, 4), ("6", "V", 0, 2),
                            ("7", "V", 0, None), ("1", "V", 1, 2)])
    got = {(r.mmsi, r.finding, r.rebuilt_zone, r.error_seconds) for r in quality.audit_calls(kept, rebuilt).collect()}
    assert got == {("1", "leftover", None, None), ("2", "zone", "v", None), ("3", "never_closed", "V", None),
                   ("4", "closed_wrongly", "V", None), ("5", "departure", "V", 3600)}


def test_trusted_pings_and_dashboard(spark):
    rows = [("1", 1, "V", "", "1"), ("1", 30, SEA, "", "1"), (" 2", 1, "V", "", "1"), ("2x", 49, "V", "", "1"),
            ("3", 47, "V", "", "1"), ("3", 48, "S", "", "1"), ("3", -1, "V", "", "1"), ("4", None, "V", "", "1")]
    excluded = spark.createDataFrame([(2, "tug", dt.date(2027, 1, 1))] * 2, EXCLUDED_VESSELS)
    judged = quality.distrusted(pings(spark, rows), excluded, ntz(T0), ntz(at(50)))
    assert {(r.ingest_seq, r.reason) for r in judged.where("reason is not null").collect()} == {
        (2, "service_craft"), (6, "wrong_clock"), (7, "wrong_clock")}
    track = tracks.track_pings(judged.where("reason is null"))
    made = tracks.port_calls(tracks.annotate_track(track))
    zones = spark.createDataFrame([("V",), ("S",), ("empty",)], "zone string")
    got = {tuple(r) for r in kpis.terminal_panel(zones, track, made, ntz(at(50))).collect()}
    assert got == {("V", 1, 2, 3, 0, 3, 75.0, None), ("S", 1, 1, 1, 0, 1, 25.0, None), ("empty", 0, 0, 0, 0, 0, 0.0, None)}
