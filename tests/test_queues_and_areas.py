"""Queues, monthly statistics, the archive of pings and proposed fences, on rows written by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import data_root, diff_rows, rows_of_spark
from quayside.functions.timecols import ntz
from quayside.operators import areas, movement, queues, tracks
from quayside.plans import tracks as track_jobs
from quayside.sources.staging import split_by_month
from quayside.sources.tables import BERTH_CAPACITY, EXCLUDED_VESSELS, POSITIONS, Tables

T0 = dt.datetime(2026, 3, 1)
SEA = "FUORI_PORTO"


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=round(hours * 3600))


def pings(spark, rows):
    """Positions from (mmsi, hour, zone), stored in this order."""
    df = spark.createDataFrame([(i, m, None, z, "41.8", "12.0", None if h is None else at(h)) for i, (m, h, z) in enumerate(rows)],
                               "ingest_seq long, mmsi string, ship_name string, zone string, lat string, lon string, ts timestamp_ntz")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in POSITIONS.fields])


def stays(spark, rows):
    return tracks.annotate_track(tracks.track_pings(pings(spark, rows)))


def test_queue_starts(spark):
    got = queues.queued_arrivals(stays(spark, [
        ("1", 0, SEA), ("1", 20, SEA), ("1", 44, SEA), ("1", 68, "V"),       # exactly a day apart each time
        ("1", 69, SEA), ("1", 94, SEA), ("1", 95, "V"), ("1", 96, "v"),      # a longer silence: the queue starts anew
        ("2", 0, SEA), ("2", 25, "V"),                                       # silent before it arrived: no queue
        ("3", 0, "V"), ("3", 1, None), ("3", 2, "V"), ("3", 3, SEA), ("3", 4, None), ("3", 5, "V")]))
    assert {tuple(r) for r in got.collect()} == {("1", "V", at(0), at(68)), ("1", "V", at(94), at(95))}


def test_overtaking(spark):
    """Counts agree with a comparison of all pairs, equal times and other zones included."""
    draw = random.Random(5)
    rows = []
    for i in range(150):
        start = draw.randrange(0, 60)
        rows.append((str(i), draw.choice("VVVW"), at(start), at(start + draw.choice([1, 2, 3, 30, 200]))))
    want = [(m, z, s, a, int((a - s).total_seconds()),
             sum(z == y and t < s and b > s for _, y, t, b in rows),
             sum(z == y and t < s and b > a for _, y, t, b in rows),
             sum(z == y and t > s and b < a for _, y, t, b in rows)) for m, z, s, a in rows]
    queued = spark.createDataFrame(rows, "mmsi string, zone string, queue_start timestamp_ntz, arrival_ts timestamp_ntz")
    assert diff_rows(rows_of_spark(queues.anchorage_queue(queued)), want) is None


def test_monthly_report(spark):
    end = 31 * 24  # hours of March
    found = stays(spark, [
        ("1", end - 6, SEA), ("1", end - 2, "V"), ("1", end + 3, "V"), ("1", end + 28, "V"),  # the last gap is too long
        ("2", 0, "V"), ("2", 1, "V"), ("2", 2, "W"), ("2", 3, "V"), ("3", 5, "v"), ("3", 6, None)])
    berths = spark.createDataFrame([("V", 2), ("W", 0)], BERTH_CAPACITY)
    got = queues.monthly_report(queues.monthly_traffic(found), queues.queued_arrivals(found), berths)
    assert diff_rows(rows_of_spark(got), [
        ("2026-03", "V", 3, 2, 3.0, 2, 3 / (2 * 744), 4.0), ("2026-04", "V", 0, 1, 3.0, 2, 3 / (2 * 720), None),
        ("2026-03", "W", 1, 1, 0.0, 0, None, None), ("2026-03", "v", 1, 1, 0.0, None, None, None)]) is None


def test_archive(spark, tmp_path):
    rows = [("1", 0, "V"), ("1", 1, "V"), ("1", 1, SEA), ("1", 1, "V"), ("1", 30, "V"), ("1", 50, "V"), ("1", 51, None),
            ("1", 52, None), ("1", 53, None), ("1", 90, "V"), ("1", 91, "V"), ("1", 92, "V"), (None, 3, "V"), ("1", None, "V"),
            (None, 95, "V"), ("2", 7, SEA)]
    table = pings(spark, rows)
    stay, archive = split_by_month(spark, tracks.mark_archivable(table, ntz(at(91))), str(tmp_path / "first"))
    assert {r.ingest_seq for r in stay.collect()} == {0, 5, 6, 8, 9, 10, 11, 13, 14, 15}
    assert diff_rows(rows_of_spark(stay.union(archive)), rows_of_spark(table)) is None
    assert split_by_month(spark, tracks.mark_archivable(stay, ntz(at(91))), str(tmp_path / "again"))[1].isEmpty()
    nothing = split_by_month(spark, tracks.mark_archivable(table.limit(0), ntz(at(91))), str(tmp_path / "empty"))
    assert [part.count() for part in nothing] == [0, 0]


def test_results_without_archived_pings(spark, small_dir, tmp_path):
    """Calls, runs, last positions and names are the same over what stays in staging."""
    table = Tables(spark, small_dir).positions
    stay = track_jobs.archive_positions(spark, small_dir)
    assert stay.count() < table.count()
    whole, rest = (tracks.annotate_track(tracks.track_pings(p)) for p in (table, stay))
    for result in (tracks.zone_runs, tracks.detect_arrivals, tracks.port_calls, tracks.last_seen_at_terminal):
        assert diff_rows(rows_of_spark(result(rest)), rows_of_spark(result(whole))) is None
    assert diff_rows(rows_of_spark(tracks.last_positions(stay)), rows_of_spark(tracks.last_positions(table))) is None


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_areas(spark, seed):
    """Cells get the area that a walk over touching cells finds; long thin ones too."""
    draw = random.Random(seed)
    cells = {(draw.randrange(-9, 9), draw.randrange(-9, 9)) for _ in range(90)} | {(20 + abs(i % 8 - 4), i) for i in range(60)}
    want, left = {}, set(cells)
    for cell in sorted(cells):
        todo = [cell] if cell in left else []
        while todo:
            at_ = todo.pop()
            if at_ in left:
                left.remove(at_)
                want[at_] = cell
                todo += [(at_[0] + a, at_[1] + b) for a in (-1, 0, 1) for b in (-1, 0, 1)]
    table = spark.createDataFrame(sorted(cells), "lat_cell long, lon_cell long")
    groups = areas.connected_areas(table).groupBy("area").agg(F.collect_list(F.struct("lat_cell", "lon_cell")).alias("c"))
    got = {tuple(c): tuple(min(r.c)) for r in groups.collect() for c in r.c}
    assert got == want


def test_proposed_fences(spark):
    density = spark.createDataFrame(
        [("2026-03", 10, 10, 30, 40), ("2026-04", 10, 10, 10, 10), ("2026-03", 11, 9, 50, 60), ("2026-03", 5, -3, 44, 44)]
        + [("2026-03", 100 + 2 * i, 0, 1, 1) for i in range(10)],
        "month string, lat_cell long, lon_cell long, vessel_hours long, pings long")
    zones = spark.createDataFrame([(10, 10, "W", 30), (10, 10, None, 20), (11, 9, "V", 30), (11, 9, None, 10), (11, 9, "X", 20),
                                   (5, -3, None, 22), (5, -3, "é", 22)], "lat_cell long, lon_cell long, zone string, pings long")
    assert diff_rows(rows_of_spark(areas.propose_fences(density, zones)), [
        (10, 10, 0.01, 0.012, 0.009, 0.011, 2, 90, 110, "V", 30), (5, -3, 0.005, 0.006, -0.003, -0.002, 1, 44, 44, "é", 22)]) is None


def test_service_craft_listed_later(spark):
    """Craft that were listed later rank above vessels that never were in 95 of 100 pairs."""
    data_dir = str(data_root() / "sf0.01")
    later = {r.mmsi for r in Tables(spark, data_dir).excluded_vessels.where("added_on >= '2026-02-01'").collect()}
    rows = track_jobs.find_service_craft(spark, data_dir).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    known = [(r.score, r.mmsi.strip().isdigit() and int(r.mmsi) in later) for r in rows if r.pings >= 10]
    pairs = [a > b for a, listed in known if listed for b, other in known if not other]
    assert pairs and sum(pairs) >= 0.95 * len(pairs)


def test_service_craft_without_a_list(spark):
    vessels = movement.movement(tracks.track_pings(pings(spark, [("1", 0, "V"), ("x", 1, None), ("x", 2, "V"), (" 7", 3, SEA)])))
    found = lambda rows: {(r.mmsi, r.pings, r.score) for r in movement.find_service_craft(
        vessels, spark.createDataFrame(rows, EXCLUDED_VESSELS), F.lit("2026-02-01").cast("date")).collect()}
    assert found([]) == found([(7, "tug", dt.date(2026, 2, 1))]) == {("1", 1, 0.0), ("x", 2, 0.0), (" 7", 1, 0.0)}
    assert {m for m, _, _ in found([(7, "tug", dt.date(2026, 1, 1))] * 2)} == {"1", "x"}


def test_overtaking_is_counted_in_all_partitions_of_the_session(spark):
    queued = spark.createDataFrame([], "mmsi string, zone string, queue_start timestamp_ntz, arrival_ts timestamp_ntz")
    plan = queues.count_overtaking(queued)._jdf.queryExecution().toString()
    assert "REPARTITION_BY_NUM" in plan
