"""The one-pass daily fold equals refreshing day by day, on made-up tracks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quayside.functions.timecols import ntz
from quayside.operators import tracks, warehouse
from quayside.sources.tables import PORT_CALLS, POSITIONS

FIRST, LAST = dt.date(2026, 3, 2), dt.date(2026, 3, 7)
ZONES = ["FUORI_PORTO", "FUORI_PORTO", "V", "S", "v"]


def made_up_track(spark, seed):
    rnd = random.Random(seed)
    rows, seq = [], 1
    for vessel in range(1, 7):
        t = dt.datetime(2026, 3, 1, 12) + dt.timedelta(minutes=rnd.randrange(0, 600))
        zone = rnd.choice(ZONES)
        while t < dt.datetime(2026, 3, 9):
            if rnd.random() < 0.35:
                zone = rnd.choice(ZONES)
            rows.append((seq, str(vessel), "X", zone, 1, 1, t))
            seq += 1
            t += dt.timedelta(minutes=rnd.randrange(20, 400))
    df = spark.createDataFrame(rows, "ingest_seq long, mmsi string, ship_name string, "
                                     "zone string, lat int, lon int, ts timestamp_ntz")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in POSITIONS.fields])


def stored_calls(spark):
    rows = [(1, "1", "V", dt.datetime(2026, 3, 1, 6), None, dt.datetime(2026, 3, 1, 7)),
            (2, "2", "S", dt.datetime(2026, 3, 1, 6, 30), dt.datetime(2026, 3, 1, 8),
             dt.datetime(2026, 3, 1, 9)),
            (3, "3", "S", dt.datetime(2026, 2, 27), None, dt.datetime(2026, 2, 27, 1)),
            (4, "4", "FUORI_PORTO", dt.datetime(2026, 2, 28), None, dt.datetime(2026, 2, 28)),
            (7, "9", "V", dt.datetime(2026, 2, 20), None, dt.datetime(2026, 2, 20))]
    return spark.createDataFrame(rows, PORT_CALLS)


def literal_fold(spark, calls, positions):
    day = FIRST
    while day <= LAST:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        seen = positions if day == LAST else positions.where(F.col("ts") < ntz(end))
        annotated = tracks.annotate_track(tracks.track_pings(seen, 3 * 3600))
        # each run's result is collected so the next run starts from stored rows
        calls = spark.createDataFrame(
            warehouse.refresh_calls(calls, annotated, ntz(end),
                                    warehouse.max_id(spark, calls)).collect(), PORT_CALLS)
        day += dt.timedelta(days=1)
    return calls


def key(rows):
    return sorted((r.mmsi, r.zone, r.arrival_ts, r.departure_ts, r.processed_at) for r in rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_daily_fold_matches_day_by_day(spark, seed):
    positions = made_up_track(spark, seed)
    calls = stored_calls(spark)
    want = literal_fold(spark, calls, positions).collect()
    annotated = tracks.annotate_track(tracks.track_pings(positions, 3 * 3600))
    got = warehouse.daily_refresh(calls, annotated, FIRST, LAST, 7).collect()
    assert key(got) == key(want)
    ids = [r.call_id for r in got]
    assert len(ids) == len(set(ids))
