"""Port calls in closed form equal one refresh run after every ping, on made-up tracks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quayside.functions.timecols import ntz
from quayside.operators import tracks, warehouse
from quayside.sources.tables import PORT_CALLS, POSITIONS

ZONES = ["FUORI_PORTO", "FUORI_PORTO", "V", "S", None]


def made_up(spark, seed, vessels=2, pings=11):
    rnd = random.Random(seed)
    rows, seq = [], 1
    for v in range(vessels):
        t = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rnd.randrange(0, 300))
        for _ in range(pings):
            rows.append((seq, str(v), "X", rnd.choice(ZONES), 1, 1, t))
            seq += 1
            t += dt.timedelta(minutes=rnd.randrange(30, 300))
    df = spark.createDataFrame(rows, "ingest_seq long, mmsi string, ship_name string, "
                                     "zone string, lat int, lon int, ts timestamp_ntz")
    return rows, df.select(*[F.col(f.name).cast(f.dataType) for f in POSITIONS.fields])


@pytest.mark.parametrize("seed", [5, 6])
def test_closed_form_equals_refresh_after_every_ping(spark, seed):
    rows, positions = made_up(spark, seed)
    calls = spark.createDataFrame([], PORT_CALLS)
    for ts in sorted({r[6] for r in rows}):
        seen = positions.where(F.col("ts") <= ntz(ts))
        annotated = tracks.annotate_track(tracks.track_pings(seen, 4 * 3600))
        # each run's result is collected so the next run starts from stored rows
        calls = spark.createDataFrame(
            warehouse.refresh_calls(calls, annotated, ntz(ts),
                                    warehouse.max_id(spark, calls)).collect(), PORT_CALLS)
    folded = sorted((r.mmsi, r.zone, r.arrival_ts, r.departure_ts) for r in calls.collect())
    closed = tracks.port_calls(tracks.annotate_track(tracks.track_pings(positions, 4 * 3600)))
    assert sorted((r.mmsi, r.zone, r.arrival_ts, r.departure_ts)
                  for r in closed.collect()) == folded
