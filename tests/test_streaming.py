"""Streaming jobs over landed files: several micro-batches, a stop and a restart.

Positions are made-up rows; each file lands after the previous one, the job
drains what has landed, stops, and resumes from its checkpoint. The result
must equal the batch job over all rows.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from quayside.operators import quality, tracks
from quayside.sources.tables import POSITIONS
from quayside.streaming import positions as stream_jobs
from quayside.streaming.common import read_positions_stream

T0 = dt.datetime(2026, 3, 1)
ZONES = ["FUORI_PORTO", "V", "S", None]


def made_up_positions(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        vessel = rnd.choice(["1", "2", "3", None])
        hour = rnd.randrange(0, 200)
        if rows and rnd.random() < 0.15:
            # a re-sent copy of an earlier ping, possibly with another zone
            prev = rnd.choice(rows)
            rows.append((seq, prev[1], prev[2], rnd.choice(ZONES), prev[4], prev[5], prev[6]))
            continue
        ts = None if rnd.random() < 0.03 else T0 + dt.timedelta(hours=hour)
        lat = None if rnd.random() < 0.03 else 1
        rows.append((seq, vessel, f"SHIP {vessel}", rnd.choice(ZONES), lat, 1, ts))
    df = spark.createDataFrame(rows, "ingest_seq long, mmsi string, ship_name string, "
                                     "zone string, lat int, lon int, ts timestamp_ntz")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in POSITIONS.fields])


def replay(spark, df, start, parts=4):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{root}/landing"
    size = df.count() // parts + 1
    slices = [df.where((F.col("ingest_seq") > i * size) & (F.col("ingest_seq") <= (i + 1) * size))
              for i in range(parts)]
    for chunk in (slices[:2], slices[2:]):
        for s in chunk:
            s.coalesce(1).write.mode("append").parquet(landing)
        start(read_positions_stream(spark, landing), f"{root}/out", f"{root}/ckpt") \
            .awaitTermination()
    return f"{root}/out"


def test_stream_dedup_keeps_last_copy(spark):
    df = made_up_positions(spark)
    out = replay(spark, df, lambda s, o, c: stream_jobs.deduplicate(spark, s, o, c))
    got = sorted(stream_jobs.read_deduplicated(spark, out).collect())
    want = sorted(quality.deduplicate_positions(df).collect())
    assert got == want


def test_stream_calls_match_backfill(spark):
    df = made_up_positions(spark, seed=11)
    out = replay(spark, df, lambda s, o, c: stream_jobs.maintain_calls(spark, s, o, c))
    got = sorted(stream_jobs.read_calls(spark, out).collect())
    want = sorted(tracks.port_calls(tracks.annotate_track(tracks.track_pings(df))).collect())
    assert got == want


def test_stream_last_positions_and_hourly_counts(spark):
    df = made_up_positions(spark, seed=3)
    out = replay(spark, df, lambda s, o, c: stream_jobs.last_positions(s, o, c))
    got = sorted(stream_jobs.read_latest_snapshot(spark, out).collect())
    assert got == sorted(tracks.last_positions(df).collect())
    out = replay(spark, df, lambda s, o, c: stream_jobs.pings_per_hour(s, o, c))
    got = {(r.bucket_start, r.zone): r.pings
           for r in stream_jobs.read_latest_snapshot(spark, out).collect()}
    want = {}
    for r in df.where(F.col("ts").isNotNull()).collect():
        key = (r.ts.replace(minute=0, second=0), r.zone)
        want[key] = want.get(key, 0) + 1
    assert got == want
