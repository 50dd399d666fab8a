"""Versions are published whole or not at all, and a stop at any point loses nothing."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quayside.functions.timecols import ntz
from quayside.operators import tracks, warehouse
from quayside.plans import upkeep
from quayside.sources import versions
from quayside.sources.tables import PORT_CALLS, TERMINALS, VESSELS
from quayside.sources.versions import Draft, VersionedTables
from quayside.streaming import positions as stream_jobs
from quayside.streaming.common import read_positions_stream
from test_streaming import made_up_positions

ROWS = StructType([StructField("k", StringType()), StructField("v", LongType())])


def test_log_and_unpublished_attempts(spark, monkeypatch):
    monkeypatch.setattr(versions, "WHOLE_EVERY", 3)
    tables = VersionedTables(spark, tempfile.mkdtemp(prefix="versions-"), {"log": ROWS, "whole": ROWS})
    expected: dict[str, int] = {}
    for number in range(5):
        stopped = tables.begin()
        stopped.write_changes("log", spark.createDataFrame([("a", -1), ("z", -1)], ROWS), ["k"])
        changes = {"a": number, f"b{number}": number}
        draft = tables.begin()
        assert draft.version.number == number
        seen = draft.write_changes("log", spark.createDataFrame(list(changes.items()), ROWS), ["k"])
        draft.write("whole", spark.createDataFrame([("n", number)], ROWS))
        expected |= changes
        assert dict(map(tuple, seen.collect())) == expected
        draft.publish(str(number))
        assert dict(map(tuple, versions.newest(tables.log("log"), ["k"]).collect())) == expected
        assert [tuple(r) for r in tables.read("whole").collect()] == [("n", number)]
        assert tables.current().label == str(number)


def test_refresh_by_batches_equals_refresh_over_everything(spark):
    """Late pings and copies arrive in later batches; each batch re-reads only its vessel-days."""
    df = made_up_positions(spark, n=400, seed=3).cache()
    tables = VersionedTables(spark, tempfile.mkdtemp(prefix="versions-"), upkeep.WAREHOUSE)
    history, calls = df.where("ingest_seq <= 200"), spark.createDataFrame([], PORT_CALLS)
    upkeep.start(tables, history, "", vessels=spark.createDataFrame([], VESSELS),
                 terminals=spark.createDataFrame([], TERMINALS), port_calls=calls)
    for day, (low, high) in enumerate(((200, 300), (300, 400)), 1):
        clock = ntz(dt.datetime(2026, 4, day))
        draft = tables.begin()
        upkeep.refresh(draft, df.where(f"ingest_seq > {low} and ingest_seq <= {high}"), history, clock)
        draft.publish(str(day))
        everything = tracks.annotate_track(tracks.track_pings(df.where(f"ingest_seq <= {high}")))
        calls = spark.createDataFrame(
            warehouse.refresh_calls(calls, everything, clock, warehouse.max_id(spark, calls)).collect(), PORT_CALLS)
    key = lambda rows: sorted((r.mmsi, r.zone, r.arrival_ts, str(r.departure_ts), r.processed_at) for r in rows)
    stored = tables.read("port_calls").collect()
    assert key(stored) == key(calls.collect()) and len({r.call_id for r in stored}) == len(stored)
    names = warehouse.latest_names(df.dropna(subset=["mmsi", "lat", "lon"]))
    assert sorted(tables.read("vessels").select("mmsi", "ship_name").collect()) == sorted(names.collect())


def test_refresh_looks_only_at_vessels_with_new_pings(spark):
    """Stays of other vessels are not read again, and their calls stay as they are."""
    df = made_up_positions(spark, n=300, seed=5).cache()
    history, new = df.where("ingest_seq <= 200"), df.where("ingest_seq > 200 and mmsi = '1'")
    clock = ntz(dt.datetime(2026, 4, 1))
    refreshed = lambda calls, rows: spark.createDataFrame(warehouse.refresh_calls(
        calls, tracks.annotate_track(tracks.track_pings(rows)), clock, warehouse.max_id(spark, calls)).collect(), PORT_CALLS)
    calls = refreshed(spark.createDataFrame([], PORT_CALLS), history)
    tables = VersionedTables(spark, tempfile.mkdtemp(prefix="versions-"), upkeep.WAREHOUSE)
    upkeep.start(tables, history, "", vessels=spark.createDataFrame([], VESSELS),
                 terminals=spark.createDataFrame([], TERMINALS), port_calls=calls)
    stays = upkeep.keep_positions(tables.begin(), new, history)[-1]
    assert {r.mmsi for r in stays.collect()} == {"1"}
    draft = tables.begin()
    upkeep.refresh(draft, new, history, clock)
    draft.publish("1")
    key = lambda rows: sorted((r.mmsi, r.zone, r.arrival_ts, str(r.departure_ts), r.processed_at) for r in rows)
    assert key(tables.read("port_calls").collect()) == key(refreshed(calls, history.unionByName(new)).collect())


@pytest.mark.parametrize("stop_in", [(0, "stays"), (1, "calls"), (1, "publish")])
def test_streamed_calls_survive_a_stop(spark, monkeypatch, stop_in):
    df = made_up_positions(spark, n=200, seed=9).cache()
    root = tempfile.mkdtemp(prefix="stream-stop-")
    for low in (0, 100):
        df.where(f"ingest_seq > {low} and ingest_seq <= {low + 100}").coalesce(1).write.mode("append").parquet(
            f"{root}/landing")
    run = lambda: stream_jobs.maintain_calls(spark, read_positions_stream(spark, f"{root}/landing"),
                                             f"{root}/out", f"{root}/ckpt").awaitTermination()
    write, publish, number = Draft.write, Draft.publish, stop_in[0]

    def stopping_write(self, name, *args, **options):
        found = write(self, name, *args, **options)
        if (self.version.number, name) == stop_in:
            raise RuntimeError("stopped for the test")
        return found

    def stopping_publish(self, label):
        publish(self, label)
        if stop_in == (self.version.number, "publish"):
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(Draft, "write", stopping_write)
    monkeypatch.setattr(Draft, "publish", stopping_publish)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    monkeypatch.undo()
    files = {p: p.stat().st_mtime_ns for p in Path(f"{root}/out").rglob("*.parquet")}
    run()
    want = sorted(tracks.port_calls(tracks.annotate_track(tracks.track_pings(df))).collect())
    assert sorted(stream_jobs.read_calls(spark, f"{root}/out").collect()) == want
    assert all(p.stat().st_mtime_ns == at for p, at in files.items())
