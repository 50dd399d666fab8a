"""GPS bounce removal on made-up tracks, with the pings that must go listed by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quayside.operators import tracks
from quayside.sources.tables import POSITIONS

T0 = dt.datetime(2026, 3, 1)
AWAY, FURTHER = 42.86, 41.0


@pytest.mark.parametrize("jumps, gone", [
    ({10: AWAY}, [10]),
    ({10: AWAY, 11: AWAY}, [10, 11]),
    ({10: AWAY, 12: AWAY}, [10, 12]),
    ({10: AWAY, 25: FURTHER}, [10, 25]),
    ({0: AWAY, 39: AWAY}, []),
    ({i: AWAY for i in range(20, 40)}, []),
    ({i: AWAY for i in range(10, 15)}, [10, 11, 12, 13, 14]),
], ids=["one ping", "two pings", "good ping between", "two bounces", "ends", "moved for good", "five pings"])
def test_bounces_are_removed(spark, jumps, gone):
    """A slow vessel heard every ten minutes; a jump to or from AWAY is about 60 nm."""
    assert _gone(spark, jumps, 40) == gone


def test_bounce_in_a_short_track(spark):
    assert _gone(spark, {2: AWAY}, 5) == [2]


def test_longer_stretches_are_found_across_blocks(spark):
    sizes = {"long": [random.Random(7).choice([1, 1, 1, 2, 2, 3, 5, 9]) for _ in range(60)], "short": [1, 4]}
    rows = [(mmsi, at, n, (at,), (at,)) for mmsi, found in sizes.items() for at, n in enumerate(found)]
    stretches = spark.createDataFrame(
        rows, "mmsi string, _stretch long, _n long, _first struct<ts: long>, _last struct<ts: long>")
    result = tracks.between_longer(stretches, 7)
    assert max(r["count"] for r in result.groupBy("mmsi").count().collect()) == 60
    for r in result.collect():
        longer = [at for at, n in enumerate(sizes[r.mmsi]) if n > r._n]
        before = [at for at in longer if at < r._stretch]
        after = [at for at in longer if at > r._stretch]
        assert r._from == ((before[-1],) if before else None)
        assert r._to == ((after[0],) if after else None)


def _gone(spark, jumps, n):
    rows = [(i, "7", "X", "V", jumps.get(i, 41.86 + 0.001 * i), 12.07, T0 + dt.timedelta(minutes=10 * i))
            for i in range(n)]
    df = spark.createDataFrame(rows, "ingest_seq long, mmsi string, ship_name string, "
                                     "zone string, lat double, lon double, ts timestamp_ntz") \
        .select(*[F.col(f.name).cast(f.dataType) for f in POSITIONS.fields])
    kept = {r.ingest_seq for r in tracks.drop_position_jumps(tracks.track_pings(df, 3600), 60.0).collect()}
    return sorted(set(range(n)) - kept)
