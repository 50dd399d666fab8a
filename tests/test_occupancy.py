"""Congestion timeline on made-up calls, against a direct hour-by-hour count."""

from __future__ import annotations

import datetime as dt

from quayside.functions.timecols import ntz
from quayside.operators import kpis
from quayside.sources.tables import PORT_CALLS

T = dt.datetime(2026, 3, 1)


def h(hours, minutes=0):
    return T + dt.timedelta(hours=hours, minutes=minutes)


def test_timeline_counts_calls_in_port_at_each_change(spark):
    rows = [(1, "1", "V", h(0, 30), h(3), T), (2, "2", "V", h(1), None, T),
            (3, "3", "V", h(2), h(2), T), (4, "4", "V", h(5), h(4), T),
            (5, "5", "FUORI_PORTO", h(0), h(9), T), (6, "6", "S", h(1, 10), h(1, 50), T)]
    calls = spark.createDataFrame(rows, PORT_CALLS)
    as_of = h(6)
    got = {(r.zone, r.hour_start): r.vessels_in_port
           for r in kpis.occupancy_timeline(calls, ntz(as_of)).collect()}
    valid = [r for r in rows if r[2] != "FUORI_PORTO" and (r[4] or as_of) > r[3]]
    for (zone, hour), count in got.items():
        want = sum(1 for r in valid if r[2] == zone and r[3] <= hour < (r[4] or as_of))
        assert count == want, (zone, hour)
    assert got == {("V", h(1)): 1 + 1, ("V", h(3)): 1, ("V", h(6)): 0}
