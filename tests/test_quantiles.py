"""Approximate dwell quantiles stay within 1% of the exact rank, per zone."""

from __future__ import annotations

import math

from quayside.plans import reports
from quayside.sources.tables import Tables


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    calls = Tables(spark, odd_dir).port_calls.collect()
    hours = {}
    for c in calls:
        if c.departure_ts is not None and c.zone != "FUORI_PORTO":
            secs = (c.departure_ts - c.arrival_ts).total_seconds()
            hours.setdefault(c.zone, []).append(secs / 3600)
    got = {r.zone: r for r in reports.dwell_time_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(hours)
    for zone, values in hours.items():
        values.sort()
        n = len(values)
        assert got[zone].calls == n
        for q, value in ((0.5, got[zone].p50_hours), (0.9, got[zone].p90_hours)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, value, abs_tol=1e-9)]
            assert ranks, (zone, q, value)
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n, (zone, q)
