"""A full warehouse refresh, run again on its own output, changes nothing."""

from __future__ import annotations

import tempfile
from types import SimpleNamespace

from quayside.plans import warehouse as jobs
from quayside.sources.tables import Tables


def test_refresh_twice_changes_nothing(spark, small_dir):
    stored = Tables(spark, small_dir)
    first = jobs.run_refresh(spark, stored, "2026-05-01 00:00:00", tempfile.mkdtemp())
    again = SimpleNamespace(positions=stored.positions, vessels=first["vessels"],
                            terminals=first["terminals"], port_calls=first["port_calls"])
    second = jobs.run_refresh(spark, again, "2026-05-01 00:00:00", tempfile.mkdtemp())
    for name in ("port_calls", "vessels", "terminals", "terminal_dwell"):
        assert sorted(first[name].collect()) == sorted(second[name].collect()), name
    calls = first["port_calls"].collect()
    assert len({r.call_id for r in calls}) == len(calls)
    assert all(r.departure_ts is None or r.departure_ts > r.arrival_ts for r in calls
               if r.processed_at.year == 2026 and r.processed_at.month == 5)
