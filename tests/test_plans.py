"""Physical plans: filters reach the scan, columns are pruned, no Python UDF or
cartesian product, month pruning on the partitioned layout, and the track
shuffles each vessel-bucket once."""

from __future__ import annotations

import tempfile

from quayside.operators import tracks
from quayside.plans import reports
from quayside.plans import tracks as track_jobs
from quayside.sources.staging import scan_range, write_by_month
from quayside.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def no_slow_operators(text: str) -> None:
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_track_plans_have_no_python_or_cartesian(spark, small_dir):
    for job in (track_jobs.backfill_port_calls, track_jobs.zone_runs,
                track_jobs.terminal_dwell_from_track, track_jobs.data_quality_report,
                reports.terminal_occupancy, reports.vessels_in_port_recent_last_ping):
        no_slow_operators(formatted(job(spark, small_dir)))


def test_scan_pushes_filters_and_prunes_columns(spark, small_dir):
    text = formatted(reports.vessels_in_port_recent_last_ping(spark, small_dir))
    assert "PushedFilters: [IsNotNull(mmsi), IsNotNull(lat), IsNotNull(lon), IsNotNull(ts)" in text
    assert "ReadSchema: struct<mmsi:string,lat:decimal(9,6),lon:decimal(9,6),ts:timestamp_ntz>" \
        in text


def test_pings_are_shuffled_once_and_never_stored(spark, small_dir):
    positions = Tables(spark, small_dir).positions
    assert plan(tracks.zone_stays(tracks.track_pings(positions))).count("Exchange") == 1
    stored = track_jobs.annotated_positions(spark, positions)
    assert stored.count() < positions.count() / 2
    no_slow_operators(plan(tracks.port_calls(stored)))


def test_range_scan_reads_only_overlapping_months(spark, small_dir):
    path = tempfile.mkdtemp(prefix="staging-") + "/staging"
    write_by_month(Tables(spark, small_dir).positions, path, mode="overwrite")
    text = formatted(scan_range(spark, path, "2026-03-01 00:00:00", "2026-04-01 00:00:00"))
    assert "PartitionFilters: [isnotnull(month" in text
    assert "month#" in text and "IN (2026-03)" in text or "= 2026-03" in text
