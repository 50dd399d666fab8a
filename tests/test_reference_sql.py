"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from helpers import diff_rows, duck_connection, rows_of_duck, rows_of_spark
from quayside.plans import ingest, reference_sql, reports, tracks, warehouse

JOB_MODULES = (tracks, reports, warehouse, ingest)
SQL = reference_sql()

# Jobs whose inputs carry nulls, repeated copies and dirty codes worth a second run.
DIRTY_SENSITIVE = ["deduplicate_positions", "backfill_port_calls", "zone_runs",
                   "latest_vessel_names", "register_vessels", "upsert_vessels",
                   "parse_feed_messages", "feed_rejects", "ingest_feed_batch",
                   "data_quality_report", "find_orphans", "distinct_zones",
                   "exclude_service_vessels", "waiting_by_terminal", "terminal_occupancy"]


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def check(spark, data_dir, name):
    df = job(name)(spark, data_dir)
    con = duck_connection(data_dir)
    cols, want = rows_of_duck(con, SQL[name])
    assert df.columns == cols
    problem = diff_rows(rows_of_spark(df), want)
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, small_dir, name):
    check(spark, small_dir, name)
