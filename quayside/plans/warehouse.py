"""Warehouse jobs: dimension loads, the port-call refresh, stored KPIs and SQL views.

A refresh reads one snapshot of staging and the stored tables and writes new
versions of everything it changes under a fresh folder of the shared work
area, so a failed or repeated run never leaves a half-written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import FENCE_TERMINAL, STAGING_CLOCK, TERMINAL_SEED, WAREHOUSE_CLOCK
from quayside.functions.timecols import ntz
from quayside.operators import ingest, kpis, quality, queues, tracks, warehouse
from quayside.plans import reports, upkeep
from quayside.plans import tracks as track_jobs
from quayside.session import work_dir
from quayside.sources.staging import read_staging, write_by_month
from quayside.sources.tables import PORT_CALL_COLUMNS, POSITION_COLUMNS, TERMINALS, Tables
from quayside.sources.versions import VersionedTables
from quayside.sources.warehouse import write_and_read, write_table


def seed_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load this port's known terminals, keeping any row already stored."""
    seed = spark.createDataFrame(TERMINAL_SEED, TERMINALS)
    return warehouse.seed_terminals(Tables(spark, data_dir).terminals, seed)


def register_vessels(spark: SparkSession, data_dir: str, as_of: str = STAGING_CLOCK) -> DataFrame:
    """Insert-only vessel load with each new vessel's first known name."""
    t = Tables(spark, data_dir)
    return warehouse.register_vessels(t.vessels, quality.drop_ghost_pings(t.positions), ntz(as_of))


def upsert_vessels(spark: SparkSession, data_dir: str, as_of: str = STAGING_CLOCK) -> DataFrame:
    """Type-1 vessel load: the latest broadcast name overwrites the stored one."""
    t = Tables(spark, data_dir)
    return warehouse.upsert_vessels(t.vessels, quality.drop_ghost_pings(t.positions), ntz(as_of))


def discover_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add zones seen in staging but missing from the terminal dimension."""
    t = Tables(spark, data_dir)
    zones = warehouse.observed_zones(quality.clean_staging(t.positions))
    return warehouse.discover_terminals(t.terminals, zones)


def merge_arrivals(spark: SparkSession, data_dir: str, as_of: str = STAGING_CLOCK) -> DataFrame:
    """Add newly detected arrivals to the stored fact as open calls."""
    t = Tables(spark, data_dir)
    calls = t.port_calls
    annotated = track_jobs.annotated_positions(spark, t.positions)
    return warehouse.merge_arrivals(calls, tracks.detect_arrivals(annotated), ntz(as_of),
                                    warehouse.max_id(spark, calls))


def close_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One departure pass over the stored fact."""
    t = Tables(spark, data_dir)
    annotated = track_jobs.annotated_positions(spark, t.positions)
    return warehouse.close_departures(t.port_calls, tracks.last_seen_at_terminal(annotated))


def run_refresh(spark: SparkSession, tables: Tables, as_of: str, root: str) -> dict[str, DataFrame]:
    """One full refresh; writes every table under ``root`` and returns them as stored.

    Steps: drop ghost pings and duplicate copies from staging, upsert vessel
    names, add unseen zones, insert new arrivals, close departures, then store
    the port-times and terminal-comparison snapshots at the same clock.
    """
    clock = ntz(as_of)
    staging_path = f"{root}/staging"
    write_by_month(quality.clean_staging(tables.positions), staging_path, mode="overwrite")
    cleaned = read_staging(spark, staging_path).select(*POSITION_COLUMNS)

    vessels = write_and_read(spark, warehouse.upsert_vessels(tables.vessels, cleaned, clock),
                             f"{root}/vessels")
    zones = warehouse.observed_zones(cleaned)
    terminals = write_and_read(spark, warehouse.discover_terminals(tables.terminals, zones),
                               f"{root}/terminals")
    stored = tables.port_calls
    annotated = track_jobs.annotated_positions(spark, cleaned)
    calls = write_and_read(spark, warehouse.refresh_calls(stored, annotated, clock,
                                                          warehouse.max_id(spark, stored)),
                           f"{root}/port_calls")
    snapshots = materialize(spark, calls, vessels, terminals, as_of, root)
    return {"staging": cleaned, "vessels": vessels, "terminals": terminals,
            "port_calls": calls, **snapshots}


def materialize(spark: SparkSession, calls: DataFrame, vessels: DataFrame,
                terminals: DataFrame, as_of: str, root: str) -> dict[str, DataFrame]:
    """Store the dashboard's port-times and terminal-comparison results at one clock."""
    out = {}
    for name, df in upkeep.kpi_snapshots(calls, vessels, terminals, ntz(as_of)).items():
        write_table(df, f"{root}/{name}")
        out[name] = spark.read.schema(df.schema).parquet(f"{root}/{name}")
    return out


def refresh_warehouse(spark: SparkSession, data_dir: str, as_of: str = STAGING_CLOCK) -> DataFrame:
    """One idempotent warehouse refresh; returns the rewritten port-call fact."""
    root = work_dir(spark, "warehouse")
    return run_refresh(spark, Tables(spark, data_dir), as_of, root)["port_calls"]


def materialize_kpis(spark: SparkSession, data_dir: str, as_of: str = WAREHOUSE_CLOCK) -> DataFrame:
    """Recompute and store the dashboard's stored results; returns the port-times snapshot."""
    t = Tables(spark, data_dir)
    root = work_dir(spark, "kpis")
    return materialize(spark, t.port_calls, t.vessels, t.terminals, as_of, root)["port_times"]


def kpi_views(spark: SparkSession, data_dir: str, as_of: str) -> dict[str, DataFrame]:
    """Every KPI by name over the tables themselves, all at one clock."""
    t, clock = Tables(spark, data_dir), ntz(as_of)
    runs = tracks.zone_runs(tracks.annotate_track(tracks.track_pings(t.positions)))
    waits = kpis.anchorage_waits(runs, t.vessels)
    at_clock = (reports.vessels_in_port, reports.vessels_in_port_recent, reports.vessels_in_port_recent_last_ping,
                reports.port_times, reports.port_times_rounded, reports.active_overstays, reports.overstay_history,
                reports.anchorage_from_calls, reports.terminal_scorecard, reports.terminal_occupancy,
                reports.terminal_occupancy_by_hour, reports.berth_overlap, track_jobs.live_positions,
                track_jobs.ping_count_recent, track_jobs.signal_losses)
    timeless = (reports.terminal_dwell, reports.call_counts, reports.arrivals_trend, reports.arrivals_by_hour_of_day,
                reports.dwell_time_quantiles)
    return {**{job.__name__: job(spark, data_dir, as_of) for job in at_clock},
            **{job.__name__: job(spark, data_dir) for job in timeless},
            "anchorage_waits": waits, "long_waits": kpis.long_waits(waits),
            "waiting_by_terminal": kpis.waiting_by_terminal(runs)}


def register_kpi_views(spark: SparkSession, data_dir: str, as_of: str = STAGING_CLOCK) -> DataFrame:
    """Register every KPI as a temporary view and return one row per view with its row count.

    The views hold no copies: each use reads the tables. After files were added to a
    table, ``REFRESH TABLE <view>`` makes Spark look for them.
    """
    views = kpi_views(spark, data_dir, as_of)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}" for name in views)
    return spark.sql(counts)


def incremental_refresh_daily(spark: SparkSession, data_dir: str,
                              first_day: str = "2026-01-01",
                              last_day: str = "2026-04-30",
                              annotated: DataFrame | None = None) -> DataFrame:
    """The port-call fact after one refresh per day over the staged history,
    starting from the stored fact; the last run also sees later pings.

    ``annotated`` saves finding the stays again where they are known."""
    t = Tables(spark, data_dir)
    calls = t.port_calls
    if annotated is None:
        annotated = track_jobs.annotated_positions(spark, t.positions)
    return warehouse.daily_refresh(calls, annotated, dt.date.fromisoformat(first_day),
                                   dt.date.fromisoformat(last_day),
                                   warehouse.max_id(spark, calls))


def published_warehouse(spark: SparkSession, data_dir: str, root: str) -> VersionedTables:
    """The warehouse versions under ``root``. Where there are none yet, the first one is
    the stored fact after one refresh for each day of the staged history."""
    t = Tables(spark, data_dir)
    clock = ntz(STAGING_CLOCK)
    whole = {"vessels": t.vessels, "terminals": t.terminals, "port_calls": t.port_calls}
    snapshots = upkeep.kpi_snapshots(t.port_calls, t.vessels, t.terminals, clock)
    tables = VersionedTables(spark, root, {
        **upkeep.WAREHOUSE, "rejects": upkeep.REJECTS, **{n: df.schema for n, df in snapshots.items()}})
    if tables.current() is None:
        first = work_dir(spark, "first_version")
        stays = write_and_read(spark, tracks.zone_stays(tracks.track_pings(t.positions)), f"{first}/stays")
        calls = incremental_refresh_daily(spark, data_dir, annotated=upkeep.annotated_stays(spark, stays))
        pings = quality.drop_ghost_pings(t.positions)
        zones = warehouse.observed_zones(stays.select("zone").unionByName(pings.where("ts is null").select("zone")))
        whole = {name: write_and_read(spark, df, f"{first}/{name}") for name, df in (
            ("vessels", warehouse.upsert_vessels(t.vessels, pings, clock)),
            ("terminals", warehouse.discover_terminals(t.terminals, zones)),
            ("port_calls", calls.select(*PORT_CALL_COLUMNS)))}
        snapshots = upkeep.kpi_snapshots(whole["port_calls"], whole["vessels"], whole["terminals"], clock)
        upkeep.start(tables, t.positions, "", stays, rejects=spark.createDataFrame([], upkeep.REJECTS), **whole, **snapshots)
    return tables


def refresh_day(spark: SparkSession, data_dir: str, tables: VersionedTables, day: dt.date) -> None:
    """Ingest the feed messages received on ``day``, refresh the current version with
    them, and publish the next one. The clock is the midnight that ends the day.

    A day's messages lie side by side in the feed, so they are spread over the
    partitions before they are parsed, and parsed once for both results.
    """
    t = Tables(spark, data_dir)
    clock = ntz(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    received = t.ais_feed.where((F.col("received_at") >= ntz(dt.datetime.combine(day, dt.time())))
                                & (F.col("received_at") < clock))
    messages = ingest.parse_messages(received.repartition("ingest_seq"))
    classified = ingest.classify(messages, t.geofences, t.excluded_vessels).withColumn(
        "payload", F.expr("if(reason is null, null, payload)"))
    accepted, rejected = ingest.split_classified(write_and_read(spark, classified, work_dir(spark, "classified")))
    draft = tables.begin()
    draft.write("rejects", rejected)
    current = upkeep.refresh(draft, accepted, t.positions, clock)
    for name, df in upkeep.kpi_snapshots(current["port_calls"], current["vessels"], current["terminals"], clock).items():
        draft.write(name, df)
    draft.publish(day.isoformat())


def advance_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One refresh for each day on which feed messages were received, each from the
    version before it; returns the port calls of the last version.

    With the ``root`` of earlier runs, only the days after the last published one are
    refreshed, so a stopped run goes on where it was.
    """
    tables = published_warehouse(spark, data_dir, root or work_dir(spark, "versions"))
    received = Tables(spark, data_dir).ais_feed.select(F.to_date("received_at").alias("day")).distinct()
    for day in sorted(r.day for r in received.collect()):
        if day.isoformat() > tables.current().label:
            refresh_day(spark, data_dir, tables, day)
    return tables.read("port_calls")


#: The span of the staged history: times outside it come from wrong clocks.
HISTORY = ("2026-01-01 00:00:00", STAGING_CLOCK)


def trusted_positions(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Pings of commercial vessels at credible times; the others are set aside under
    ``root`` with a reason each."""
    t = Tables(spark, data_dir)
    judged = quality.distrusted(t.positions, t.excluded_vessels, *map(ntz, HISTORY))
    write_table(judged.where("reason is not null"), f"{root}/set_aside")
    return judged.where("reason is null").drop("reason")


def rebuild_trusted_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the port calls of trusted pings only, with the dashboard's
    results, and compare each zone's figures with those over all pings."""
    t, root = Tables(spark, data_dir), work_dir(spark, "trusted")
    trusted = trusted_positions(spark, data_dir, root)
    after = write_and_read(spark, tracks.port_calls(track_jobs.annotated_positions(spark, trusted)),
                           f"{root}/port_calls")
    names = warehouse.latest_names(quality.drop_ghost_pings(trusted))
    write_table(kpis.call_times(after, names, t.terminals, ntz(STAGING_CLOCK)), f"{root}/port_times")
    write_table(kpis.dwell_from_calls(after), f"{root}/terminal_dwell")
    return kpis.compare_calls(track_jobs.backfill_port_calls(spark, data_dir), after)


def terminal_dashboard(spark: SparkSession, data_dir: str, as_of: str = STAGING_CLOCK) -> DataFrame:
    """All figures of the dashboard per configured terminal, from one set of trusted pings.

    Also registers the dashboard's panels as SQL views at the same clock:
    dashboard_terminals (this result), dashboard_map (latest positions of the vessels
    in these terminals) and dashboard_arrivals (arrivals per hour and terminal).
    """
    clock, root = ntz(as_of), work_dir(spark, "dashboard")
    trusted = trusted_positions(spark, data_dir, root)
    calls = write_and_read(spark, tracks.port_calls(track_jobs.annotated_positions(spark, trusted)),
                           f"{root}/port_calls")
    fences = Tables(spark, data_dir).geofences.where(F.col("kind") == FENCE_TERMINAL)
    zones = fences.where("zone is not null").select("zone").distinct()
    panels = {
        "dashboard_terminals": kpis.terminal_panel(zones, tracks.track_pings(trusted), calls, clock),
        "dashboard_map": tracks.live_positions(trusted, clock, zones=[r.zone for r in zones.collect()]),
        "dashboard_arrivals": kpis.arrivals_trend(calls),
    }
    for name, df in panels.items():
        write_and_read(spark, df, f"{root}/{name}").createOrReplaceTempView(name)
    return spark.table("dashboard_terminals")


def reconcile_port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the fact kept by daily refreshes differs from the calls rebuilt from all pings."""
    return quality.audit_calls(incremental_refresh_daily(spark, data_dir),
                               track_jobs.backfill_port_calls(spark, data_dir))


def trusted_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annotated stays of commercial vessels at credible times."""
    return track_jobs.annotated_positions(spark, trusted_positions(spark, data_dir, work_dir(spark, "trusted")))


def anchorage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each arriving vessel queued outside its terminal, behind how many, and who overtook whom."""
    queued = queues.queued_arrivals(trusted_stays(spark, data_dir))
    return queues.anchorage_queue(write_and_read(spark, queued, work_dir(spark, "queued")))


def monthly_port_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and terminal: arrivals, vessels, hours in port, use of the berths and hours of queueing."""
    stays = trusted_stays(spark, data_dir)
    return queues.monthly_report(queues.monthly_traffic(stays), queues.queued_arrivals(stays),
                                 Tables(spark, data_dir).berth_capacity)
