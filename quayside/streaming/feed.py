"""Continuous feed ingestion into month-partitioned staging.

The checks are stateless, so each landed message is accepted or rejected on
its own; there is no watermark and no cutoff for old messages. Accepted rows
and rejects go to two Parquet file sinks, each with its own checkpoint, which
commit every micro-batch exactly once: a stopped job restarts where its
checkpoint ends, with no row lost or written twice.

``maintain_snapshots`` goes on from there: every batch also brings port calls up to
date and rewrites the stored dashboard results, all published as one version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.timecols import ntz
from quayside.operators import ingest, kpis
from quayside.plans import upkeep
from quayside.sources.feed import read_feed_stream
from quayside.sources.tables import Tables
from quayside.sources.versions import Draft, VersionedTables
from quayside.streaming.common import run_versions


@dataclass(frozen=True)
class FeedPaths:
    landing: str
    staging: str
    rejects: str
    checkpoints: str


def start_feed_ingest(spark: SparkSession, paths: FeedPaths, geofences: DataFrame,
                      excluded: DataFrame, max_files_per_trigger: int = 1,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Start the accepted-rows and rejects sinks over the landed feed."""
    raw = read_feed_stream(spark, paths.landing, max_files_per_trigger)
    classified = ingest.classify(ingest.parse_messages(raw), geofences, excluded)
    accepted = ingest.to_staging(classified.where(F.col("reason").isNull()))
    rejected = classified.where(F.col("reason").isNotNull()).select(*ingest.REJECT_COLUMNS)
    queries = []
    for df, path, part, name in ((accepted, paths.staging, ["month"], "accepted"),
                                 (rejected, paths.rejects, [], "rejects")):
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{paths.checkpoints}/{name}"))
        if part:
            writer = writer.partitionBy(*part)
        writer = writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def read_ingested(spark: SparkSession, staging: str) -> DataFrame:
    """Staging rows written by the stream (committed files only)."""
    return spark.read.parquet(staging).select(*ingest.STAGING_COLUMNS)


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    return spark.read.parquet(rejects).select(*ingest.REJECT_COLUMNS)


CALL_TIMES = ("mmsi string, ship_name string, zone string, terminal string, arrival_ts timestamp_ntz, "
              "departure_ts timestamp_ntz, dwell_seconds long, hours double, overstay boolean, status string")
DWELL = "zone string, vessel_count long, mean_hours double"


def snapshot_tables(spark: SparkSession, out: str) -> VersionedTables:
    of = lambda columns: spark.createDataFrame([], columns).schema
    return VersionedTables(spark, out, {
        **upkeep.KEPT, "rejects": upkeep.REJECTS, "calls": upkeep.CALLS,
        "port_times": of(CALL_TIMES), "terminal_dwell": of(DWELL)})


def maintain_snapshots(spark: SparkSession, landing: str, config: Tables, out: str, checkpoint: str,
                       as_of: str | None = None, max_files_per_trigger: int = 1,
                       available_now: bool = False, processing_time: str = "5 minutes") -> StreamingQuery:
    """Take in newly landed messages and rewrite the dashboard's results, every five minutes.

    ``config`` gives the fences, the exclusion list, the terminals and the positions
    from before the stream, which are read in place. Each version holds the accepted
    rows by month, the rejects with their reasons, the calls of the batch's vessels,
    and the complete port-times and terminal-comparison results at ``as_of`` (now if
    not given). Read them with ``snapshot_tables(spark, out).read(name)``.
    """
    tables, history = snapshot_tables(spark, out), config.positions

    def publish_results(draft: Draft, new: DataFrame, vessels: DataFrame, stays: DataFrame) -> None:
        names = upkeep.keep_names(draft, new)
        calls = upkeep.keep_calls(draft, vessels, stays)
        clock = F.localtimestamp() if as_of is None else ntz(as_of)
        draft.write("port_times", kpis.call_times(calls, names, config.terminals, clock))
        draft.write("terminal_dwell", kpis.dwell_from_calls(calls))

    def step(draft: Draft, batch: DataFrame) -> None:
        accepted, rejected = ingest.split_feed(batch, config.geofences, config.excluded_vessels)
        draft.write("rejects", rejected)
        publish_results(draft, *upkeep.keep_positions(draft, accepted, history))

    if tables.current() is None:
        draft = tables.begin()
        draft.write("rejects", spark.createDataFrame([], upkeep.REJECTS))
        stays = upkeep.keep_history(draft, history)
        publish_results(draft, history, stays.select("mmsi").distinct(), stays)
        draft.publish("")
    return run_versions(read_feed_stream(spark, landing, max_files_per_trigger), tables, step, checkpoint,
                        available_now, processing_time)
