"""Ingestion jobs: from landed raw feed messages to month-partitioned staging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.geo import locate
from quayside.functions.timecols import feed_time_to_ts
from quayside.operators import ingest, tracks
from quayside.plans import tracks as track_jobs
from quayside.session import work_dir
from quayside.sources.feed import read_feed
from quayside.sources.staging import read_staging, write_by_month
from quayside.sources.tables import POSITION_COLUMNS, Tables
from quayside.sources.warehouse import write_and_read, write_table

CALL_COLUMNS = ["mmsi", "zone", "arrival_ts", "departure_ts", "dwell_seconds"]


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_messages(read_feed(spark, data_dir))


def parse_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message type and the five position fields of every well-formed feed message."""
    return (_parsed(spark, data_dir).where(F.col("is_object"))
            .select("ingest_seq", "message_type", "mmsi", "ship_name", "latitude", "longitude",
                    "time_utc"))


def filter_position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages that are position reports."""
    return (_parsed(spark, data_dir).where(ingest.is_position_report())
            .select("ingest_seq", "payload"))


def filter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages whose position lies in a subscribed coverage box."""
    parsed = _parsed(spark, data_dir).where(F.col("is_object"))
    return (locate(parsed, Tables(spark, data_dir).geofences, "latitude", "longitude")
            .where(F.col("covered"))
            .select("ingest_seq", "latitude", "longitude"))


def drop_unusable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages with a non-zero integer vessel id and non-zero coordinates."""
    return (_parsed(spark, data_dir).where(ingest.is_usable())
            .select("ingest_seq", F.col("mmsi_id").alias("mmsi"),
                    "latitude", "longitude"))


def normalize_feed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed time text and its whole-second timestamp (fractions truncated)."""
    return (_parsed(spark, data_dir).where(F.col("is_object"))
            .select("ingest_seq", "time_utc", feed_time_to_ts(F.col("time_utc")).alias("ts")))


def split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    return ingest.split_feed(read_feed(spark, data_dir), t.geofences, t.excluded_vessels)


def run_ingest(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Append accepted rows to the staging table at ``root/staging`` and quarantine the
    rest at ``root/rejects``; returns both as stored."""
    accepted, rejected = split(spark, data_dir)
    rejects = write_and_read(spark, rejected, f"{root}/rejects")
    write_by_month(accepted, f"{root}/staging", mode="append")
    return read_staging(spark, f"{root}/staging").select(*ingest.STAGING_COLUMNS), rejects


def ingest_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the landed feed into staging rows, quarantining what is not accepted."""
    staged, _ = run_ingest(spark, data_dir, work_dir(spark, "ingest"))
    return staged


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows the ingest job does not accept, each with the first failing check."""
    _, rejected = split(spark, data_dir)
    return rejected


def ingest_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed feed, then rebuild port calls over stored and new positions."""
    root = work_dir(spark, "ingest_refresh")
    staged, _ = run_ingest(spark, data_dir, root)
    combined = Tables(spark, data_dir).positions.select(*POSITION_COLUMNS).unionByName(
        staged.select(*POSITION_COLUMNS))
    calls = tracks.port_calls(track_jobs.annotated_positions(spark, combined))
    write_table(calls.select(*CALL_COLUMNS), f"{root}/port_calls")
    return spark.read.parquet(f"{root}/port_calls")
