"""Streaming jobs over staging positions.

* ``deduplicate``: repeated copies of a vessel's second are removed however
  late they arrive; the copy stored last wins. Rows are kept in an
  append-only log (partitioned by day and batch) and superseded copies are
  recorded as tombstones, so each batch only looks up its own keys in the
  day partitions it touches and never rewrites stored rows. Reading the
  result is the log minus the tombstones.
* ``maintain_calls``: each batch re-reads the pings of the vessel-days that it
  touches, and derives the port calls of its vessels again (see
  ``plans.upkeep``); other vessels are untouched.
* ``last_positions`` and ``pings_per_hour``: streaming aggregations whose state
  lives in the checkpoint; each batch stores the complete (small) result
  under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from quayside.functions.timecols import trunc_hour
from quayside.operators import tracks
from quayside.plans import upkeep
from quayside.sources.tables import POSITION_COLUMNS, POSITIONS
from quayside.sources.versions import Draft, VersionedTables
from quayside.streaming.common import (BATCH, overwrite_batch, path_exists, run_batches,
                                       run_versions)

# Layouts of the stored logs, read with explicit schemas so that a batch that
# wrote no rows (an empty partition folder) never breaks a later read.
ROW_LOG = StructType(POSITIONS.fields + [StructField("day", DateType()),
                                         StructField(BATCH, IntegerType())])
TOMBSTONES = StructType([StructField("ingest_seq", LongType()), StructField(BATCH, IntegerType())])


def _keyed() -> F.Column:
    return F.col("mmsi").isNotNull() & F.col("ts").isNotNull()


def _distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column of one micro-batch (days, buckets)."""
    return [r[0] for r in df.select(column).distinct().collect()]


# ---------------------------------------------------------------- dedup

def deduplicate(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    rows_path, dead_path = f"{out}/rows", f"{out}/superseded"

    def handle(batch: DataFrame, batch_id: int) -> None:
        last_copy = Window.partitionBy("mmsi", "ts").orderBy(F.col("ingest_seq").desc())
        fresh = (batch.select(*POSITION_COLUMNS)
                 .withColumn("_r", F.when(_keyed(), F.row_number().over(last_copy)))
                 .where(F.col("_r").isNull() | (F.col("_r") == 1)).drop("_r")
                 .withColumn("day", F.to_date("ts")).withColumn(BATCH, F.lit(batch_id)))
        dead = spark.createDataFrame([], "ingest_seq bigint").withColumn(BATCH, F.lit(batch_id))
        if path_exists(spark, rows_path):
            days = [d for d in _distinct_values(fresh.where(_keyed()), "day") if d is not None]
            if days:
                stored = (spark.read.schema(ROW_LOG).parquet(rows_path)
                          .where(F.col("day").isin(days) & (F.col(BATCH) < batch_id))
                          .select("mmsi", "ts", F.col("ingest_seq").alias("_old")))
                pairs = fresh.where(_keyed()).select("mmsi", "ts", "ingest_seq") \
                    .join(stored, ["mmsi", "ts"])
                dead = pairs.select(F.least("ingest_seq", "_old").alias("ingest_seq")) \
                    .distinct().withColumn(BATCH, F.lit(batch_id))
        overwrite_batch(fresh, rows_path, ["day", BATCH])
        overwrite_batch(dead, dead_path, [BATCH])

    return run_batches(stream, handle, checkpoint, available_now, name=None)


def read_deduplicated(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.schema(ROW_LOG).parquet(f"{out}/rows")
    dead_path = f"{out}/superseded"
    if path_exists(spark, dead_path):
        dead = spark.read.schema(TOMBSTONES).parquet(dead_path).select("ingest_seq")
        rows = rows.join(dead, "ingest_seq", "left_anti")
    return rows.select(*POSITION_COLUMNS)


# ---------------------------------------------------------------- calls per vessel

def call_tables(spark: SparkSession, out: str) -> VersionedTables:
    return VersionedTables(spark, out, {**upkeep.KEPT, "calls": upkeep.CALLS})


def maintain_calls(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    history = spark.createDataFrame([], POSITIONS)

    def step(draft: Draft, batch: DataFrame) -> None:
        _, vessels, stays = upkeep.keep_positions(draft, batch, history)
        upkeep.keep_calls(draft, vessels, stays)

    return run_versions(stream, call_tables(spark, out), step, checkpoint, available_now)


def read_calls(spark: SparkSession, out: str) -> DataFrame:
    return upkeep.current_calls(call_tables(spark, out))


# ---------------------------------------------------------------- aggregates

def _snapshots(agg: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def handle(result: DataFrame, batch_id: int) -> None:
        overwrite_batch(result.withColumn(BATCH, F.lit(batch_id)), out, [BATCH])

    writer = (agg.writeStream.outputMode("complete").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """Rows stored by the most recent micro-batch."""
    snaps = spark.read.parquet(out)
    latest = snaps.agg(F.max(BATCH)).first()[0]
    return snaps.where(F.col(BATCH) == latest).drop(BATCH)


def last_positions(stream: DataFrame, out: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Per vessel, the complete ping with the latest ts (highest ingest_seq on ties)."""
    latest = (tracks.complete_pings(stream).groupBy("mmsi")
              .agg(F.max(F.struct("ts", "ingest_seq", "lat", "lon", "zone", "ship_name"))
                   .alias("_last"))
              .select("mmsi", *[F.col("_last")[c].alias(c)
                                for c in ("ts", "lat", "lon", "zone", "ship_name")]))
    return _snapshots(latest, out, checkpoint, available_now)


def pings_per_hour(stream: DataFrame, out: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Rows with a time, counted per hour bucket and zone (null zone its own group)."""
    counts = (stream.where(F.col("ts").isNotNull())
              .groupBy(trunc_hour(F.col("ts")).alias("bucket_start"), "zone")
              .agg(F.count(F.lit(1)).alias("pings")))
    return _snapshots(counts, out, checkpoint, available_now)
