"""The warehouse refresh run on each micro-batch of streamed staging rows.

Open calls are carried from batch to batch in the published versions of the warehouse
(see ``plans.upkeep``). Each batch stores its rows, registers vessels and zones before
any call refers to them, inserts new arrivals, closes departures, and publishes all
tables together. A job stopped at any point goes on from the last published version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.timecols import ntz
from quayside.operators import quality
from quayside.plans import upkeep
from quayside.sources.tables import POSITIONS
from quayside.sources.versions import Draft, VersionedTables
from quayside.streaming.common import run_versions

Clock = Callable[[DataFrame, int], str]


@dataclass
class WarehouseState:
    vessels: DataFrame
    terminals: DataFrame
    calls: DataFrame


def wall_clock(batch: DataFrame, batch_id: int) -> str:
    """The refresh time: now, in UTC, whole seconds."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def latest_ts_clock(batch: DataFrame, batch_id: int) -> str:
    """The refresh time taken from the data: the latest report time in the batch."""
    latest = batch.agg(F.max("ts")).first()[0]
    return latest.strftime("%Y-%m-%d %H:%M:%S") if latest else "1970-01-01 00:00:00"


def read_state(spark: SparkSession, out: str) -> WarehouseState:
    tables = VersionedTables(spark, out, upkeep.WAREHOUSE)
    return WarehouseState(*map(tables.read, ("vessels", "terminals", "port_calls")))


def refresh_stream(spark: SparkSession, stream: DataFrame, base: WarehouseState, out: str,
                   checkpoint: str, clock: Clock = wall_clock, available_now: bool = True,
                   processing_time: str = "5 minutes") -> StreamingQuery:
    """Refresh the warehouse, which begins as ``base``, with every micro-batch."""
    tables = VersionedTables(spark, out, upkeep.WAREHOUSE)
    history = spark.createDataFrame([], POSITIONS)
    if tables.current() is None:
        upkeep.start(tables, history, "", vessels=base.vessels, terminals=base.terminals,
                     port_calls=base.calls)

    def step(draft: Draft, batch: DataFrame) -> None:
        upkeep.refresh(draft, batch, history, ntz(clock(batch, draft.version.number)))

    return run_versions(stream, tables, step, checkpoint, available_now, processing_time)


def dimension_audit(state: WarehouseState, stored_calls: DataFrame | None = None) -> DataFrame:
    """Row counts of the kept tables and references to missing dimension rows.

    With ``stored_calls`` (the fact before streaming began), orphans are split
    into those among stored calls and those among calls the stream inserted;
    the latter stay at zero because each batch registers vessels and zones
    before it inserts calls.
    """
    orphans = quality.find_orphans(state.calls, state.vessels, state.terminals)
    label = F.concat(F.lit("orphan_"), F.col("kind"))
    if stored_calls is not None:
        stored_ids = stored_calls.select("call_id").withColumn("_stored", F.lit(True))
        orphans = orphans.join(stored_ids, "call_id", "left")
        label = F.concat(label, F.when(F.col("_stored"), F.lit("_in_stored_calls"))
                         .otherwise(F.lit("_in_new_calls")))
    counts = [
        state.vessels.agg(F.count(F.lit(1)).alias("n")).select(F.lit("vessels").alias("item"), "n"),
        state.terminals.agg(F.count(F.lit(1)).alias("n")).select(F.lit("terminals").alias("item"), "n"),
        state.calls.agg(F.count(F.lit(1)).alias("n")).select(F.lit("calls").alias("item"), "n"),
        orphans.groupBy(label.alias("item")).agg(F.count(F.lit(1)).alias("n")),
    ]
    if stored_calls is not None:
        new_calls = state.calls.join(stored_calls.select("call_id"), "call_id", "left_anti")
        counts.append(new_calls.agg(F.count(F.lit(1)).alias("n"))
                      .select(F.lit("new_calls").alias("item"), "n"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
