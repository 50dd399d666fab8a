"""Shared pieces of the streaming jobs: sources, triggers and batch-keyed outputs.

Micro-batch outputs written from ``foreachBatch`` are keyed by batch id and
written with dynamic partition overwrite, so a batch replayed after a failure
replaces its own earlier output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.sources.tables import POSITIONS
from quayside.sources.versions import Draft, VersionedTables

BATCH = "batch_id"


def read_positions_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Staging position files under ``path`` as a stream, a bounded number per batch."""
    return (spark.readStream.schema(POSITIONS)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path))


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, processing_time: str | None = None,
                name: str | None = None) -> StreamingQuery:
    """Start ``handler`` on every micro-batch with progress kept in ``checkpoint``.

    ``available_now`` drains what has landed and stops (scheduled runs, tests);
    otherwise the query keeps running on ``processing_time``.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_versions(stream: DataFrame, tables: VersionedTables, step: Callable[[Draft, DataFrame], None],
                 checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start ``step`` on every micro-batch and publish what it writes as one version.

    A batch that was published before its progress was noted is not run again, and one
    that was stopped halfway starts anew. So each ``checkpoint`` belongs to the
    versions of one folder: with a new one the folder must be new, too.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        current = tables.current()
        if current and current.label.isdigit() and int(current.label) >= batch_id:
            return
        draft = tables.begin()
        step(draft, batch)
        draft.publish(str(batch_id))

    return run_batches(stream, handle, checkpoint, available_now, processing_time)


def overwrite_batch(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing only the partitions it contains (batch-keyed, replay-safe).

    Rows are first clustered by the partition columns, so each partition of a
    micro-batch becomes one file rather than one file per task.
    """
    (df.repartition(*partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)
