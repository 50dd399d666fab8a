"""Warehouse tables written as whole snapshots.

Parquet cannot update in place, and a job may not overwrite the files it is
reading. Each refresh therefore writes every table it changes to a new
version folder and then reads that version back; readers always see a
complete snapshot, and a failed write leaves the previous version intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at ``path`` and return the stored rows, cutting the lineage."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
