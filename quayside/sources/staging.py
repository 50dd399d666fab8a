"""Staging positions stored as Parquet partitioned by calendar month of ``ts``.

Each row goes to ``month=yyyy-MM`` of its report time; rows without a time go
to the catch-all partition (``__HIVE_DEFAULT_PARTITION__``). A time-range scan
filters on both ``month`` (so only overlapping partitions are listed and read)
and ``ts`` (so rows are exact).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from quayside.functions.timecols import month_of, ntz
from quayside.sources.tables import POSITION_COLUMNS, POSITIONS

MONTH = "month"


def with_month(positions: DataFrame) -> DataFrame:
    """Positions plus ``month``: ts as yyyy-MM, null when ts is null."""
    return positions.withColumn(MONTH, month_of(F.col("ts")))


def write_by_month(positions: DataFrame, path: str, mode: str = "append") -> None:
    """Store positions partitioned by month, sorted by vessel and time within files.

    Range partitioning on (month, mmsi, ts) gives evenly sized tasks even when
    one vessel or one month dominates, and sorted files carry tight Parquet
    min/max statistics on ``mmsi`` and ``ts`` for later row-group skipping.
    """
    rows = positions if MONTH in positions.columns else with_month(positions)
    (rows.repartitionByRange(MONTH, "mmsi", "ts").sortWithinPartitions(MONTH, "mmsi", "ts")
         .write.mode(mode).partitionBy(MONTH).parquet(path))


def split_by_month(spark: SparkSession, marked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store positions by month in two tables, by their flag ``archived``; returns the
    rows that stay and those of the archive.

    One job writes both to the new folder ``path``, and its files appear only once all
    are complete. The table that the rows come from is left as it is, so a job that
    stops midway loses no row and can simply run again.
    """
    (with_month(marked).repartitionByRange("archived", MONTH, "mmsi", "ts")
     .sortWithinPartitions("archived", MONTH, "mmsi", "ts")
     .write.mode("error").partitionBy("archived", MONTH).parquet(path))
    schema = StructType([*POSITIONS.fields, StructField("archived", BooleanType()), StructField(MONTH, StringType())])
    rows = spark.read.schema(schema).parquet(path)
    return rows.where("NOT archived").select(*POSITION_COLUMNS), rows.where("archived").select(*POSITION_COLUMNS)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The stored staging table, with ``month`` as a partition column."""
    schema = StructType(POSITIONS.fields + [StructField(MONTH, StringType(), True)])
    return spark.read.schema(schema).parquet(path)


def _months(start: dt.datetime, end: dt.datetime) -> list[str]:
    """Months overlapped by [start, end)."""
    months, y, m = [], start.year, start.month
    while dt.datetime(y, m, 1) < end:
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def scan_range(spark: SparkSession, path: str, start: str | dt.datetime,
               end: str | dt.datetime) -> DataFrame:
    """Staging rows with start <= ts < end, reading only the overlapping months."""
    start_dt = start if isinstance(start, dt.datetime) else dt.datetime.fromisoformat(start)
    end_dt = end if isinstance(end, dt.datetime) else dt.datetime.fromisoformat(end)
    return (read_staging(spark, path)
            .where(F.col(MONTH).isin(_months(start_dt, end_dt)))
            .where((F.col("ts") >= ntz(start_dt)) & (F.col("ts") < ntz(end_dt)))
            .select(*POSITION_COLUMNS))
