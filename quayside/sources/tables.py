"""Explicit schemas of the stored tables and a reader that applies them.

Every table lives as Parquet under one folder, ``<data_dir>/<name>.parquet``.
Reading with a fixed schema keeps jobs independent of inference and lets
Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

COORD = DecimalType(9, 6)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POSITIONS = _schema(("ingest_seq", LongType()), ("mmsi", StringType()),
                    ("ship_name", StringType()), ("zone", StringType()),
                    ("lat", COORD), ("lon", COORD), ("ts", TimestampNTZType()))

AIS_FEED = _schema(("ingest_seq", LongType()), ("received_at", TimestampNTZType()),
                   ("receiver", StringType()), ("payload", StringType()))

VESSELS = _schema(("mmsi", StringType()), ("ship_name", StringType()),
                  ("inserted_at", TimestampNTZType()))

TERMINALS = _schema(("zone", StringType()), ("terminal", StringType()), ("city", StringType()))

GEOFENCES = _schema(("fence_id", IntegerType()), ("kind", StringType()), ("zone", StringType()),
                    ("lat_min", DoubleType()), ("lat_max", DoubleType()),
                    ("lon_min", DoubleType()), ("lon_max", DoubleType()),
                    ("priority", IntegerType()))

EXCLUDED_VESSELS = _schema(("mmsi", LongType()), ("vessel_type", StringType()),
                           ("added_on", DateType()))

PORT_CALLS = _schema(("call_id", LongType()), ("mmsi", StringType()), ("zone", StringType()),
                     ("arrival_ts", TimestampNTZType()), ("departure_ts", TimestampNTZType()),
                     ("processed_at", TimestampNTZType()))

BERTH_CAPACITY = _schema(("zone", StringType()), ("berths", IntegerType()))

CALENDAR = _schema(("date", DateType()), ("year", IntegerType()), ("month", IntegerType()),
                   ("day", IntegerType()), ("day_name", StringType()),
                   ("is_weekend", BooleanType()))

SCHEMAS: dict[str, StructType] = {
    "positions": POSITIONS,
    "ais_feed": AIS_FEED,
    "vessels": VESSELS,
    "terminals": TERMINALS,
    "geofences": GEOFENCES,
    "excluded_vessels": EXCLUDED_VESSELS,
    "port_calls": PORT_CALLS,
    "berth_capacity": BERTH_CAPACITY,
}

POSITION_COLUMNS = [f.name for f in POSITIONS.fields]
PORT_CALL_COLUMNS = [f.name for f in PORT_CALLS.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).positions``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
