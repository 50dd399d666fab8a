"""The landed AIS feed: raw messages as stored by the receivers.

Each row holds one JSON message in ``payload``. Only the message type and
five ``MetaData`` fields are read, with an explicit schema, so the parser
never infers types and skips every other field of the message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quayside.sources.tables import AIS_FEED, read_table

# The part of a feed message the jobs read; everything else is ignored.
MESSAGE_SCHEMA = StructType([
    StructField("MessageType", StringType(), True),
    StructField("MetaData", StructType([
        StructField("MMSI", StringType(), True),
        StructField("ShipName", StringType(), True),
        StructField("latitude", DoubleType(), True),
        StructField("longitude", DoubleType(), True),
        StructField("time_utc", StringType(), True),
    ]), True),
])

# The MetaData object kept as JSON text, to tell an absent key from a null one.
METADATA_TEXT_SCHEMA = StructType([StructField("MetaData", StringType(), True)])


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed table."""
    return read_table(spark, data_dir, "ais_feed")


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Landed feed files under ``path`` as a stream, a bounded number of files per batch."""
    return (spark.readStream.schema(AIS_FEED)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path))
