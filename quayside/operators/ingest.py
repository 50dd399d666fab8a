"""Feed ingestion: parse, validate, filter, geofence and shape staging rows.

Every check looks at one message and the small configuration tables, so
ingestion runs the same in batch and in a stream. A
message is accepted when it passes all checks; otherwise it is quarantined
with the first check it fails, in this order:

``malformed`` payload is not a JSON object; ``message_type`` not a position
report; ``unusable`` vessel id or a coordinate absent, null, zero or not an
integer id; ``coverage`` point outside every coverage box; ``excluded`` a
listed service craft; ``bad_time`` time text missing or unreadable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.config import DEFAULT_SHIP_NAME, POSITION_REPORT
from quayside.functions.geo import locate
from quayside.functions.timecols import feed_time_to_ts, month_of
from quayside.sources.feed import MESSAGE_SCHEMA, METADATA_TEXT_SCHEMA
from quayside.sources.tables import COORD

STAGING_COLUMNS = ["mmsi", "ship_name", "zone", "lat", "lon", "ts", "ingest_seq", "month"]
REJECT_COLUMNS = ["ingest_seq", "received_at", "payload", "reason"]


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object, with nothing but blanks around it.

    Spark's JSON functions ignore what follows the first value. As an element of an
    array, the text must be exactly one, whether or not another element follows it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(text.rlike(r"^\s*\{") & alone & followed, F.lit(False))


def parse_messages(feed: DataFrame) -> DataFrame:
    """Add the parsed fields: is_object, message_type, mmsi (text), mmsi_id, ship_name,
    latitude, longitude, time_utc. An absent ShipName becomes the default name;
    an explicit null stays null. ``mmsi_id`` is the vessel id where it is a JSON
    integer or a text of digits only, else null."""
    msg = F.from_json(F.col("payload"), MESSAGE_SCHEMA, {"allowNonNumericNumbers": "false"})
    meta_text = F.from_json(F.col("payload"), METADATA_TEXT_SCHEMA)["MetaData"]
    has_name = F.array_contains(F.json_object_keys(meta_text), "ShipName")
    text_id = F.when(msg["MetaData"]["MMSI"].rlike(r"^[0-9]+\z"), msg["MetaData"]["MMSI"].try_cast("bigint"))
    return feed.select(
        "*",
        is_json_object(F.col("payload")).alias("is_object"),
        msg["MessageType"].alias("message_type"),
        msg["MetaData"]["MMSI"].alias("mmsi"),
        F.coalesce(F.from_json(meta_text, "MMSI bigint")["MMSI"], text_id).alias("mmsi_id"),
        F.when(F.coalesce(has_name, F.lit(False)), msg["MetaData"]["ShipName"])
        .otherwise(F.lit(DEFAULT_SHIP_NAME)).alias("ship_name"),
        msg["MetaData"]["latitude"].alias("latitude"),
        msg["MetaData"]["longitude"].alias("longitude"),
        msg["MetaData"]["time_utc"].alias("time_utc"))


def _nonzero(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def is_position_report(types: Iterable[str] = (POSITION_REPORT,)) -> Column:
    return F.col("is_object") & F.coalesce(F.col("message_type").isin(list(types)), F.lit(False))


def is_usable() -> Column:
    """Vessel id a non-zero integer and both coordinates present and non-zero."""
    return (F.col("is_object") & _nonzero(F.col("mmsi_id"))
            & _nonzero(F.col("latitude")) & _nonzero(F.col("longitude")))


def classify(parsed: DataFrame, geofences: DataFrame, excluded: DataFrame) -> DataFrame:
    """Add ``fence_zone``, and ``reason``: null for accepted messages, else the first failing check.

    ``excluded`` (column ``mmsi``) is a configuration list, which Spark
    broadcasts where it is small.
    """
    ids = (excluded.select(F.col("mmsi").alias("_excluded_id")).distinct()
                             .withColumn("_is_excluded", F.lit(True)))
    with_flags = (locate(parsed, geofences, "latitude", "longitude")
                  .join(ids, F.col("mmsi_id") == F.col("_excluded_id"), "left")
                  .withColumn("ts", feed_time_to_ts(F.col("time_utc"))))
    reason = (F.when(~F.col("is_object"), F.lit("malformed"))
              .when(~is_position_report(), F.lit("message_type"))
              .when(~is_usable(), F.lit("unusable"))
              .when(~F.col("covered"), F.lit("coverage"))
              .when(F.col("_is_excluded").isNotNull(), F.lit("excluded"))
              .when(F.col("ts").isNull(), F.lit("bad_time")))
    return with_flags.withColumn("reason", reason).drop("_excluded_id", "_is_excluded", "covered")


def to_staging(accepted: DataFrame) -> DataFrame:
    """Shape accepted messages as staging rows.

    The zone comes from the raw coordinates; the stored coordinates are then
    rounded half away from zero to six decimals.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    return accepted.select(
        F.col("mmsi_id").cast("string").alias("mmsi"), "ship_name",
        F.col("fence_zone").alias("zone"),
        lat.cast(COORD).alias("lat"), lon.cast(COORD).alias("lon"), "ts", "ingest_seq",
        month_of(F.col("ts")).alias("month"))


def split_feed(feed: DataFrame, geofences: DataFrame, excluded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted staging rows, rejected rows with their reason)."""
    return split_classified(classify(parse_messages(feed), geofences, excluded))


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted staging rows, rejected rows with their reason) of messages from ``classify``."""
    accepted = to_staging(classified.where(F.col("reason").isNull()))
    rejected = classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return accepted, rejected
