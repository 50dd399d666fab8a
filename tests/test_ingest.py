"""Feed parsing and checks on one changed field at a time.

All payloads below are made up for the test; the base message sits at
(41.87, 12.07), inside the NORD_CONTAINER box of the test fences.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from quayside.operators import ingest
from quayside.sources.tables import GEOFENCES

FENCES = [
    (1, "terminal", "NORD_CONTAINER", 41.86, 41.88, 12.05, 12.09, 1),
    (2, "terminal", "BACINO_OVEST", 41.85, 41.87, 12.08, 12.11, 2),
    (3, "coverage", None, 41.8, 41.9, 12.0, 12.25, None),
    (4, "fallback", "FUORI_PORTO", None, None, None, None, None),
]


def message(**meta):
    base = {"MMSI": 247000001, "ShipName": "TEST ONE", "latitude": 41.87, "longitude": 12.07,
            "time_utc": "2026-05-03 10:00:00.123456789 +0000 UTC"}
    for key, value in meta.items():
        if value is ...:
            base.pop(key)
        else:
            base[key] = value
    return json.dumps({"MessageType": "PositionReport", "MetaData": base, "Message": {}})


def run(spark, payloads, excluded=(247900101,)):
    rows = [(i + 1, dt.datetime(2026, 5, 3), "rx-1", p) for i, p in enumerate(payloads)]
    feed = spark.createDataFrame(rows, "ingest_seq long, received_at timestamp_ntz, "
                                       "receiver string, payload string")
    ex = spark.createDataFrame([(e,) for e in excluded], "mmsi long")
    accepted, rejected = ingest.split_feed(feed, spark.createDataFrame(FENCES, GEOFENCES), ex)
    acc = {r.ingest_seq: r for r in accepted.collect()}
    rej = {r.ingest_seq: r.reason for r in rejected.collect()}
    return acc, rej


def test_reasons_in_order(spark):
    payloads = [
        message(),
        '{"MessageType":"PositionReport","MetaData":{"MMSI":2470',
        message().replace("PositionReport", "StandardClassBPositionReport"),
        message(MMSI=0),
        message(latitude=None),
        message(longitude=...),
        message(latitude=43.0, longitude=8.0),
        message(MMSI="247900101"),
        message(time_utc=None),
        message(time_utc="2026-02-30 10:00:00.1 +0000 UTC"),
        "[1, 2]",
    ]
    acc, rej = run(spark, payloads)
    assert set(acc) == {1}
    assert rej == {2: "malformed", 3: "message_type", 4: "unusable", 5: "unusable",
                   6: "unusable", 7: "coverage", 8: "excluded", 9: "bad_time",
                   10: "bad_time", 11: "malformed"}


def test_fields_and_defaults(spark):
    payloads = [message(ShipName=...), message(ShipName=None), message(ShipName="NAME  "),
                message(MMSI="247000002"),
                message(time_utc="2026-05-03 10:00:00.999999999 +0000 UTC"),
                message(time_utc="2026-05-03 10:00:00 +0000 UTC"),
                message(latitude=41.8555335, longitude=12.0905)]
    acc, rej = run(spark, payloads)
    assert rej == {}
    assert acc[1].ship_name == "Sconosciuta"
    assert acc[2].ship_name is None
    assert acc[3].ship_name == "NAME  "
    assert acc[4].mmsi == "247000002"
    assert acc[5].ts == dt.datetime(2026, 5, 3, 10, 0, 0)
    assert acc[6].ts == dt.datetime(2026, 5, 3, 10, 0, 0)
    assert str(acc[7].lat) == "41.855534" and str(acc[7].lon) == "12.090500"
    assert acc[1].month == "2026-05"


def test_zone_is_decided_before_rounding(spark):
    # 41.8800004 lies just past the box edge; stored it rounds onto the edge
    acc, _ = run(spark, [message(latitude=41.8800004, longitude=12.06),
                         message(latitude=41.88, longitude=12.09),
                         message(latitude=41.865, longitude=12.085)])
    assert acc[1].zone == "FUORI_PORTO" and str(acc[1].lat) == "41.880000"
    assert acc[2].zone == "NORD_CONTAINER"
    assert acc[3].zone == "NORD_CONTAINER"


def test_parse_keeps_every_object_and_tells_absent_from_null(spark):
    rows = [(1, dt.datetime(2026, 5, 3), "rx", message(ShipName=...)),
            (2, dt.datetime(2026, 5, 3), "rx", message(ShipName=None)),
            (3, dt.datetime(2026, 5, 3), "rx", "not json")]
    feed = spark.createDataFrame(rows, "ingest_seq long, received_at timestamp_ntz, "
                                       "receiver string, payload string")
    parsed = ingest.parse_messages(feed).where(F.col("is_object")).collect()
    assert {r.ingest_seq: r.ship_name for r in parsed} == {1: "Sconosciuta", 2: None}


def test_text_around_an_object_is_malformed(spark):
    whole = message()
    payloads = [whole, f" {whole} \n", whole + " tail", whole + whole, f"{whole},{whole}", whole + "] tail",
                f"{whole},1] tail", whole + "}", "", None, "{}"]
    acc, rej = run(spark, payloads)
    assert set(acc) == {1, 2}
    assert rej == {**{i: "malformed" for i in range(3, 11)}, 11: "message_type"}


def test_vessel_ids_are_integers_or_digits(spark):
    """Made-up ids: texts must be digits from end to end, numbers must be whole."""
    ids = [247000001, "247000001", -5, "-5", "247000001\n", " 7", "+7", "", 7.5, None, True]
    feed = spark.createDataFrame([(i, message(MMSI=v)) for i, v in enumerate(ids)], "ingest_seq long, payload string")
    got = {r.ingest_seq: r.mmsi_id for r in ingest.parse_messages(feed).collect()}
    assert [got[i] for i in range(len(ids))] == [247000001, 247000001, -5] + [None] * 8
