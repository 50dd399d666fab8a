"""Warehouse maintenance: dimension loads, arrival merge, departure close, refresh.

Each function takes the current table and returns the next one; none updates
in place. Keys compare exactly (case and blanks matter). Re-running a step on
its own output changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.config import DISCOVERED_CITY, SEA_ZONE
from quayside.functions.timecols import ntz
from quayside.operators import tracks
from quayside.operators.joins import insert_if_absent, upsert
from quayside.operators.sequence import bucketed_last_before
from quayside.sources.tables import PORT_CALL_COLUMNS

# Number of hash buckets used to number new rows without a global sort.
ID_BUCKETS = 4096


def latest_names(cleaned: DataFrame) -> DataFrame:
    """Name on each vessel's latest row; a row without time ranks latest, ties to the
    highest ingest_seq, which is also the copy that deduplication keeps. Null or
    default names are taken as they are."""
    key = F.struct(F.col("ts").isNull(), F.col("ts"), F.col("ingest_seq"), F.col("ship_name"))
    return (cleaned.groupBy("mmsi").agg(F.max(key).alias("_k"))
            .select("mmsi", F.col("_k")["ship_name"].alias("ship_name")))


def earliest_names(cleaned: DataFrame) -> DataFrame:
    """Name on each vessel's earliest timed row, of copies the one stored last; vessels
    whose rows all lack a time take their lowest ingest_seq."""
    seq = F.when(F.col("ts").isNull(), F.col("ingest_seq")).otherwise(-F.col("ingest_seq"))
    key = F.struct(F.col("ts").isNull(), F.col("ts"), seq, F.col("ship_name"))
    return (cleaned.groupBy("mmsi").agg(F.min(key).alias("_k"))
            .select("mmsi", F.col("_k")["ship_name"].alias("ship_name")))


def observed_zones(cleaned: DataFrame, sea: str = SEA_ZONE) -> DataFrame:
    """Distinct terminal zone codes of cleaned staging."""
    return (cleaned.where(tracks.is_terminal(F.col("zone"), sea))
            .select("zone").distinct())


def seed_terminals(terminals: DataFrame, seed: DataFrame) -> DataFrame:
    """Add seed rows whose zone is not stored yet; stored rows always win."""
    return insert_if_absent(terminals, seed.dropDuplicates(["zone"]), ["zone"])


def discover_terminals(terminals: DataFrame, zones: DataFrame) -> DataFrame:
    """Add observed zones missing from the dimension, named by their code."""
    new = zones.select("zone", F.col("zone").alias("terminal"),
                       F.lit(DISCOVERED_CITY).alias("city"))
    return insert_if_absent(terminals, new, ["zone"])


def register_vessels(vessels: DataFrame, cleaned: DataFrame, as_of: Column) -> DataFrame:
    """Insert-only load: unseen vessels with their first known name, stamped ``as_of``."""
    new = earliest_names(cleaned).withColumn("inserted_at", as_of)
    return insert_if_absent(vessels, new, ["mmsi"])


def upsert_vessels(vessels: DataFrame, cleaned: DataFrame, as_of: Column) -> DataFrame:
    """Type-1 load: the latest name overwrites the stored one, even when null."""
    return upsert(vessels, latest_names(cleaned), ["mmsi"], ["ship_name"],
                  defaults={"inserted_at": as_of})


def assign_ids(df: DataFrame, name: str, base: int, order: Sequence[str],
               buckets: int = ID_BUCKETS) -> DataFrame:
    """Number rows ``base + 1, base + 2, ...`` without a global sort.

    Rows are spread over hash buckets of their ``order`` columns; each bucket
    numbers its own rows, and a running sum over the bucket sizes (at most
    ``buckets`` rows, hence broadcast) gives each bucket its offset. The ids
    depend only on the data, so a retried task reproduces them.
    """
    order = list(order)
    keyed = df.withColumn("_b", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n"))
                           .alias("_off"))
    within = Window.partitionBy("_b").orderBy(*order)
    return (keyed.join(F.broadcast(offsets), "_b")
            .withColumn(name, F.lit(base) + F.col("_off") + F.row_number().over(within))
            .drop("_b", "_off"))


def max_id(spark: SparkSession, calls: DataFrame) -> int:
    """Largest stored call id (0 for an empty table): one scalar to the Spark driver."""
    value = calls.agg(F.max("call_id")).first()[0]
    return int(value or 0)


def merge_arrivals(calls: DataFrame, arrivals: DataFrame, as_of: Column, base_id: int) -> DataFrame:
    """Add arrivals not stored yet (by mmsi and arrival_ts) as open calls.

    A stored call wins over a new one with the same key, even in another zone.
    New rows get ids above ``base_id`` and ``processed_at = as_of``.
    """
    new = (arrivals.select("mmsi", "zone", "arrival_ts")
           .join(calls.select("mmsi", "arrival_ts"), ["mmsi", "arrival_ts"], "left_anti"))
    new = assign_ids(new, "call_id", base_id, ["mmsi", "arrival_ts"]).select(
        "call_id", "mmsi", "zone", "arrival_ts",
        F.lit(None).cast("timestamp_ntz").alias("departure_ts"),
        as_of.alias("processed_at"))
    return calls.select(*PORT_CALL_COLUMNS).unionByName(new)


def close_departures(calls: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Close open calls at the vessel's last ping in the zone before open water.

    ``last_seen`` holds (mmsi, zone, last_seen). An open call gets it when it
    is later than its arrival; closed calls are never revised.
    """
    joined = calls.join(last_seen, ["mmsi", "zone"], "left")
    closes = F.when(F.col("last_seen") > F.col("arrival_ts"), F.col("last_seen"))
    return joined.select(
        "call_id", "mmsi", "zone", "arrival_ts",
        F.coalesce(F.col("departure_ts"), closes).alias("departure_ts"), "processed_at")


def refresh_calls(calls: DataFrame, annotated: DataFrame, as_of: Column,
                  base_id: int) -> DataFrame:
    """One refresh of the fact: insert new arrivals, then close departures."""
    merged = merge_arrivals(calls, tracks.detect_arrivals(annotated), as_of, base_id)
    return close_departures(merged, tracks.last_seen_at_terminal(annotated))


# Width, in legs, of the buckets that split a vessel's visit groups for as-of lookups.
LEG_BUCKET = 4096


def _run_clock(first_day: dt.date, last_day: dt.date) -> Callable[[Column], Column]:
    """Clock of the first daily run that sees a ping at ``ts``: the midnight ending
    its day, no earlier than the first run's and no later than the last run's."""
    first_end = ntz(dt.datetime.combine(first_day + dt.timedelta(days=1), dt.time()))
    last_end = ntz(dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time()))

    def clock(ts: Column) -> Column:
        day_end = F.date_add(F.to_date(ts), 1).cast("timestamp_ntz")
        return F.least(F.greatest(day_end, first_end), last_end)

    return clock


def daily_refresh(calls: DataFrame, annotated: DataFrame, first_day: dt.date,
                  last_day: dt.date, base_id: int) -> DataFrame:
    """The fact after refreshing once per day from ``first_day`` to ``last_day``.

    Run k sees the track pings before the midnight ending its day (the last
    run sees every ping), inserts arrivals not stored yet with that midnight
    as ``processed_at``, and closes open calls by the departure rule. The
    fold is computed in one pass:

    * an arrival is inserted by the first run that sees it;
    * an open call closes in the first run that sees ``s``, the first
      open-water ping after ``p``, the vessel's next ping in the call's zone;
      its departure is the vessel's last ping in that zone before the last
      open-water ping that run sees.

    Both lookups are bucketed as-of searches, so no vessel's history has to
    sit in one task. Closed calls are never revised.
    """
    run_of = _run_clock(first_day, last_day)
    stored_keys = calls.select("mmsi", "arrival_ts")
    new = (tracks.detect_arrivals(annotated).select("mmsi", "zone", "arrival_ts")
           .join(stored_keys, ["mmsi", "arrival_ts"], "left_anti"))
    new = assign_ids(new, "call_id", base_id, ["mmsi", "arrival_ts"]).select(
        "call_id", "mmsi", "zone", "arrival_ts",
        F.lit(None).cast("timestamp_ntz").alias("departure_ts"),
        run_of(F.col("arrival_ts")).alias("processed_at"))
    everything = calls.select(*PORT_CALL_COLUMNS).unionByName(new)

    # s for every terminal stay: the vessel's first open-water ping after it, or a
    # far-future mark when none follows (then the call never closes)
    never = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    sea_ts = F.when(F.col("is_sea"), F.col("ts"))
    terminal = (bucketed_last_before(annotated.withColumn("_sea_ts", sea_ts), ["mmsi"], ["ts"],
                                     "_sea_ts", "next_sea_ts", descending=True)
                .where(F.col("is_terminal"))
                .withColumn("s_ts", F.coalesce("next_sea_ts", never)))

    # p: the first ping in the call's zone strictly after the arrival. A new call
    # starts at a ping, so p is simply its next ping in the zone, read in place.
    after_arrival = tracks.with_next_in_zone(terminal, "s_ts")
    new_closing = (after_arrival.where(tracks.is_transition())
                   .join(new.select("call_id", "mmsi", F.col("arrival_ts").alias("ts")),
                         ["mmsi", "ts"])
                   .select("call_id", "mmsi", "zone", F.col("next_s_ts").alias("s_ts")))

    # Stored open calls may start between pings: an as-of search for the first stay of
    # their vessel and zone that ends after the arrival.
    stored_open = calls.where(F.col("departure_ts").isNull()).select(
        "call_id", "mmsi", "zone", F.col("arrival_ts").alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast("timestamp_ntz").alias("ref_sea"))
    since = stored_open.groupBy("mmsi", "zone").agg(F.min("t").alias("_since"))
    pings = (terminal.join(since, ["mmsi", "zone"])
             .where(F.col("last_ts") > F.col("_since"))
             .select(F.lit(None).cast("long").alias("call_id"), "mmsi", "zone",
                     F.col("last_ts").alias("t"), F.lit(0).alias("kind"),
                     F.col("s_ts").alias("ref_sea")))
    probe = stored_open.unionByName(pings).withColumn("bucket", F.to_date("t"))
    stored_closing = (bucketed_last_before(probe, ["mmsi", "zone"], ["t", "kind"], "ref_sea",
                                           "s_ts", descending=True)
                      .where(F.col("kind") == 1).select("call_id", "mmsi", "zone", "s_ts"))
    closing = (new_closing.unionByName(stored_closing)
               .where(F.year("s_ts") < 9999)
               .select("call_id", "mmsi", "zone", run_of(F.col("s_ts")).alias("run_end")))

    # S: the last open-water ping the closing run sees, as a leg
    last_seen_sea = (annotated.where(F.col("is_sea"))
                     .groupBy("mmsi", run_of(F.col("ts")).alias("run_end"))
                     .agg(F.max(F.struct("ts", "leg"))["leg"].alias("s_leg")))
    limits = (closing.join(last_seen_sea, ["mmsi", "run_end"])
              .select("call_id", "mmsi", "zone", "s_leg"))

    # departure: end of the last visit group in the zone with leg <= S's leg
    groups = (annotated.where(F.col("is_terminal")).groupBy("mmsi", "zone", "leg")
              .agg(F.max("last_ts").alias("group_end"))
              .select(F.lit(None).cast("long").alias("call_id"), "mmsi", "zone",
                      F.col("leg").alias("l"), F.lit(0).alias("kind"), "group_end"))
    asks = limits.select("call_id", "mmsi", "zone", F.col("s_leg").alias("l"),
                         F.lit(1).alias("kind"),
                         F.lit(None).cast("timestamp_ntz").alias("group_end"))
    by_leg = groups.unionByName(asks).withColumn("bucket", F.floor(F.col("l") / LEG_BUCKET))
    departures = (bucketed_last_before(by_leg, ["mmsi", "zone"], ["l", "kind"], "group_end",
                                       "closed_at")
                  .where(F.col("kind") == 1).select("call_id", "closed_at"))
    return (everything.join(departures, "call_id", "left")
            .select("call_id", "mmsi", "zone", "arrival_ts",
                    F.coalesce(F.col("departure_ts"), F.col("closed_at")).alias("departure_ts"),
                    "processed_at"))
