"""Staging cleanup and data-quality audits.

Staging is append-only; cleaning is applied on read. Dedup keeps, per vessel
and second, the copy stored last (highest ``ingest_seq``); rows missing the
vessel id or the time never match each other and are all kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.timecols import seconds_between, time_text


def drop_ghost_pings(positions: DataFrame, cols: Sequence[str] = ("mmsi", "lat", "lon")) -> DataFrame:
    """Delete rows where any of ``cols`` is null; a null time, name or zone stays."""
    return positions.dropna(subset=list(cols))


def _is_superseded() -> F.Column:
    keyed = F.col("mmsi").isNotNull() & F.col("ts").isNotNull()
    alone = F.when(~keyed, F.col("ingest_seq"))
    last_copy = Window.partitionBy("mmsi", "ts", alone).orderBy(F.col("ingest_seq").desc())
    return keyed & (F.row_number().over(last_copy) > 1)


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Keep per non-null (mmsi, ts) only the highest ingest_seq; null keys are all kept.

    The window is keyed by vessel *and* second, so even a vessel with a large
    share of the rows spreads over many partitions; so do its rows without a time.
    """
    return (positions.withColumn("_superseded", _is_superseded())
            .where(~F.col("_superseded")).drop("_superseded"))


def clean_staging(positions: DataFrame) -> DataFrame:
    """Staging as the refresh reads it: ghost pings dropped, then deduplicated."""
    return deduplicate_positions(drop_ghost_pings(positions))


def mmsi_as_number(mmsi: F.Column) -> F.Column:
    """The vessel id read as an integer; null when it is not one."""
    return F.when(mmsi.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(mmsi).try_cast("bigint"))


def exclude_service_vessels(positions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Remove rows whose mmsi, read as an integer, is on the exclusion list.

    Rows with a null or non-integer mmsi are kept. The list is a small
    configuration table, which Spark broadcasts where it is small.
    """
    ids = excluded.select(F.col("mmsi").alias("_excluded")).distinct()
    return (positions.join(ids, mmsi_as_number(F.col("mmsi")) == F.col("_excluded"), "left_anti"))


def find_orphans(calls: DataFrame, vessels: DataFrame, terminals: DataFrame) -> DataFrame:
    """Calls whose vessel or zone is missing from its dimension (null is not an orphan)."""
    vessel_orphans = (calls.where(F.col("mmsi").isNotNull())
                      .join(vessels.select("mmsi"), "mmsi", "left_anti")
                      .select("call_id", F.lit("vessel").alias("kind"),
                              F.col("mmsi").alias("value")))
    zones = terminals.select("zone")
    zone_orphans = (calls.where(F.col("zone").isNotNull())
                    .join(zones, "zone", "left_anti")
                    .select("call_id", F.lit("zone").alias("kind"), F.col("zone").alias("value")))
    return vessel_orphans.unionByName(zone_orphans)


def _duplicates(df: DataFrame, table: str, rule: str, key: F.Column,
                required: Sequence[str]) -> DataFrame:
    keyed = df
    for c in required:
        keyed = keyed.where(F.col(c).isNotNull())
    return (keyed.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    "key_value", "row_count"))


def _nulls(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return (df.where(F.col(column).isNull()).groupBy()
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 0)
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.lit(None).cast("string").alias("key_value"), "row_count"))


def find_key_violations(vessels: DataFrame, terminals: DataFrame, calls: DataFrame) -> DataFrame:
    """Duplicate keys, duplicate (mmsi, arrival_ts) pairs and nulls in required columns."""
    pair = F.concat(F.col("mmsi"), F.lit("|"), time_text(F.col("arrival_ts")))
    parts = [
        _duplicates(vessels, "vessels", "duplicate_key", F.col("mmsi"), ["mmsi"]),
        _nulls(vessels, "vessels", "null_key", "mmsi"),
        _duplicates(terminals, "terminals", "duplicate_key", F.col("zone"), ["zone"]),
        _nulls(terminals, "terminals", "null_key", "zone"),
        _duplicates(calls, "port_calls", "duplicate_key", F.col("call_id").cast("string"),
                    ["call_id"]),
        _nulls(calls, "port_calls", "null_key", "call_id"),
        _duplicates(calls, "port_calls", "duplicate_unique", pair, ["mmsi", "arrival_ts"]),
        _nulls(calls, "port_calls", "null_required", "arrival_ts"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_report(positions: DataFrame, excluded: DataFrame,
                        terminals: DataFrame) -> DataFrame:
    """Counts of staging defects, one row per metric, all six always present."""
    ids = (excluded.select(F.col("mmsi").alias("_excluded")).distinct()
                             .withColumn("_is_excluded", F.lit(True)))
    zones = (terminals.select(F.col("zone").alias("_known")).distinct()
                               .withColumn("_is_known", F.lit(True)))
    flagged = (positions
               .join(ids, mmsi_as_number(F.col("mmsi")) == F.col("_excluded"), "left")
               .join(zones, F.col("zone") == F.col("_known"), "left"))
    totals = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("mmsi").isNull() | F.col("lat").isNull() | F.col("lon").isNull())
        .alias("ghost_pings"),
        F.count_if(F.col("ts").isNull()).alias("null_time"),
        F.count_if(F.col("_is_excluded").isNotNull()).alias("excluded_vessel_rows"),
        F.count_if(F.col("zone").isNotNull() & F.col("_is_known").isNull())
        .alias("unknown_zone_rows"))
    dups = (positions.where(F.col("mmsi").isNotNull() & F.col("ts").isNotNull())
            .groupBy("mmsi", "ts").agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_pings")))
    return _unpivot(totals).unionByName(_unpivot(dups))


def _unpivot(one_row: DataFrame) -> DataFrame:
    """One (metric, value) row per column of a single-row frame."""
    cols = one_row.columns
    stack = f"stack({len(cols)}, " + ", ".join(f"'{c}', cast({c} as bigint)" for c in cols) + \
        ") as (metric, value)"
    return one_row.selectExpr(stack)


def distrusted(positions: DataFrame, excluded: DataFrame, start: Column, end: Column) -> DataFrame:
    """Positions with ``reason``: why a ping is no commercial traffic at a credible time, else null.

    ``service_craft`` for listed vessels whenever they were listed, ``wrong_clock`` for
    times outside [start, end) or missing.
    """
    listed = excluded.select(F.col("mmsi").alias("_listed")).distinct()
    known = positions.join(listed, mmsi_as_number(F.col("mmsi")) == F.col("_listed"), "left")
    in_time = F.coalesce((F.col("ts") >= start) & (F.col("ts") < end), F.lit(False))
    return known.withColumn("reason", F.when(F.col("_listed").isNotNull(), "service_craft")
                            .when(~in_time, "wrong_clock")).drop("_listed")


def audit_calls(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Kept calls that differ from the rebuilt call of the same vessel and arrival, with the finding."""
    other = rebuilt.select("mmsi", "arrival_ts", F.col("zone").alias("rebuilt_zone"),
                           F.col("departure_ts").alias("rebuilt_departure_ts"), F.lit(True).alias("_found"))
    was, now = F.col("departure_ts"), F.col("rebuilt_departure_ts")
    finding = (F.when(F.col("_found").isNull(), "leftover")
               .when(F.col("zone") != F.col("rebuilt_zone"), "zone")
               .when(was.isNull() & now.isNotNull(), "never_closed")
               .when(was.isNotNull() & now.isNull(), "closed_wrongly")
               .when(was != now, "departure"))
    return (kept.join(other, ["mmsi", "arrival_ts"], "left").withColumn("finding", finding)
            .where("finding is not null")
            .select("mmsi", "arrival_ts", "finding", F.col("zone").alias("kept_zone"), "rebuilt_zone",
                    was.alias("kept_departure_ts"), "rebuilt_departure_ts",
                    seconds_between(now, was).alias("error_seconds")))
