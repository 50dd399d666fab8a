"""How vessels move, and which ones move like listed service craft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.timecols import seconds_between
from quayside.operators.quality import mmsi_as_number
from quayside.operators.sequence import bucketed_last_before
from quayside.operators.tracks import distance_nm, is_sea

#: Means over a vessel's pings: changes of zone, time in open water, miles (log) and seconds (log) since the last ping.
TRAITS = ["changes", "at_sea", "distance", "silence"]


def movement(track: DataFrame) -> DataFrame:
    """One row per vessel: its latest ``ship_name``, its ``pings`` and the ``TRAITS`` of its movement.

    A vessel heard once has no trait but ``at_sea``.
    """
    point = F.struct("ts", "lat", "lon", "zone")
    legs = bucketed_last_before(track.withColumn("_at", point), ["mmsi"], ["ts"], "_at", "_from")
    here, before = F.col("_at"), F.col("_from")
    miles = distance_nm(*[p[c].cast("double") for p in (before, here) for c in ("lat", "lon")])
    moved = F.when(before.isNotNull(), (~here["zone"].eqNullSafe(before["zone"])).cast("double"))
    return legs.groupBy("mmsi").agg(
        F.max(F.struct("ts", "ship_name"))["ship_name"].alias("ship_name"), F.count("*").alias("pings"),
        F.avg(moved).alias("changes"), F.avg(is_sea(F.col("zone")).cast("double")).alias("at_sea"),
        F.avg(F.log1p(miles)).alias("distance"), F.avg(F.log(seconds_between(before["ts"], here["ts"]))).alias("silence"))


def find_service_craft(vessels: DataFrame, excluded: DataFrame, listed_before: Column) -> DataFrame:
    """Every vessel that was not listed before ``listed_before``, with a ``score`` from 0 to 1:
    the higher, the more it moves like those that were.

    The score compares how far the vessel's traits are from the mean of the listed craft
    and from that of all others, measured by the spread within both. Nothing but movement
    counts. Missing traits count as those of an ordinary vessel; without any listed craft
    all scores are 0.
    """
    craft = (excluded.where(F.col("added_on") < listed_before)
             .select(F.col("mmsi").alias("_number"), F.lit(True).alias("_listed")).distinct())
    known = (vessels.join(craft, mmsi_as_number(F.col("mmsi")) == F.col("_number"), "left")
             .withColumn("_listed", F.col("_listed").isNotNull()))
    kinds = {"craft": F.col("_listed"), "other": ~F.col("_listed")}
    means = known.agg(*[function(F.when(is_kind, F.col(trait))).alias(f"{trait}_{kind}_{name}")
                        for trait in TRAITS for kind, is_kind in kinds.items()
                        for name, function in (("mean", F.avg), ("spread", F.var_pop))])

    def distance(kind: str) -> Column:
        total = F.lit(0.0)
        for trait in TRAITS:
            spread = F.col(f"{trait}_craft_spread") + F.col(f"{trait}_other_spread") + F.lit(1e-9)
            value = F.coalesce(trait, f"{trait}_other_mean")
            total = total + F.coalesce(F.pow(value - F.col(f"{trait}_{kind}_mean"), 2) / spread, F.lit(0.0))
        return F.sqrt(total)
    both = distance("craft") + distance("other")
    score = F.when(F.col("at_sea_craft_mean").isNotNull() & (both > 0), distance("other") / both).otherwise(0.0)
    return (known.where("NOT _listed").join(F.broadcast(means))  # one row
            .select("mmsi", "ship_name", "pings", score.alias("score")))
