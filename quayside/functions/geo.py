"""Geofence rules: which terminal zone is a point in, and does the feed cover it?

Fences are axis-aligned boxes with inclusive edges. Terminal boxes may
overlap; the one with the lowest priority wins, and a point in no terminal
box gets the fallback zone. Coverage boxes bound what the feed subscribes to.

Boxes are cut into cells of a fixed grid, one row for each cell with its boxes
in order of priority. A point then meets only the boxes of its own cell, in one
join that gives each point exactly one row, however many fences there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.config import FENCE_COVERAGE, FENCE_FALLBACK, FENCE_TERMINAL

#: Edge of a grid cell in degrees.
CELL = 0.5

EDGES = ["lat_min", "lat_max", "lon_min", "lon_max"]


def _row(lat: str) -> Column:
    """The grid row of a latitude; what lies beyond the poles counts to the last rows."""
    return F.floor(F.greatest(F.least(F.col(lat), F.lit(91.0)), F.lit(-91.0)) / CELL)


def _column(lon: str) -> Column:
    return F.floor(F.greatest(F.least(F.col(lon), F.lit(181.0)), F.lit(-181.0)) / CELL)


def cells(geofences: DataFrame) -> DataFrame:
    """Rows (cell_row, cell_column, terminals, coverage): the boxes that reach into each cell."""
    def boxes(kind: str) -> Column:
        rank = F.coalesce("priority", F.lit(2**31 - 1)).alias("rank")
        return F.array_sort(F.collect_list(
            F.when(F.col("kind") == kind, F.struct(rank, "fence_id", "zone", *EDGES))))
    return (geofences.filter("lat_min <= lat_max and lon_min <= lon_max")
            .withColumn("cell_row", F.explode(F.sequence(_row("lat_min"), _row("lat_max"))))
            .withColumn("cell_column", F.explode(F.sequence(_column("lon_min"), _column("lon_max"))))
            .groupBy("cell_row", "cell_column")
            .agg(boxes(FENCE_TERMINAL).alias("terminals"), boxes(FENCE_COVERAGE).alias("coverage")))


def locate(points: DataFrame, geofences: DataFrame, lat: str, lon: str) -> DataFrame:
    """``points`` with ``fence_zone`` and ``covered``, by the double columns ``lat`` and ``lon``.

    A point without one of its coordinates has no zone and is not covered.
    """
    fallback = geofences.filter(F.col("kind") == FENCE_FALLBACK).agg(F.max("zone")).first()[0]

    def holds(box: Column) -> Column:
        return (F.col(lat).between(box["lat_min"], box["lat_max"])
                & F.col(lon).between(box["lon_min"], box["lon_max"]))
    placed = points.withColumns({"cell_row": _row(lat), "cell_column": _column(lon)})
    first = F.get(F.filter("terminals", holds), F.lit(0))
    known = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    return placed.join(cells(geofences), ["cell_row", "cell_column"], "left").select(
        *points.columns,
        F.when(known & first.isNotNull(), first["zone"])
        .when(known, F.lit(fallback).cast("string")).alias("fence_zone"),
        (known & F.coalesce(F.exists("coverage", holds), F.lit(False))).alias("covered"))


def with_terminal_box(geofences: DataFrame, zone: str,
                      box: tuple[float, float, float, float]) -> DataFrame:
    """The fence table with the box (EDGES) of terminal ``zone`` replaced."""
    revised = (F.col("kind") == FENCE_TERMINAL) & (F.col("zone") == zone)
    return geofences.withColumns(
        {edge: F.when(revised, F.lit(value)).otherwise(F.col(edge)) for edge, value in zip(EDGES, box)})
