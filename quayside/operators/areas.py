"""Busy areas of the density map, as proposals for where terminal fences should lie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import work_dir
from quayside.sources.warehouse import write_and_read

#: Cells in a row of the map at most, so that one number names a cell, row by row.
ROW_CELLS = 2_000_000


def _cell_number(lat_cell: Column, lon_cell: Column) -> Column:
    return lat_cell * ROW_CELLS + lon_cell + ROW_CELLS // 2


def busy_cells(cells: DataFrame, times_mean: int = 2) -> DataFrame:
    """Cells with at least ``times_mean`` times the vessel-hours of the mean cell."""
    mean = cells.agg(F.sum("vessel_hours").alias("_hours"), F.count("*").alias("_cells"))
    return cells.join(F.broadcast(mean),  # one row
                      F.col("vessel_hours") * F.col("_cells") >= times_mean * F.col("_hours")).select(*cells.columns)


def connected_areas(cells: DataFrame) -> DataFrame:
    """``cells`` with ``area``: the lowest number of a cell that can be reached over touching ones.

    In each turn a cell takes the lowest area of its neighbours, and then the area that
    the cell of that number has itself. So areas spread in growing leaps, until nothing
    changes. Each turn is stored, so a lost executor never brings earlier ones back.
    """
    spark = cells.sparkSession
    number = _cell_number(F.col("lat_cell"), F.col("lon_cell"))
    cells = write_and_read(spark, cells.withColumn("cell", number), work_dir(spark, "busy_cells"))
    steps = F.array(*[F.lit(row * ROW_CELLS + column) for row in (-1, 0, 1) for column in (-1, 0, 1)])
    around = cells.select("cell", F.explode(steps).alias("step")).select("cell", (F.col("cell") + F.col("step")).alias("near"))
    areas = cells.select("cell", F.col("cell").alias("area"))
    changed = True
    while changed:
        near = areas.select(F.col("cell").alias("near"), F.col("area").alias("near_area"))
        lowest = around.join(near, "near").groupBy("cell").agg(F.min("near_area").alias("lowest"))
        leap = areas.select(F.col("cell").alias("lowest"), F.col("area").alias("leap"))
        moved = (areas.join(lowest, "cell").join(leap, "lowest")
                 .select("cell", F.col("leap").alias("area"), (F.col("leap") != F.col("area")).alias("moved")))
        moved = write_and_read(spark, moved, work_dir(spark, "areas"))
        areas, changed = moved.select("cell", "area"), not moved.where("moved").isEmpty()
    return cells.join(areas, "cell").drop("cell")


def propose_fences(density: DataFrame, zone_pings: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """One row for each connected busy area, with its box and the zone that the fences in force give it.

    ``density`` has the vessel-hours and pings of each month and cell, ``zone_pings`` the
    pings of each cell and zone. An area's zone is that of most of its pings; of equal
    ones the first by name, and none only where no other is as frequent.
    """
    place = ["lat_cell", "lon_cell"]
    cells = density.groupBy(*place).agg(F.sum("vessel_hours").alias("vessel_hours"), F.sum("pings").alias("pings"))
    found = connected_areas(busy_cells(cells))
    named = (found.select("area", *place).join(zone_pings, place).groupBy("area", "zone").agg(F.sum("pings").alias("n"))
             .groupBy("area").agg(F.min(F.struct(-F.col("n"), F.isnull("zone"), "zone", "n")).alias("most")))
    edge = lambda cell: cell / F.lit(float(cells_per_degree))
    areas = found.groupBy("area").agg(
        F.min(F.struct(*place)).alias("first"),
        edge(F.min("lat_cell")).alias("lat_min"), edge(F.max("lat_cell") + 1).alias("lat_max"),
        edge(F.min("lon_cell")).alias("lon_min"), edge(F.max("lon_cell") + 1).alias("lon_max"),
        F.count("*").alias("cells"), F.sum("vessel_hours").alias("vessel_hours"), F.sum("pings").alias("pings"))
    return areas.join(named, "area").select(
        "first.*", "lat_min", "lat_max", "lon_min", "lon_max", "cells", "vessel_hours", "pings",
        "most.zone", F.col("most.n").alias("zone_pings"))
