"""Fence rules: lowest priority wins where boxes overlap, edges are inside, the
fallback zone covers the rest, and a missing coordinate gives no zone."""

from __future__ import annotations

import random

import pytest

from quayside.functions.geo import locate, with_terminal_box

FENCE_ROWS = [
    (2, "terminal", "B", 41.85, 41.87, 12.08, 12.11, 2),
    (1, "terminal", "A", 41.86, 41.88, 12.05, 12.09, 1),
    (5, "coverage", None, 41.8, 41.9, 12.0, 12.25, None),
    (7, "fallback", "SEA", None, None, None, None, None),
]
SCHEMA = ("fence_id int, kind string, zone string, lat_min double, lat_max double, "
          "lon_min double, lon_max double, priority int")
POINTS = "id int, lat double, lon double"


def _located(spark, points, fences):
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], POINTS)
    rows = sorted(locate(table, fences, "lat", "lon").collect())
    assert [r.id for r in rows] == list(range(len(points)))
    return rows


@pytest.mark.parametrize("rows", [FENCE_ROWS, list(reversed(FENCE_ROWS))])
def test_zone_and_coverage(spark, rows):
    points = [(41.865, 12.085), (41.855, 12.10), (41.88, 12.09), (41.86, 12.05),
              (41.89, 12.2), (43.0, 8.0), (None, 12.0), (float("nan"), 12.0), (91.0, 181.0)]
    got = _located(spark, points, spark.createDataFrame(rows, SCHEMA))
    assert [r.fence_zone for r in got] == ["A", "B", "A", "A", "SEA", "SEA", None, "SEA", "SEA"]
    assert [r.covered for r in got] == [True] * 5 + [False] * 4


def test_revised_box_replaces_only_that_terminal(spark):
    moved = with_terminal_box(spark.createDataFrame(FENCE_ROWS, SCHEMA), "A",
                              (41.865, 41.880, 12.050, 12.085))
    got = _located(spark, [(41.862, 12.06), (41.866, 12.086), (41.866, 12.084)], moved)
    assert [r.fence_zone for r in got] == ["SEA", "B", "A"]


def test_no_fences(spark):
    got = _located(spark, [(41.8, 12.0)], spark.createDataFrame([], SCHEMA))
    assert [(r.fence_zone, r.covered) for r in got] == [(None, False)]


def test_thousands_of_overlapping_fences(spark):
    """Every point gets the first box that holds it; some lie on edges and grid lines."""
    draw, boxes = random.Random(2), []
    for i in range(5_000):
        lat, lon = draw.randint(-40, 40) / 4, draw.randint(-40, 40) / 4
        boxes.append((i, "terminal", f"Z{i}", lat, lat + draw.randint(0, 6) / 4,
                      lon, lon + draw.randint(0, 6) / 4, draw.randint(1, 900)))
    points = [(draw.randint(-48, 48) / 4, draw.randint(-48, 48) / 4) for _ in range(150)]
    points += [(draw.uniform(-12, 12), draw.uniform(-12, 12)) for _ in range(150)]
    ranked = sorted(boxes, key=lambda b: (b[7], b[0]))
    want = [next((b[2] for b in ranked if b[3] <= y <= b[4] and b[5] <= x <= b[6]), "SEA")
            for y, x in points]
    got = _located(spark, points, spark.createDataFrame([*boxes, FENCE_ROWS[-1]], SCHEMA))
    assert [r.fence_zone for r in got] == want and "SEA" in want
