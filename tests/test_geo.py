"""Region lookup: inclusive edges, ties, inverted and point boxes, grid borders."""

import math
import os
import random

import pyarrow.parquet as pq
import pytest

import brute
from geotally.operators import geo

BOX_COLS = "ordinal bigint, country string, min_lon double, min_lat double, max_lon double, max_lat double, centre_lon double, centre_lat double"

# Synthetic boxes: two sharing an edge at lon 10 (a grid-cell border), one
# inverted, one single point, and two equal boxes whose centres tie.
BOXES = [
    (0, "AA", 0.0, 0.0, 10.0, 10.0, 5.0, 5.0),
    (1, "BB", 10.0, 0.0, 20.0, 10.0, 15.0, 5.0),
    (2, "CC", 170.0, -10.0, -170.0, 10.0, 180.0, 0.0),
    (3, "DD", 30.0, 30.0, 30.0, 30.0, 30.0, 30.0),
    (4, "EE", 40.0, 40.0, 60.0, 60.0, 50.0, 50.0),
    (5, "FF", 40.0, 40.0, 60.0, 60.0, 50.0, 50.0),
    (6, "GG", -75.0, -40.0, 0.0, 0.0, -37.5, -20.0),
]

POINTS = [
    (10.0, 5.0),      # on the shared edge: equal distance, lower ordinal wins
    (0.0, 0.0),       # corner shared with GG
    (20.0, 10.0),     # far corner of BB, edges inclusive
    (175.0, 0.0),     # inside the inverted box only: no match
    (30.0, 30.0),     # exactly the point box
    (30.0, 30.000001),
    (50.0, 50.0),     # identical boxes: lowest ordinal
    (-0.0, -0.0),
    (math.nan, 5.0),
    (5.0, math.inf),
    (999.0, 5.0),
    (-37.5, -20.0),
]


def _boxes(spark):
    return spark.createDataFrame(BOXES, BOX_COLS)


def _dicts():
    keys = ["ordinal", "country", "min_lon", "min_lat", "max_lon", "max_lat", "centre_lon", "centre_lat"]
    return [dict(zip(keys, b)) for b in BOXES]


def test_synthetic_points(spark):
    pts = spark.createDataFrame([(i, lon, lat) for i, (lon, lat) in enumerate(POINTS)], "id int, lon double, lat double")
    got = {r.id: (r.country, r.ordinal) for r in geo.assign_country(pts, _boxes(spark)).collect()}
    for i, (lon, lat) in enumerate(POINTS):
        hit = brute.country_at(_dicts(), lat, lon)
        assert got[i] == (hit if hit else (None, None)), (lon, lat)
    assert got[0] == ("AA", 0) and got[6] == ("EE", 4) and got[3] == (None, None)


def test_inner_drops_unmatched_and_keeps_duplicates(spark):
    pts = spark.createDataFrame([(1, 5.0, 5.0), (1, 5.0, 5.0), (2, 175.0, 0.0)], "id int, lon double, lat double")
    rows = geo.assign_country(pts, _boxes(spark), how="inner").collect()
    assert sorted((r.id, r.country) for r in rows) == [(1, "AA"), (1, "AA")]


def test_grid_lookup_equals_scan_of_all_boxes(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "country_boxes.parquet")
    boxes = pq.read_table(path).to_pylist()
    rnd = random.Random(7)
    pts = [(i, rnd.uniform(-200, 200), rnd.uniform(-100, 100)) for i in range(3000)]
    # Points exactly on box edges and centres, and on 10-degree borders.
    for b in boxes[:60]:
        pts.append((len(pts), b["min_lon"], b["min_lat"]))
        pts.append((len(pts), b["max_lon"], b["max_lat"]))
        pts.append((len(pts), b["centre_lon"], b["centre_lat"]))
    pts += [(len(pts) + j, 10.0 * (j % 37 - 18), 10.0 * (j % 19 - 9)) for j in range(400)]
    df = spark.createDataFrame(pts, "id int, lon double, lat double")
    got = {r.id: (r.country, r.ordinal) for r in geo.assign_country(df, spark.read.parquet(path)).collect()}
    for i, lon, lat in pts:
        hit = brute.country_at(boxes, lat, lon)
        assert got[i] == (hit if hit else (None, None)), (lon, lat)


def test_lookup_plan_broadcasts_the_cell_table(spark):
    pts = spark.createDataFrame([(1, 5.0, 5.0)], "id int, lon double, lat double")
    plan = geo.assign_country(pts, _boxes(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_overlaps_equal_all_pairs_check(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "country_boxes.parquet")
    boxes = [b for b in pq.read_table(path).to_pylist() if b["min_lon"] <= b["max_lon"] and b["min_lat"] <= b["max_lat"]]
    want = {}
    for a in boxes:
        for b in boxes:
            if a["ordinal"] < b["ordinal"]:
                lo_x, hi_x = max(a["min_lon"], b["min_lon"]), min(a["max_lon"], b["max_lon"])
                lo_y, hi_y = max(a["min_lat"], b["min_lat"]), min(a["max_lat"], b["max_lat"])
                if lo_x <= hi_x and lo_y <= hi_y:
                    want[(a["ordinal"], b["ordinal"])] = (hi_x - lo_x) * (hi_y - lo_y)
    got = {(r.ordinal_a, r.ordinal_b): r.overlap_area for r in geo.box_overlaps(spark.read.parquet(path)).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_box_table_flags(spark):
    rows = {r.country: (r.is_point, r.is_inverted) for r in geo.country_table(_boxes(spark)).collect()}
    assert rows["DD"] == (True, False) and rows["CC"] == (False, True) and rows["AA"] == (False, False)


def test_grid_cells(spark):
    vals = [-0.5, 10.0, -0.0, 999.0, math.nan, math.inf, 9.999, -10.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(geo.grid_cell_of(df.x)).collect()]
    assert got == [-10.0, 10.0, 0.0, 990.0, None, None, 0.0, -10.0]
    assert str(got[2]) == "0.0"
