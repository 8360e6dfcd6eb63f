"""Spatial operators against brute-force versions on made-up shapes."""

from __future__ import annotations

import numpy as np

from seastate.operators.spatial import (
    bounding_box, polygon_cell_index, with_bilinear_depth, with_containing_polygons)

# Made-up polygons: a rectangle (flat top and bottom edges), a concave
# shape, a square with a square hole, and one crossing cell borders on a
# fine scale.
POLYGONS = [
    (1, "rect", [[(-177.0, 50.5), (-170.0, 50.5), (-170.0, 54.2), (-177.0, 54.2), (-177.0, 50.5)]]),
    (2, "concave", [[(-178.0, 48.0), (-150.0, 50.0), (-140.0, 66.0), (-160.0, 56.0), (-177.0, 67.0)]]),
    (3, "holed", [[(-165.0, 58.0), (-155.0, 58.0), (-155.0, 64.0), (-165.0, 64.0)],
                  [(-162.0, 60.0), (-158.0, 60.0), (-158.0, 62.0), (-162.0, 62.0)]]),
    (4, "sliver", [[(-171.23, 55.01), (-170.77, 55.02), (-170.9, 55.49)]]),
]


def _polys(spark):
    rows = [(k, name, [[{"x": x, "y": y} for x, y in ring] for ring in rings]) for k, name, rings in POLYGONS]
    return spark.createDataFrame(rows, "area_id long, name string, rings array<array<struct<x:double,y:double>>>")


def _inside(rings, x, y) -> bool:
    crossings = 0
    for ring in rings:
        n = len(ring)
        for k in range(n):
            (x1, y1), (x2, y2) = ring[k], ring[(k + 1) % n]
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                crossings += 1
    return crossings % 2 == 1


def test_cell_index_matches_ray_cast(spark):
    rng = np.random.default_rng(7)
    pts = [(i, float(x), float(y)) for i, (x, y) in
           enumerate(zip(rng.uniform(-180, -135, 4000), rng.uniform(46, 69, 4000)))]
    # Points near the rectangle's flat top edge, just inside and outside.
    pts += [(len(pts) + k, -170.8 - 0.01 * k, 54.2 - 0.001 * (1 if k % 2 else -1)) for k in range(20)]
    points = spark.createDataFrame(pts, "id long, x double, y double")
    index = polygon_cell_index(_polys(spark), "area_id", ["name"])
    got = {(r["id"], m["area_id"]) for r in with_containing_polygons(points, "x", "y", index).collect()
           for m in r["matches"]}
    want = {(i, k) for i, x, y in pts for k, _, rings in POLYGONS if _inside(rings, x, y)}
    assert got == want
    assert any(k == 3 for _, k in want)


def test_points_without_polygon_keep_an_empty_match_list(spark):
    points = spark.createDataFrame([(1, 10.0, 10.0), (2, -160.0, 61.0), (3, -164.0, 59.0)],
                                   "id long, x double, y double")
    index = polygon_cell_index(_polys(spark), "area_id", ["name"])
    got = {r["id"]: sorted(m["name"] for m in r["matches"])
           for r in with_containing_polygons(points, "x", "y", index).collect()}
    # (-160, 61) lies in the hole of the holed square and in the notch of
    # the concave shape; (-164, 59) lies in the holed square's ring.
    assert got == {1: [], 2: [], 3: ["holed"]}


def test_bounding_box(spark):
    b = bounding_box(_polys(spark)).first()
    assert (b["minlon"], b["maxlon"], b["minlat"], b["maxlat"]) == (-178.0, -140.0, 48.0, 67.0)


def test_bilinear_matches_numpy(spark):
    # A made-up raster on the west box: z = 3 i - 2 j + (i * j) % 7.
    ni, nj = 40, 30
    raster = [("west", i, j, -180 + 0.1 * i, 47.5 + 0.1 * j, float(3 * i - 2 * j + (i * j) % 7))
              for i in range(ni) for j in range(nj)]
    rdf = spark.createDataFrame(raster, "box string, i int, j int, lon double, lat double, z double")
    z = np.array([[r[5] for r in raster[i * nj:(i + 1) * nj]] for i in range(ni)])
    rng = np.random.default_rng(3)
    xs, ys = rng.uniform(-180, -176.2, 500), rng.uniform(47.5, 50.3, 500)
    pts = spark.createDataFrame([(k, float(x), float(y)) for k, (x, y) in enumerate(zip(xs, ys))],
                                "id long, x double, y double")
    got = {r["id"]: r["depth_raw"] for r in with_bilinear_depth(pts, "x", "y", rdf).collect()}
    for k, (x, y) in enumerate(zip(xs, ys)):
        gx, gy = (x + 180) / 0.1, (y - 47.5) / 0.1
        i, j = int(np.floor(gx)), int(np.floor(gy))
        fx, fy = gx - i, gy - j
        want = ((1 - fx) * (1 - fy) * z[i, j] + fx * (1 - fy) * z[i + 1, j]
                + (1 - fx) * fy * z[i, j + 1] + fx * fy * z[i + 1, j + 1])
        assert abs(got[k] - want) < 1e-9
