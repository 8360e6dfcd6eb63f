"""Daily subarea means of the gridded anomaly against a plain Python
version on cells and polygons the test builds."""

from __future__ import annotations

import datetime as dt
import math

from seastate.plans.anomaly_grid import cell_subareas, subarea_means

# Made-up polygons: two squares of one subarea that share an edge, one
# square of another subarea overlapping the first, and one polygon of
# another layer, which must be ignored.
SQUARES = [
    (1, "Eco A", "Sub 1", None, (-170.0, -168.0, 50.0, 52.0)),
    (2, "Eco A", "Sub 1", None, (-168.0, -166.0, 50.0, 52.0)),
    (3, "Eco A", "Sub 2", None, (-169.0, -165.0, 51.0, 53.0)),
    (4, None, None, "610", (-180.0, -150.0, 40.0, 70.0)),
]
CELLS = [(-169.875, 50.125), (-167.875, 51.375), (-166.125, 52.625), (-164.875, 50.125), (-168.125, 51.875)]
DAY1, DAY2 = dt.datetime(2020, 1, 1, 9), dt.datetime(2020, 1, 2, 9)


def _areas(spark):
    rows = []
    for k, eco, sub, rep, (x0, x1, y0, y1) in SQUARES:
        ring = [{"x": x, "y": y} for x, y in [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]
        rows.append((k, eco, sub, rep, [ring]))
    return spark.createDataFrame(
        rows, "area_id long, Ecosystem_Area string, Ecosystem_Subarea string, NMFS_REP_AREA string, "
              "rings array<array<struct<x:double,y:double>>>")


def _grid_rows():
    # Made-up anomalies: a null (land) cell, an exact copy of one row and a
    # cell outside every ecosystem square.
    rows = []
    for day, base in ((DAY1, 0.5), (DAY2, -1.25)):
        for i, (lon, lat) in enumerate(CELLS):
            rows.append((day, lat, lon, None if i == 2 else base + i * 0.3))
    rows.append(rows[0])
    return rows


def _brute(rows):
    distinct = set(rows)
    members = {}
    for _, eco, sub, rep, (x0, x1, y0, y1) in SQUARES:
        if eco is None and sub is None:
            continue
        for lon, lat in CELLS:
            if x0 < lon < x1 and y0 < lat < y1:
                members.setdefault((lon, lat), set()).add((eco, sub))
    groups = {}
    for t, lat, lon, v in distinct:
        for eco, sub in members.get((lon, lat), ()):
            groups.setdefault((t, eco, sub), []).append((lat, v))
    out = {}
    for key, vals in groups.items():
        valued = [(lat, v) for lat, v in vals if v is not None]
        w = [math.cos(math.radians(lat)) for lat, _ in valued]
        out[key] = (len(vals), len(valued),
                    sum(v for _, v in valued) / len(valued) if valued else None,
                    sum(v * wi for (_, v), wi in zip(valued, w)) / sum(w) if valued else None,
                    max(v for _, v in valued) if valued else None)
    return out


def test_subarea_means_match_plain_version(spark):
    rows = _grid_rows()
    grid = spark.createDataFrame(rows, "time timestamp, latitude double, longitude double, sstAnom double")
    members = cell_subareas(grid.select("latitude", "longitude").distinct(), _areas(spark))
    got = {(r["time"], r["Ecosystem"], r["Ecosystem_sub"]): r for r in subarea_means(grid, members).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    assert {k[2] for k in want} == {"Sub 1", "Sub 2"}
    for key, (cells, valued, mean, weighted, top) in want.items():
        r = got[key]
        assert (r["cells"], r["valued_cells"]) == (cells, valued), key
        for name, e in (("mean_anom", mean), ("weighted_anom", weighted), ("max_anom", top)):
            assert (r[name] is None and e is None) or math.isclose(r[name], e, rel_tol=1e-12), (key, name)
