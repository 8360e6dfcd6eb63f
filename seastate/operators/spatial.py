"""Spatial operators: bounding boxes, point-in-polygon and bilinear
sampling of a raster, all as equi-joins and higher-order functions.

Point in polygon
----------------
Spark has no spatial index, and joining points to polygon edges by
inequalities plans as a nested-loop join.  Instead the polygons are
turned into a *cell index* once: the plane is cut into square cells of
``cell`` degrees, and for every polygon each cell of its bounding box is
classified as

* ``full``  - no edge passes through the cell and its centre is inside,
  so every point of the cell is inside;
* edge cell - some edge passes through it; the entry carries the
  polygon's edges that cross the cell's horizontal band to the right of
  the cell's left side, which are the only edges a ray from a point in
  the cell towards +x can cross;
* outside  - dropped.

Points find their candidates by an equi-join on (cx, cy) and test edge
cells by the even-odd rule (``filter`` over the carried edges).  The
index size depends only on the polygons; it is written once to the
session's shared folder, and after a size check on the written table it
is broadcast, so the whole test runs map-side, without any shuffle of the
points.  Points exactly on an edge may go either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastate.session import BROADCAST_LIMIT_BYTES, run_dir

EPS = 1e-9
DEFAULT_CELL = 0.5


def polygon_vertices(polygons: DataFrame, keep: list[str]) -> DataFrame:
    """One row per vertex of every ring: columns ``keep`` + x, y."""
    return (polygons.select(*keep, F.explode("rings").alias("ring"))
            .select(*keep, F.explode("ring").alias("p"))
            .select(*keep, F.col("p.x").alias("x"), F.col("p.y").alias("y")))


def bounding_box(polygons: DataFrame) -> DataFrame:
    """One row: min/max x and y over every vertex (all null if none)."""
    v = polygon_vertices(polygons, [])
    return v.agg(F.min("x").alias("minlon"), F.max("x").alias("maxlon"),
                 F.min("y").alias("minlat"), F.max("y").alias("maxlat"))


def polygon_edges(polygons: DataFrame, key: str, keep_horizontal: bool = False) -> DataFrame:
    """Edges (x1, y1) -> (x2, y2) of every ring, each ring closed
    explicitly; horizontal edges are dropped because a horizontal ray
    never crosses them."""
    rings = polygons.select(key, F.explode("rings").alias("ring")).filter(F.size("ring") >= 2)
    edge = F.expr(
        "transform(sequence(0, size(ring) - 1), k -> named_struct("
        "'x1', ring[k].x, 'y1', ring[k].y, "
        "'x2', ring[(k + 1) % size(ring)].x, 'y2', ring[(k + 1) % size(ring)].y))")
    e = rings.select(key, F.explode(edge).alias("e")).select(key, "e.*")
    return e if keep_horizontal else e.filter(F.col("y1") != F.col("y2"))


def crossings(edges: Column, x: Column, y: Column) -> Column:
    """Number of edges a ray from (x, y) towards +x crosses."""
    def crosses(e):
        x_at = e["x1"] + F.try_divide((y - e["y1"]) * (e["x2"] - e["x1"]), e["y2"] - e["y1"])
        return ((e["y1"] > y) != (e["y2"] > y)) & (x < x_at)
    return F.size(F.filter(edges, crosses))


def polygon_cell_index(polygons: DataFrame, key: str, payload: list[str],
                       cell: float = DEFAULT_CELL) -> DataFrame:
    """Cell index of ``polygons``: one row per (cx, cy) with an array
    ``polys`` of struct(key, payload..., full, edges)."""
    # Every edge, horizontal ones included, marks the cells it passes
    # through; only non-horizontal edges take part in crossing tests.
    edges = polygon_edges(polygons, key, keep_horizontal=True)
    lo_y, hi_y = F.least("y1", "y2"), F.greatest("y1", "y2")
    banded = edges.withColumn(
        "cy", F.explode(F.sequence(F.floor((lo_y - EPS) / cell), F.floor((hi_y + EPS) / cell))))
    # x-extent of each edge inside its band, widened by EPS.
    band_lo = F.greatest(lo_y, F.col("cy") * cell)
    band_hi = F.least(hi_y, (F.col("cy") + 1) * cell)
    flat = F.col("y1") == F.col("y2")

    def x_at(yv):
        return F.when(flat, F.col("x1")).otherwise(
            F.col("x1") + (yv - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1")))

    xa = x_at(band_lo)
    xb = F.when(flat, F.col("x2")).otherwise(x_at(band_hi))
    banded = banded.withColumn("bx0", F.floor((F.least(xa, xb) - EPS) / cell)) \
                   .withColumn("bx1", F.floor((F.greatest(xa, xb) + EPS) / cell))
    edge_cells = (banded.select(key, "cy", F.explode(F.sequence("bx0", "bx1")).alias("cx"))
                  .distinct().withColumn("on_edge", F.lit(True)))
    band_edges = banded.filter(~flat).groupBy(key, "cy").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2", F.greatest("x1", "x2").alias("xmax"))).alias("band"))

    v = polygon_vertices(polygons, [key])
    boxes = v.groupBy(key).agg(
        F.floor(F.min("x") / cell).alias("x0"), F.floor(F.max("x") / cell).alias("x1"),
        F.floor(F.min("y") / cell).alias("y0"), F.floor(F.max("y") / cell).alias("y1"))
    cells = (boxes.select(key, F.explode(F.sequence("x0", "x1")).alias("cx"), "y0", "y1")
             .select(key, "cx", F.explode(F.sequence("y0", "y1")).alias("cy")))
    cells = (cells.join(edge_cells, [key, "cx", "cy"], "left")
             .join(band_edges, [key, "cy"], "left"))
    band = F.coalesce(F.col("band"), F.array().cast(band_edges.schema["band"].dataType))
    centre_x = (F.col("cx") + 0.5) * cell
    centre_y = (F.col("cy") + 0.5) * cell
    on_edge = F.coalesce(F.col("on_edge"), F.lit(False))
    centre_inside = (crossings(band, centre_x, centre_y) % 2) == 1
    cells = cells.filter(on_edge | centre_inside)
    right_of_cell = F.filter(band, lambda e: e["xmax"] >= F.col("cx") * cell - EPS)
    entry = F.struct(
        F.col(key), *[F.col(c) for c in payload],
        (~on_edge).alias("full"),
        F.when(on_edge, F.transform(right_of_cell, lambda e: F.struct(
            e["x1"].alias("x1"), e["y1"].alias("y1"), e["x2"].alias("x2"), e["y2"].alias("y2"))))
         .alias("edges"))
    attrs = polygons.select(key, *payload)
    index = cells.join(attrs, key).groupBy("cx", "cy").agg(F.collect_list(entry).alias("polys"))
    # Written once to the shared folder: the size check and every join
    # then read the finished index instead of rebuilding it.
    spark = polygons.sparkSession
    path = run_dir(spark, "polygon_cell_index")
    index.write.parquet(path)
    return spark.read.parquet(path)


def index_bytes(index: DataFrame) -> int:
    """Estimated in-memory size of a cell index (entries and edges)."""
    s = index.agg(F.count(F.lit(1)).alias("cells"),
                  F.sum(F.size("polys")).alias("entries"),
                  F.sum(F.aggregate("polys", F.lit(0), lambda acc, p: acc + F.coalesce(F.size(p["edges"]), F.lit(0))))
                  .alias("edges")).first()
    return int((s["cells"] or 0) * 48 + (s["entries"] or 0) * 160 + (s["edges"] or 0) * 40)


def with_containing_polygons(points: DataFrame, x: str, y: str, index: DataFrame,
                             cell: float = DEFAULT_CELL,
                             limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Add ``matches``: the array of index entries (polygon key and
    payload) whose polygon contains the point.  Empty when none."""
    idx = F.broadcast(index) if index_bytes(index) <= limit else index
    px, py = F.col(x), F.col(y)
    keyed = points.withColumn("_cx", F.floor(px / cell)).withColumn("_cy", F.floor(py / cell))
    joined = keyed.join(idx, (keyed["_cx"] == idx["cx"]) & (keyed["_cy"] == idx["cy"]), "left")
    cands = F.coalesce(F.col("polys"), F.array())
    inside = F.filter(cands, lambda p: p["full"] | ((crossings(p["edges"], px, py) % 2) == 1))
    fields = [f.name for f in index.schema["polys"].dataType.elementType.fields if f.name not in ("full", "edges")]
    slim = F.transform(inside, lambda p: F.struct(*[p[f].alias(f) for f in fields]))
    return joined.select(*[points[c] for c in points.columns], slim.alias("matches"))


# ---------------------------------------------------------------- raster

# Bathymetry boxes: name, west, east, south, north (degrees, inclusive).
BATHYMETRY_BOXES = [("west", -180.0, -129.0, 47.5, 69.0), ("east", 166.0, 180.0, 46.0, 61.0)]
RASTER_STEP = 0.1


def raster_quads(raster: DataFrame) -> DataFrame:
    """Per node (box, i, j), the elevations of its cell's four corners.

    Each node is the corner (di, dj) of the cells (i - di, j - dj), so one
    explode and one grouped aggregation gather the four corners; cells
    missing a corner (beyond the last row or column) are dropped.
    """
    corners = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di in (0, 1) for dj in (0, 1)])
    spread = raster.select("box", "i", "j", "z", F.explode(corners).alias("c")).select(
        "box", (F.col("i") - F.col("c.di")).alias("i"), (F.col("j") - F.col("c.dj")).alias("j"),
        (F.col("c.di") * 2 + F.col("c.dj")).alias("corner"), "z")

    def corner(k: int, name: str):
        return F.max(F.when(F.col("corner") == k, F.col("z"))).alias(name)

    quads = spread.groupBy("box", "i", "j").agg(
        F.count(F.lit(1)).alias("_n"), corner(0, "z00"), corner(1, "z01"), corner(2, "z10"), corner(3, "z11"))
    return quads.filter(F.col("_n") == 4).select("box", "i", "j", "z00", "z10", "z01", "z11")


def with_bilinear_depth(points: DataFrame, lon: str, lat: str, raster: DataFrame,
                        boxes=None, step: float = RASTER_STEP,
                        limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Add ``depth_raw`` (bilinear z of the four nodes around the point)
    and ``depth`` (rounded half to even).  Null outside every box.

    The four corners are pre-joined into one row per raster cell, so each
    point needs a single equi-join; the raster is fixed-size and is
    broadcast after a size check.
    """
    boxes = boxes or BATHYMETRY_BOXES
    x, y = F.col(lon), F.col(lat)
    box = lon0 = lat0 = ni = nj = None
    for name, w, e, s, n in boxes:
        cond = x.between(w, e) & y.between(s, n)
        last_i, last_j = round((e - w) / step) - 1, round((n - s) / step) - 1
        if box is None:
            box, lon0, lat0 = F.when(cond, F.lit(name)), F.when(cond, F.lit(w)), F.when(cond, F.lit(s))
            ni, nj = F.when(cond, F.lit(last_i)), F.when(cond, F.lit(last_j))
        else:
            box, lon0, lat0 = box.when(cond, F.lit(name)), lon0.when(cond, F.lit(w)), lat0.when(cond, F.lit(s))
            ni, nj = ni.when(cond, F.lit(last_i)), nj.when(cond, F.lit(last_j))
    gx, gy = (x - lon0) / step, (y - lat0) / step
    keyed = (points.withColumn("_box", box)
             .withColumn("_i", F.least(F.floor(gx), ni).cast("int"))
             .withColumn("_j", F.least(F.floor(gy), nj).cast("int"))
             .withColumn("_fx", gx - F.col("_i"))
             .withColumn("_fy", gy - F.col("_j")))
    quads = raster_quads(raster)
    width = 4 * 8 + 3 * 4 + 16
    # A raster cell has at most one row per raster node, so the node count
    # (cheap on a stored table) bounds the size of the corner table.
    q = F.broadcast(quads) if raster.count() * width <= limit else quads
    j = keyed.join(q, (keyed["_box"] == q["box"]) & (keyed["_i"] == q["i"]) & (keyed["_j"] == q["j"]), "left")
    fx, fy = F.col("_fx"), F.col("_fy")
    raw = ((1 - fx) * (1 - fy) * F.col("z00") + fx * (1 - fy) * F.col("z10")
           + (1 - fx) * fy * F.col("z01") + fx * fy * F.col("z11"))
    return j.select(*[keyed[c] for c in points.columns], raw.alias("depth_raw"),
                    F.bround(raw, 0).alias("depth"))
