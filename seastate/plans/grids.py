"""Spatial jobs on the model grid: bounding boxes, polygon membership
and depth of each cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.functions.geo import wrap_lon_180
from seastate.operators.spatial import (
    bounding_box, polygon_cell_index, with_bilinear_depth, with_containing_polygons)
from seastate.sources.tables import read_table

BERING_SUBAREAS = ["Northern Bering Sea", "Southeastern Bering Sea"]
AREA_ATTRIBUTES = ["Ecosystem_Area", "Ecosystem_Subarea", "NMFS_REP_AREA", "STAT_AREA", "WATERS_COD",
                   "BSIERP_Region_Name", "BSIERP_ID"]


def subarea_polygons(areas: DataFrame, subareas: list[str] | None = None) -> DataFrame:
    return areas.filter(F.col("Ecosystem_Subarea").isin(subareas or BERING_SUBAREAS))


def polygon_bbox(spark: SparkSession, data_dir: str, subareas: list[str] | None = None) -> DataFrame:
    """Bounding box of the named ecosystem subarea polygons."""
    return bounding_box(subarea_polygons(read_table(spark, data_dir, "marine_areas"), subareas))


def cells_east_of_date_line(grid: DataFrame) -> DataFrame:
    """Grid cells with lon_rho > 180, longitude wrapped to -180..180."""
    return grid.filter(F.col("lon_rho") > 180).select(
        "xi_rho", "eta_rho", (F.col("lon_rho") - 360).alias("lon"), F.col("lat_rho").alias("lat"))


def within_bbox(cells: DataFrame, bbox: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Rows inside a one-row bounding box (inclusive).  The box reaches
    the rows as a scalar subquery, evaluated once."""
    b = bbox.select(F.struct("minlon", "maxlon", "minlat", "maxlat")).scalar()
    return cells.filter(F.col(lon).between(b["minlon"], b["maxlon"])
                        & F.col(lat).between(b["minlat"], b["maxlat"]))


def grid_bbox_cells(spark: SparkSession, data_dir: str, subareas: list[str] | None = None) -> DataFrame:
    """Cells east of the date line, inside the subareas' bounding box."""
    cells = cells_east_of_date_line(read_table(spark, data_dir, "rho_grid"))
    return within_bbox(cells, polygon_bbox(spark, data_dir, subareas))


def grid_points(grid: DataFrame) -> DataFrame:
    """Every grid cell as a point with wrapped longitude."""
    return grid.select("xi_rho", "eta_rho", wrap_lon_180("lon_rho").alias("longitude"),
                       F.col("lat_rho").alias("latitude"))


def grid_polygon_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = grid_points(read_table(spark, data_dir, "rho_grid"))
    areas = read_table(spark, data_dir, "marine_areas")
    index = polygon_cell_index(areas, "area_id", AREA_ATTRIBUTES)
    return with_containing_polygons(grid, "longitude", "latitude", index)


def point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatial left join of grid cells to every containing polygon."""
    m = grid_polygon_matches(spark, data_dir)
    return m.select("xi_rho", "eta_rho", "longitude", "latitude",
                    F.explode_outer("matches").alias("m")).select(
        "xi_rho", "eta_rho", "longitude", "latitude", F.col("m.area_id").alias("area_id"))


def point_in_polygon_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells with the attributes of each containing polygon."""
    m = grid_polygon_matches(spark, data_dir)
    return m.select("xi_rho", "eta_rho", "longitude", "latitude", F.explode("matches").alias("m")).select(
        "xi_rho", "eta_rho", "longitude", "latitude", F.col("m.area_id").alias("area_id"),
        *[F.col(f"m.{c}").alias(c) for c in AREA_ATTRIBUTES])


def bilinear_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth of each grid cell from the bathymetry raster."""
    grid = grid_points(read_table(spark, data_dir, "rho_grid"))
    bathy = read_table(spark, data_dir, "bathymetry")
    return with_bilinear_depth(grid, "longitude", "latitude", bathy).select(
        "xi_rho", "eta_rho", "longitude", "latitude", "depth_raw", "depth")
