"""Gridded SST anomaly: a cut for one map, and daily means per ecosystem
subarea from the cells whose centres lie inside it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.operators.spatial import polygon_cell_index, with_containing_polygons
from seastate.session import broadcast_if_small, run_dir
from seastate.sources.sinks import write_table
from seastate.sources.tables import read_table

ECOSYSTEM_ATTRIBUTES = ["Ecosystem_Area", "Ecosystem_Subarea"]
SUBAREA_MEAN_COLUMNS = ["time", "Ecosystem", "Ecosystem_sub", "cells", "valued_cells", "mean_anom",
                        "weighted_anom", "max_anom"]


def anomaly_grid_subset(spark: SparkSession, data_dir: str, instant: str = "2020-06-15T09:00:00+00:00",
                        lat_range: tuple[float, float] = (50.0, 70.0),
                        lon_range: tuple[float, float] = (-174.99, -141.0)) -> DataFrame:
    """Rows at one instant inside a lon/lat box (bounds inclusive); land
    cells keep their null anomaly.  All three predicates reach the
    Parquet scan as pushed filters."""
    ts = _dt.datetime.fromisoformat(instant).astimezone(_dt.timezone.utc)
    g = read_table(spark, data_dir, "sst_anomaly_grid")
    return g.filter(
        (F.col("time") == F.lit(ts))
        & F.col("latitude").between(*lat_range)
        & F.col("longitude").between(*lon_range)
    ).select("time", "latitude", "longitude", "sstAnom")


def cell_subareas(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """(latitude, longitude, Ecosystem, Ecosystem_sub) of every cell centre
    inside an ecosystem-layer polygon; a cell counts once per subarea even
    where polygons of one subarea meet or overlap."""
    eco = areas.filter(F.col("Ecosystem_Area").isNotNull() | F.col("Ecosystem_Subarea").isNotNull())
    index = polygon_cell_index(eco, "area_id", ECOSYSTEM_ATTRIBUTES)
    m = with_containing_polygons(cells, "longitude", "latitude", index)
    return (m.select("latitude", "longitude", F.explode("matches").alias("m"))
            .select("latitude", "longitude", F.col("m.Ecosystem_Area").alias("Ecosystem"),
                    F.col("m.Ecosystem_Subarea").alias("Ecosystem_sub"))
            .distinct())


def subarea_means(grid: DataFrame, members: DataFrame) -> DataFrame:
    """Per time step and subarea: cells, cells with a value, the plain and
    the cos(latitude)-weighted mean anomaly (cell area shrinks with the
    cosine of latitude on a regular lon/lat grid) and the largest anomaly.
    Exact copies of grid rows count once.  Rows are matched to their
    subareas first (map-side when the membership table is broadcast), so
    only cells inside a subarea reach the de-duplication shuffle; the
    aggregates are combined map-side, so a subarea with most of the cells
    is never gathered."""
    rows = grid.select("time", "latitude", "longitude", "sstAnom")
    j = rows.join(members, ["latitude", "longitude"]).distinct()
    w = F.cos(F.radians("latitude"))
    valued = F.col("sstAnom").isNotNull()
    return j.groupBy("time", "Ecosystem", "Ecosystem_sub").agg(
        F.count(F.lit(1)).alias("cells"), F.count("sstAnom").alias("valued_cells"),
        F.avg("sstAnom").alias("mean_anom"),
        (F.sum(F.col("sstAnom") * w) / F.sum(F.when(valued, w))).alias("weighted_anom"),
        F.max("sstAnom").alias("max_anom")).select(*SUBAREA_MEAN_COLUMNS)


def subarea_grid_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean SST anomaly of every ecosystem subarea from the grid.

    The cell membership depends on the grid and the polygons only, not on
    the number of days: it is computed from the distinct cell centres,
    written once, and broadcast to the daily rows after a size check on
    the written table (a shuffled join beyond the limit).
    """
    grid = read_table(spark, data_dir, "sst_anomaly_grid")
    areas = read_table(spark, data_dir, "marine_areas")
    path = run_dir(spark, "grid_subareas")
    write_table(cell_subareas(grid.select("latitude", "longitude").distinct(), areas), path)
    members = broadcast_if_small(spark.read.parquet(path))
    return subarea_means(grid, members)
