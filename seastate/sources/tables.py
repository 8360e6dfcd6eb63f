"""Explicit schemas and readers of the landed input tables.

Each table lives in ``<data_dir>/<name>.parquet``.  Reading with a
declared schema keeps every job independent of schema inference and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

SCHEMAS: dict[str, T.StructType] = {
    # Regional daily SST rows as landed from the CSV service (upper-case names).
    "sst_region_daily": T.StructType([
        T.StructField("READ_DATE", T.StringType()),
        T.StructField("JULIAN", T.StringType()),
        T.StructField("ESR_REGION", T.StringType()),
        T.StructField("YEAR", T.IntegerType()),
        T.StructField("MEANSST", T.DoubleType()),
    ]),
    # Raw JSON pages of the subregion SST service.
    "sst_feed_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("request", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    # SST per subregion and depth bin, aggregated upstream.
    "sst_depth_bins": T.StructType([
        T.StructField("READ_DATE", T.TimestampType()),
        T.StructField("SST", T.DoubleType()),
        T.StructField("eco2", T.StringType()),
    ]),
    # Long form of the bottom-temperature cube of the ocean model.
    "bottom_temp_cube": T.StructType([
        T.StructField("xi_rho", T.IntegerType()),
        T.StructField("eta_rho", T.IntegerType()),
        T.StructField("ocean_time", T.DoubleType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("run", T.StringType()),
    ]),
    # Model grid cells; lon_rho in 0..360.
    "rho_grid": T.StructType([
        T.StructField("xi_rho", T.IntegerType()),
        T.StructField("eta_rho", T.IntegerType()),
        T.StructField("lat_rho", T.DoubleType()),
        T.StructField("lon_rho", T.DoubleType()),
    ]),
    # Polygons of four layers; rings = outer ring then holes.
    "marine_areas": T.StructType([
        T.StructField("area_id", T.LongType()),
        T.StructField("Ecosystem_Area", T.StringType()),
        T.StructField("Ecosystem_Subarea", T.StringType()),
        T.StructField("NMFS_REP_AREA", T.StringType()),
        T.StructField("STAT_AREA", T.StringType()),
        T.StructField("WATERS_COD", T.StringType()),
        T.StructField("BSIERP_Region_Name", T.StringType()),
        T.StructField("BSIERP_ID", T.StringType()),
        T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
    ]),
    # Sea-floor elevation nodes on a 0.1 degree grid in two boxes.
    "bathymetry": T.StructType([
        T.StructField("box", T.StringType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("j", T.IntegerType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]),
    # 8-day chlorophyll composites, long form of yearly hemisphere files.
    "chlorophyll_cube": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("time", T.LongType()),
        T.StructField("chlorophyll", T.DoubleType()),
    ]),
    # Gridded daily SST anomaly.
    "sst_anomaly_grid": T.StructType([
        T.StructField("time", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("sstAnom", T.DoubleType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
