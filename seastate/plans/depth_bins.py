"""SST per subregion and depth bin, as aggregated upstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.functions.dates import utc_date
from seastate.session import run_dir
from seastate.sources.sinks import read_back, write_table
from seastate.sources.tables import read_table

DEPTH_BIN_PATTERN = r"^(.*) \((0-50m|51-200m)\)$"
COLUMNS = ["eco2", "date", "ecosystem_sub", "depth_bin", "sst"]


def clean_depth_bins(raw: DataFrame) -> DataFrame:
    """One row per (eco2, day): the row with the latest READ_DATE, then the
    larger SST, nulls last.  Exact copies cannot change a max, so no
    separate de-duplication is needed."""
    rank = F.struct(F.col("READ_DATE"), F.col("SST").isNotNull(), F.col("SST"))
    won = (raw.withColumn("date", utc_date("READ_DATE"))
              .groupBy("eco2", "date").agg(F.max(rank).alias("w")))
    matched = F.col("eco2").rlike(DEPTH_BIN_PATTERN)
    return won.select(
        "eco2", "date",
        F.when(matched, F.regexp_extract("eco2", DEPTH_BIN_PATTERN, 1)).alias("ecosystem_sub"),
        F.when(matched, F.regexp_extract("eco2", DEPTH_BIN_PATTERN, 2)).alias("depth_bin"),
        F.col("w.SST").alias("sst"))


def load_depth_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_depth_bins(read_table(spark, data_dir, "sst_depth_bins"))


def depth_bin_sst_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean daily table of SST by subregion and depth bin, written."""
    out = out_dir or run_dir(spark, "depth_bin_sst")
    write_table(load_depth_bins(spark, data_dir), out)
    return read_back(spark, out, COLUMNS)
