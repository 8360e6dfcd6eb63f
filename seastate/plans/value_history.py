"""Every value the subregion service gave for a day, with the time it was current.

Revised values replace earlier ones in the daily table.  The history keeps them
all, so that a figure can be drawn again as it was published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.plans import feed
from seastate.session import run_dir
from seastate.sources.sinks import read_back
from seastate.sources.tables import read_table

COLUMNS = ["ecosystem_sub", "date", "version", "meansst", "valid_from", "valid_to"]


def versions(records: DataFrame) -> DataFrame:
    """One row per run of successive equal values of a (subregion, day), missing ones equal too.

    Of pages fetched at the same time the one with the largest id counts, as in
    the daily table.  A window holds the fetches of one day of one subregion.
    """
    fetched = (records.groupBy("ecosystem_sub", "date", "fetched_at")
               .agg(F.max_by(F.struct("meansst"), F.struct("page_id", "position")).alias("value"))
               .select("ecosystem_sub", "date", "fetched_at", "value.meansst", F.col("value").alias("value")))
    by_fetch = Window.partitionBy("ecosystem_sub", "date").orderBy("fetched_at")
    by_start = Window.partitionBy("ecosystem_sub", "date").orderBy("valid_from")
    # The value is wrapped, so a missing one differs from there being none before.
    begun = fetched.withColumn("before", F.lag("value").over(by_fetch)).filter(~F.col("value").eqNullSafe(F.col("before")))
    return begun.withColumnRenamed("fetched_at", "valid_from").select(
        "ecosystem_sub", "date", F.row_number().over(by_start).cast("int").alias("version"), "meansst", "valid_from",
        F.lead("valid_from").over(by_start).alias("valid_to"))


def apply_to_history(spark: SparkSession, pages: DataFrame, table_dir: str) -> str:
    """Apply new pages to the daily table and its history; returns the history's path.

    The history of every partition with new records is rebuilt from all its
    records, so late pages take their place in it and a repeated run changes nothing.
    """
    path = f"{table_dir}/history"
    feed.apply_feed_pages(spark, pages, table_dir, derived={path: versions})
    return path


def values_as_of(history: DataFrame, when: dt.datetime) -> DataFrame:
    """The daily values as they stood at a time: (ecosystem_sub, date, meansst)."""
    current = (F.col("valid_from") <= F.lit(when)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(when)))
    return history.filter(current).select("ecosystem_sub", "date", "meansst")


def sst_value_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """History of every daily subregion value over all landed pages."""
    path = apply_to_history(spark, read_table(spark, data_dir, "sst_feed_pages"), table_dir or run_dir(spark, "value_history"))
    return read_back(spark, path, COLUMNS)
