"""One row of indicators per Bering Sea subregion and December-November season.

Surface temperature, heatwaves, bottom temperature and chlorophyll are each
summed up on their own; the seasons they know are then matched by a full outer
join.  Each side has one row per subregion and season by then, so a missing or
repeated row of one source changes no other source's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.functions.dates import season_year
from seastate.operators import heatwave as hw
from seastate.plans import bottom, chlorophyll, feed, heatwaves
from seastate.plans.grids import BERING_SUBAREAS
from seastate.session import run_dir
from seastate.sources.sinks import read_back, write_table
from seastate.sources.tables import read_table

KEYS = ["Ecosystem_sub", "season_year"]
COLUMNS = [*KEYS, "sst_days", "mean_sst", "heatwave_days", "bottom_weeks", "mean_bottom", "composites", "mean_chl"]


def per_season(rows: DataFrame, value: str, count: str, mean: str) -> DataFrame:
    """Non-null values and their mean per subregion and season of rows
    (Ecosystem_sub, date, ``value``)."""
    return (rows.filter(F.col("Ecosystem_sub").isin(BERING_SUBAREAS)).groupBy("Ecosystem_sub", season_year("date").alias("season_year"))
            .agg(F.count(value).alias(count), F.avg(value).alias(mean)))


def season_indicators(daily: DataFrame, events: DataFrame, weekly: DataFrame, composites: DataFrame) -> DataFrame:
    """Seasons in which any source has a row, with all sources' indicators.

    ``daily`` has (ecosystem_sub, date, meansst), ``events`` heatwaves per region,
    ``weekly`` bottom means and ``composites`` chlorophyll means.
    """
    surface = per_season(daily.withColumnRenamed("ecosystem_sub", "Ecosystem_sub"), "meansst", "sst_days", "mean_sst")
    hot = (hw.event_days(events, "region").groupBy(F.col("region").alias("Ecosystem_sub"), season_year("t").alias("season_year"))
           .agg(F.count("*").alias("heatwave_days")))
    joined = (surface.join(per_season(weekly, "meanbt", "bottom_weeks", "mean_bottom"), KEYS, "full")
              .join(per_season(composites, "mean_chl", "composites", "mean_chl"), KEYS, "full").join(hot, KEYS, "left"))
    return joined.fillna(0, ["sst_days", "heatwave_days", "bottom_weeks", "composites"]).select(*COLUMNS)


def season_indicator_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seasonal indicators of the two Bering Sea subregions from the raw tables, written."""
    out = out_dir or run_dir(spark, "season_indicators")
    feed.apply_feed_pages(spark, read_table(spark, data_dir, "sst_feed_pages"), f"{out}/feed")
    daily = feed.daily_table(spark, f"{out}/feed")
    events = heatwaves.Heatwaves(heatwaves.feed_series(daily)).events()
    write_table(season_indicators(daily, events, bottom.weekly_bottom_means(spark, data_dir),
                                  chlorophyll.chlorophyll_ecosystem_series(spark, data_dir)), f"{out}/report")
    return read_back(spark, f"{out}/report", COLUMNS)
