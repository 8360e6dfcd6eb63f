"""The daily job of the four-panel figure: every table it draws, from the same data.

New service pages are applied to the daily subregion table.  One snapshot of
that table gives the season overlay, the heatwave report and the captions,
which are published together, so the figure never mixes two days' data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.operators import heatwave as hw
from seastate.plans import feed, heatwaves
from seastate.session import run_dir
from seastate.sources.sinks import staged
from seastate.sources.tables import read_table
from seastate.sources.versions import publish

# The column that holds each table's temperature.
VALUES = {"overlay": "meansst", "heatwaves": "temp", "captions": "temp"}


def update_four_panels(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Apply new pages and publish the figure's tables; one row per table.

    ``data_date`` is the latest day of the daily table, which the figure prints
    as its date.  Without new pages the tables keep their rows; after a stop the
    next run publishes what an undisturbed one would have.
    """
    feed.apply_feed_pages(spark, pages, f"{root}/feed")
    with staged(feed.daily_table(spark, f"{root}/feed"), "four_panel_daily") as daily:
        waves = heatwaves.Heatwaves(heatwaves.feed_series(daily))
        with staged(waves.days, "four_panel_days") as days:
            folder = publish(spark, root, {
                "overlay": feed.season_overlay_of(daily),
                "heatwaves": heatwaves.season_report(days, hw.events(days, "region")),
                "captions": heatwaves.caption_anchors_of(days)})
        latest = daily.agg(F.max("date")).first()[0]
    counts = [spark.read.parquet(f"{folder}/{table}").agg(F.count("*").alias("rows"), F.count(value).alias("values"))
              .select(F.lit(table).alias("table"), "rows", "values", F.lit(latest).cast("date").alias("data_date"))
              for table, value in VALUES.items()]
    return reduce(DataFrame.unionByName, counts)


def four_panel_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the four-panel figure's tables from all landed service pages."""
    return update_four_panels(spark, read_table(spark, data_dir, "sst_feed_pages"), root or run_dir(spark, "four_panel"))
