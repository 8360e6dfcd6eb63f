"""Marine heatwave jobs on the subregion service feed and on every
regional / statistical-area series of the regional daily table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.functions.dates import DECEMBER, season_year
from seastate.operators import heatwave as hw
from seastate.plans import bottom, feed, regional_sst
from seastate.plans.grids import BERING_SUBAREAS
from seastate.session import run_dir
from seastate.sources.sinks import read_back, write_table
from seastate.sources.tables import read_table

BASELINE = ("1985-12-01", "2015-11-30")
REPORT_WINDOW = ("2019-12-01", "2020-11-30")
CATEGORY_COLUMNS = ["region", "t", "temp", "seas", "thresh", "diff", "thresh_2x", "thresh_3x", "thresh_4x",
                    "year", "category"]
REPORT_COLUMNS = ["region", "t", "temp", "seas", "thresh", "thresh_2x", "thresh_3x", "thresh_4x", "category", "event_no"]
EVENT_COLUMNS = ["region", "event_no", "date_start", "date_end", "duration", "intensity_max", "intensity_mean"]
# Figure captions placed at the series maximum and at 95% of it, on 5 December 2019.
CAPTIONS = [("2020 Northern Bering Sea Heatwaves", 1.0), ("2020 Southeastern Bering Sea Heatwaves", 0.95)]
CAPTION_DAY = _dt.date(2019, 12, 5)


def feed_series(daily: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """(region, date, temp) of the chosen subregions of the daily feed table."""
    return daily.filter(F.col("ecosystem_sub").isin(regions or BERING_SUBAREAS)).select(
        F.col("ecosystem_sub").alias("region"), "date", F.col("meansst").alias("temp"))


class Heatwaves:
    """Climatology, day rows, events and categories of a set of series.

    ``daily`` has columns (region, date, temp), at most one row per
    region and day.  The pieces are built lazily from each other; the
    day rows are shared by events and categories.  ``hashed`` says that
    the rows are hashed by region already.
    """

    def __init__(self, daily: DataFrame, baseline: tuple[str, str] = BASELINE, hashed: bool = False):
        self.daily = daily
        # Day rows need a date, and events a region: with the same rows here, one shuffle can serve all three.
        placed = daily.filter(F.col("date").isNotNull() & F.col("region").isNotNull())
        self.clim = hw.climatology(placed, "region", "date", "temp", *baseline, hashed=hashed)
        if hashed:
            # A small shuffle of its own lets events and categories share one computation.
            self.clim = self.clim.hint("rebalance", "region")
        self.days = hw.with_climatology(hw.complete_series(daily, "region", "date", "temp"), self.clim, "region")

    def events(self) -> DataFrame:
        return hw.events(self.days, "region").select(*EVENT_COLUMNS)

    def categories(self) -> DataFrame:
        return hw.categories(self.days).select(*CATEGORY_COLUMNS)


def _feed_heatwaves(spark: SparkSession, data_dir: str, regions: list[str] | None = None) -> Heatwaves:
    return Heatwaves(feed_series(feed.load_daily(spark, data_dir), regions))


def heatwave_climatology(spark: SparkSession, data_dir: str, regions: list[str] | None = None) -> DataFrame:
    """Seasonal mean and 90th-percentile threshold per subregion, written."""
    clim = _feed_heatwaves(spark, data_dir, regions).clim
    path = run_dir(spark, "heatwave_climatology")
    write_table(clim, path)
    return read_back(spark, path, ["region", "doy", "seas", "thresh"])


def heatwave_events(spark: SparkSession, data_dir: str, regions: list[str] | None = None) -> DataFrame:
    """Marine heatwave events per subregion, written."""
    ev = _feed_heatwaves(spark, data_dir, regions).events()
    path = run_dir(spark, "heatwave_events")
    write_table(ev, path)
    return read_back(spark, path, EVENT_COLUMNS)


def heatwave_daily_categories(spark: SparkSession, data_dir: str, regions: list[str] | None = None) -> DataFrame:
    """Daily category thresholds and the category reached."""
    return _feed_heatwaves(spark, data_dir, regions).categories()


def category_days(cats: DataFrame) -> DataFrame:
    """Days per category, region and December-November season."""
    return (cats.filter(F.col("category").isNotNull())
            .groupBy("region", season_year("t", DECEMBER).alias("season_year"), "category")
            .agg(F.count(F.lit(1)).alias("days")))


def heatwave_category_days(spark: SparkSession, data_dir: str, regions: list[str] | None = None) -> DataFrame:
    """Days per heatwave category, subregion and season."""
    return category_days(_feed_heatwaves(spark, data_dir, regions).categories())


def caption_anchors_of(cats: DataFrame) -> DataFrame:
    """Caption rows at the maximum temperature and 95% of it."""
    spark = cats.sparkSession
    labels = spark.createDataFrame([(name, CAPTION_DAY, factor) for name, factor in CAPTIONS],
                                   "region string, t date, factor double")
    m = cats.select(F.max("temp")).scalar()
    return labels.select("region", "t", (m * F.col("factor")).alias("temp"))


def caption_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label positions of the heatwave figure."""
    return caption_anchors_of(_feed_heatwaves(spark, data_dir).categories())


def with_event_no(cats: DataFrame, ev: DataFrame) -> DataFrame:
    """Attach the number and first day of the event containing each day (null if none)."""
    return hw.with_event(cats, ev, "region").drop("date_end")


def season_report(days: DataFrame, ev: DataFrame, window: tuple[str, str] = REPORT_WINDOW) -> DataFrame:
    """Category thresholds, category and event number of each day of the window."""
    inside = days.filter(F.col("t").between(*[F.lit(d).cast("date") for d in window]))
    return with_event_no(hw.categories(inside), ev).select(*REPORT_COLUMNS)


def season_report_job(spark: SparkSession, data_dir: str, out_dir: str,
                      window: tuple[str, str] = REPORT_WINDOW) -> dict[str, str]:
    """Service pages to the heatwave season report, every table written.

    The daily subregion table is upserted from the pages (invalid records
    are quarantined there); climatology and events are written, then the
    report is computed from the written tables.
    """
    paths = {k: f"{out_dir}/{k}" for k in ("feed", "climatology", "events", "report")}
    fp = feed.apply_feed_pages(spark, read_table(spark, data_dir, "sst_feed_pages"), paths["feed"])
    series = feed_series(spark.read.parquet(fp["daily"]))
    waves = Heatwaves(series)
    write_table(waves.clim, paths["climatology"])
    clim = spark.read.parquet(paths["climatology"])
    days = hw.with_climatology(hw.complete_series(series, "region", "date", "temp"), clim, "region")
    write_table(hw.events(days, "region").select(*EVENT_COLUMNS), paths["events"])
    ev = spark.read.parquet(paths["events"])
    write_table(season_report(days, ev, window), paths["report"])
    return paths


def heatwave_season_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """December 2019 - November 2020 heatwave report of the Bering Sea subregions."""
    paths = season_report_job(spark, data_dir, out_dir or run_dir(spark, "heatwave_report"))
    return read_back(spark, paths["report"], REPORT_COLUMNS)


def event_categories(cats: DataFrame, ev: DataFrame) -> DataFrame:
    """Per event: the highest category reached on any of its days and the
    number of days in each category (bridged gap days count as none)."""
    days = hw.event_days(ev, "region").join(cats.select("region", "t", "category"), ["region", "t"], "left")
    rank = F.array_position(F.array(*[F.lit(c) for c in hw.CATEGORY_NAMES]), F.col("category"))
    peak = F.max(F.when(rank > 0, rank))
    names = F.array(*[F.lit(c) for c in hw.CATEGORY_NAMES])
    counts = [F.count_if(F.col("category") == c).alias(f"{c.lower()}_days") for c in hw.CATEGORY_NAMES]
    out = days.groupBy("region", "event_no").agg(
        F.min("t").alias("date_start"), F.max("t").alias("date_end"), peak.alias("_peak"), *counts)
    return out.select("region", "event_no", "date_start", "date_end",
                      F.when(F.col("_peak").isNotNull(), F.element_at(names, F.col("_peak").cast("int")))
                       .alias("peak_category"),
                      *[f"{c.lower()}_days" for c in hw.CATEGORY_NAMES])


def heatwave_event_categories(spark: SparkSession, data_dir: str, regions: list[str] | None = None) -> DataFrame:
    """Peak category and days per category of every heatwave event."""
    waves = _feed_heatwaves(spark, data_dir, regions)
    return event_categories(waves.categories(), waves.events())


def heatwave_event_metrics(spark: SparkSession, data_dir: str, regions: list[str] | None = None) -> DataFrame:
    """Peak day, cumulative and threshold-relative intensities, and onset
    and decline rates of every heatwave event of the subregions."""
    waves = _feed_heatwaves(spark, data_dir, regions)
    return hw.event_metrics(waves.days, hw.events(waves.days, "region"), "region")


# ---------------------------------------------------------------- all areas

def area_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(region, date, temp) of every series of the clean regional table.

    Rows are hashed by series before copies are removed; all later work on a
    series finds its rows together.
    """
    landed = regional_sst.accepted_rows(read_table(spark, data_dir, "sst_region_daily"))
    return landed.repartition("esr_region").distinct().select(
        F.col("esr_region").alias("region"), F.col("read_date").alias("date"), F.col("meansst").alias("temp"))


def approx_threshold_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal mean and threshold of every regional series at once.

    A series' baseline is small enough for exact percentiles, so none is estimated.
    """
    clim = hw.climatology(area_series(spark, data_dir), "region", "date", "temp", *BASELINE)
    return clim.select(F.col("region").alias("esr_region"), "doy", "seas", "thresh")


def with_area_event(days: DataFrame, ev: DataFrame) -> DataFrame:
    """As :func:`with_event_no`, for series that days and events both come from.

    Rows without a region have no events and stay out of the join.  Both of its
    sides then need the same rows of the series, which are shuffled once.
    """
    named = with_event_no(days.filter(F.col("region").isNotNull()), ev)
    return named.unionByName(days.filter(F.col("region").isNull()), allowMissingColumns=True)


def season_heatwave_days(days: DataFrame, ev: DataFrame) -> DataFrame:
    """Events started and days inside events per region and season.

    Events are numbered in the order of their first days, so those that start
    in one season have successive numbers.
    """
    started = F.when(F.col("t") == F.col("date_start"), F.col("event_no"))
    return (with_area_event(days.select("region", "t"), ev)
            .groupBy(F.col("region").alias("esr_region"), season_year("t", DECEMBER).alias("season_year"))
            .agg(F.coalesce(F.max(started) - F.min(started) + 1, F.lit(0)).cast("long").alias("events"),
                 F.count("event_no").alias("heatwave_days")))


def area_heatwave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwave events and days per season for every regional series."""
    waves = Heatwaves(area_series(spark, data_dir), hashed=True)
    return season_heatwave_days(waves.days, hw.events(waves.days, "region"))


def extent(cats: DataFrame, ev: DataFrame) -> DataFrame:
    """Series with a temperature, and how many of them are in a heatwave, per
    day for statistical areas and for large regions."""
    kind = F.when(F.startswith("region", F.lit("STAT ")), "area").otherwise("region")
    inside = F.col("event_no").isNotNull()
    strong = inside & F.col("category").isin(hw.CATEGORY_NAMES[1:])
    daily = (with_area_event(cats, ev).filter(F.col("temp").isNotNull())
             .groupBy(F.col("t").alias("date"), kind.alias("area_type"))
             .agg(F.count("*").alias("series"), F.count_if(inside).alias("in_heatwave"), F.count_if(strong).alias("strong")))
    return daily.withColumn("share", F.col("in_heatwave") / F.col("series"))


def heatwave_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of statistical areas and of large regions in a heatwave on each day."""
    waves = Heatwaves(area_series(spark, data_dir), hashed=True)
    return extent(waves.categories(), waves.events())


def bottom_response(ev: DataFrame, weekly: DataFrame, baseline: tuple[str, str] = BASELINE) -> DataFrame:
    """Mean bottom-temperature anomaly of the weeks inside each surface event.

    ``weekly`` has (region, t, meanbt); a week's anomaly is against the
    baseline mean of its region and calendar month.
    """
    weeks = weekly.filter(F.col("meanbt").isNotNull()).withColumn("month", F.month("t"))
    usual = (weeks.filter(F.col("t").between(*[F.lit(d).cast("date") for d in baseline]))
             .groupBy("region", "month").agg(F.avg("meanbt").alias("usual")))
    anomalies = weeks.join(usual, ["region", "month"]).select("region", "t", (F.col("meanbt") - F.col("usual")).alias("anomaly"))
    within = (hw.event_days(ev, "region").join(anomalies, ["region", "t"]).groupBy("region", "event_no")
              .agg(F.count("*").alias("weeks"), F.avg("anomaly").alias("bottom_anomaly")))
    return ev.join(within, ["region", "event_no"], "left").select(
        "region", "event_no", "date_start", "date_end", F.col("intensity_mean").alias("surface_anomaly"),
        F.coalesce("weeks", F.lit(0)).alias("bottom_weeks"), "bottom_anomaly")


def heatwave_bottom_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the surface heatwaves of the two Bering Sea subregions reach the sea floor."""
    weekly = bottom.weekly_bottom_means(spark, data_dir).select(F.col("Ecosystem_sub").alias("region"), F.col("date").alias("t"), "meanbt")
    return bottom_response(_feed_heatwaves(spark, data_dir).events(), weekly)
