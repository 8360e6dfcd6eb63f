"""Regional daily SST: ingest, quality, calendars, baselines and overlays.

The landed rows carry upper-case names, dates as ``MM/dd/yyyy`` text, a
day-of-year string, a region code, the supplied calendar year and the
daily mean SST.  ``clean_rows`` is the validated, de-duplicated daily
table every other job here starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.functions.aggregates import windowed_strict_mean
from seastate.functions.dates import DECEMBER, overlay_date, parse_mdy_strict, season_day, season_year
from seastate.functions.labels import region_label, region_sort_key
from seastate.operators.ordering import with_position
from seastate.session import run_dir
from seastate.sources.csv_files import csv_folder
from seastate.sources.sinks import read_back, write_table
from seastate.sources.tables import SCHEMAS, read_table

CLEAN_COLUMNS = ["esr_region", "read_date", "julian", "year", "meansst"]


def lower_names(df: DataFrame) -> DataFrame:
    """Column names in lower case (names are matched case-insensitively)."""
    return df.toDF(*[c.lower() for c in df.columns])


def parsed_rows(raw: DataFrame) -> DataFrame:
    """Landed rows with normalised names and types; ``read_date`` is null
    when READ_DATE does not parse and ``reject_reason`` says why."""
    df = lower_names(raw)
    return df.select(
        F.col("esr_region"),
        parse_mdy_strict("read_date").alias("read_date"),
        F.col("julian").try_cast("double").alias("julian"),
        F.col("year").cast("int").alias("year"),
        F.col("meansst").cast("double").alias("meansst"),
        F.col("read_date").alias("read_date_text"),
        F.col("julian").alias("julian_text"),
    ).withColumn(
        "reject_reason",
        F.when(F.col("read_date_text").isNull() | (F.trim("read_date_text") == ""), F.lit("empty READ_DATE"))
         .when(F.col("read_date").isNull(), F.lit("READ_DATE is not MM/dd/yyyy")),
    )


def clean_rows(raw: DataFrame) -> DataFrame:
    """Accepted rows, each distinct landed row once."""
    return (parsed_rows(raw)
            .filter(F.col("reject_reason").isNull())
            .select(*CLEAN_COLUMNS)
            .distinct())


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Accepted rows with repeats kept, for aggregates that repeats cannot
    change (max, distinct values) and so need no de-duplication shuffle."""
    return parsed_rows(raw).filter(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(read_table(spark, data_dir, "sst_region_daily"))


# ---------------------------------------------------------------- ingest job

def ingest_regional_sst(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Validate and normalise landed rows and write three tables:

    * ``clean``: the daily table, partitioned by the supplied year;
    * ``quarantine``: rejected rows as landed, with the reason;
    * ``report``: one row with the counts read, rejected and collapsed.

    Rerunning on the same input rewrites the same tables.
    """
    parsed = parsed_rows(raw)
    paths = {k: f"{out_dir}/{k}" for k in ("clean", "quarantine", "report")}
    clean = parsed.filter(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS).distinct()
    write_table(clean, paths["clean"], partition_by=["year"])
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
        F.col("read_date_text").alias("READ_DATE"), F.col("julian_text").alias("JULIAN"),
        F.col("esr_region").alias("ESR_REGION"), F.col("year").alias("YEAR"),
        F.col("meansst").alias("MEANSST"), "reject_reason")
    write_table(rejected, paths["quarantine"])
    # Counts come from the written tables (Parquet footers), not from a rescan.
    n_read = raw.count()
    n_rejected = spark.read.parquet(paths["quarantine"]).count()
    n_clean = spark.read.parquet(paths["clean"]).count()
    report = spark.createDataFrame(
        [(n_read, n_rejected, n_read - n_rejected - n_clean, n_clean)],
        "rows_read long, rows_rejected long, rows_collapsed long, rows_written long")
    write_table(report.coalesce(1), paths["report"])
    return paths


def regional_sst_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean daily regional SST table, written and read back."""
    out = out_dir or run_dir(spark, "regional_sst_ingest")
    paths = ingest_regional_sst(spark, read_table(spark, data_dir, "sst_region_daily"), out)
    return read_back(spark, paths["clean"], CLEAN_COLUMNS)


def ingest_regional_csv(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load every CSV file of a landing folder into the clean daily table.

    Files may order their columns differently.  Region codes stay character for
    character, an empty one stays empty.  Quarantine and report are written
    as by :func:`ingest_regional_sst`; repeats count once across all files.
    """
    with csv_folder(spark, folder, SCHEMAS["sst_region_daily"].names) as rows:
        text = lambda name: F.coalesce(name, F.lit("")).alias(name)
        landed = rows.select(text("READ_DATE"), text("JULIAN"), text("ESR_REGION"),
                             F.col("YEAR").try_cast("int").alias("YEAR"), F.col("MEANSST").try_cast("double").alias("MEANSST"))
        paths = ingest_regional_sst(spark, landed, out_dir)
    return read_back(spark, paths["clean"], CLEAN_COLUMNS)


# ---------------------------------------------------------------- quality

def regional_sst_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness and cleanliness of each landed regional series.

    Two aggregations: the first collapses identical rows (with map-side
    combine) and counts their copies, the second summarises per region.
    """
    raw = lower_names(read_table(spark, data_dir, "sst_region_daily"))
    cols = ["read_date", "julian", "esr_region", "year", "meansst"]
    distinct_rows = (raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
                     .withColumn("parsed", parse_mdy_strict("read_date")))
    accepted = F.col("parsed").isNotNull()
    g = distinct_rows.groupBy("esr_region").agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
        F.coalesce(F.sum(F.when(~accepted, F.col("copies"))), F.lit(0)).alias("bad_dates"),
        F.count_if(accepted & F.col("meansst").isNull()).alias("null_values"),
        F.min("parsed").alias("first_date"),
        F.max("parsed").alias("last_date"),
        F.count_if(accepted).alias("accepted_days"),
    )
    return g.select(
        "esr_region",
        F.col("rows").cast("long").alias("rows"),
        F.col("repeated").cast("long").alias("repeated"),
        F.col("bad_dates").cast("long").alias("bad_dates"),
        F.col("null_values").cast("long").alias("null_values"),
        "first_date", "last_date",
        F.when(F.col("first_date").isNotNull(),
               F.datediff("last_date", "first_date") + 1 - F.col("accepted_days"))
         .cast("long").alias("missing_days"),
    )


# ---------------------------------------------------------------- calendars

def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season year, overlay date and season day under the December and the
    September season rules."""
    d = load_clean(spark, data_dir)
    return d.select(
        "esr_region", "read_date",
        season_year("read_date", DECEMBER).alias("season_year_dec"),
        overlay_date("read_date", DECEMBER).alias("overlay_dec"),
        season_day("read_date", DECEMBER).alias("season_day_dec"),
        season_year("read_date", 9).alias("season_year_sep"),
        overlay_date("read_date", 9).alias("overlay_sep"),
        season_day("read_date", 9).alias("season_day_sep"),
    )


def current_and_last_year(clean: DataFrame) -> DataFrame:
    """One row: current (max supplied calendar year), last and max date."""
    return clean.agg(F.max("year").alias("current_year"), F.max("read_date").alias("max_date")).select(
        F.col("current_year").cast("int"),
        (F.col("current_year") - 1).cast("int").alias("last_year"),
        "max_date",
    )


def current_last_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and previous year that every overlay labels its lines by."""
    return current_and_last_year(accepted_rows(read_table(spark, data_dir, "sst_region_daily")))


def baseline_means(clean: DataFrame, first_year: int = 2003, last_year: int = 2012,
                   region_col: str = "esr_region", date_col: str = "read_date",
                   value_col: str = "meansst", year_col: str = "year") -> DataFrame:
    """Mean of non-null values per region and overlay day (December rule)
    over rows whose calendar year lies in the span."""
    return (clean.filter(F.col(year_col).between(first_year, last_year))
            .groupBy(F.col(region_col), overlay_date(date_col, DECEMBER).alias("overlay_date"))
            .agg(F.avg(value_col).alias("baseline_mean"), F.count(value_col).alias("values")))


def baseline_curve(spark: SparkSession, data_dir: str, first_year: int = 2003, last_year: int = 2012) -> DataFrame:
    """Baseline mean SST per region and overlay day over calendar years."""
    return baseline_means(load_clean(spark, data_dir), first_year, last_year)


def region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, sort key and display position of every region code."""
    codes = accepted_rows(read_table(spark, data_dir, "sst_region_daily")).select("esr_region").distinct()
    keyed = codes.select("esr_region", region_label("esr_region").alias("label"),
                         region_sort_key("esr_region").alias("sort_key"))
    # One row per series: the number of codes grows with the data, so the
    # positions are numbered without gathering all codes into one task.
    numbered = with_position(keyed, ["sort_key", "esr_region"], "position")
    return numbered.withColumn("position", F.col("position").cast("int"))


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 3-, 5- and 7-row rolling means per region in date order."""
    d = load_clean(spark, data_dir)
    base = Window.partitionBy("esr_region").orderBy("read_date")
    cols = [windowed_strict_mean("meansst", base.rowsBetween(-h, h), 2 * h + 1).alias(f"meansst{2 * h + 1}")
            for h in (1, 2, 3)]
    return d.select("esr_region", "read_date", "meansst", *cols)


def daily_baseline_anomaly(spark: SparkSession, data_dir: str, first_year: int = 2003,
                           last_year: int = 2012) -> DataFrame:
    """Each day's SST against the baseline mean of the same overlay day."""
    d = load_clean(spark, data_dir)
    base = baseline_means(d, first_year, last_year).select("esr_region", "overlay_date", "baseline_mean")
    days = d.select("esr_region", "read_date", "meansst",
                    season_year("read_date", DECEMBER).alias("season_year"),
                    overlay_date("read_date", DECEMBER).alias("overlay_date"))
    j = days.join(base, ["esr_region", "overlay_date"], "left")
    return j.select("esr_region", "read_date", "season_year", "overlay_date", "meansst", "baseline_mean",
                    (F.col("meansst") - F.col("baseline_mean")).alias("anomaly"))


# ---------------------------------------------------------------- long-term trend

# A season counts towards the trend only with at least this many days of data.
MIN_SEASON_DAYS = 300


def season_means(clean: DataFrame) -> DataFrame:
    """Mean SST and number of valued days per region and December-November season."""
    return clean.groupBy("esr_region", season_year("read_date", DECEMBER).alias("season_year")).agg(
        F.avg("meansst").alias("mean_sst"), F.count("meansst").alias("days"))


def with_decadal_trend(seasons: DataFrame, min_days: int = MIN_SEASON_DAYS) -> DataFrame:
    """Add ``trend_per_decade``: least-squares slope of the seasonal mean on
    the season year, times ten, over the region's seasons with at least
    ``min_days`` valued days (null with fewer than two such seasons).  The
    window holds one row per season of one region."""
    full = F.col("days") >= min_days
    by_region = Window.partitionBy("esr_region")
    slope = F.regr_slope(F.when(full, F.col("mean_sst")), F.when(full, F.col("season_year").cast("double")))
    return seasons.withColumn("trend_per_decade", slope.over(by_region) * 10)


def regional_annual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal mean SST per regional series with its long-term trend."""
    t = with_decadal_trend(season_means(load_clean(spark, data_dir)))
    return t.select("esr_region", F.col("season_year").cast("int"), "mean_sst",
                    F.col("days").cast("long"), "trend_per_decade")


def season_to_date(clean: DataFrame) -> DataFrame:
    """Each December-November season's mean up to the season day that the region
    has reached now, ranked from the warmest; equal means share a rank."""
    region = Window.partitionBy("esr_region")
    latest = F.max("read_date").over(region)
    days = (clean.filter(F.col("meansst").isNotNull())
            .select("esr_region", "meansst", season_year("read_date").alias("season_year"), season_day("read_date").alias("_day"),
                    season_year(latest).alias("_current"), season_day(latest).alias("cutoff_day"))
            .filter(F.col("_day") <= F.col("cutoff_day")))
    seasons = days.groupBy("esr_region", "season_year", "cutoff_day", "_current").agg(
        F.count("*").alias("days"), F.avg("meansst").alias("mean_sst"))
    # One value per season of a region; means closer than 1e-9 count as equal.
    means = F.collect_list("mean_sst").over(region)
    warmer = F.size(F.filter(means, lambda other: other - F.col("mean_sst") > 1e-9))
    return seasons.select("esr_region", "season_year", "cutoff_day", "days", "mean_sst",
                          (F.col("season_year") == F.col("_current")).alias("is_current"), (warmer + 1).alias("rank"))


def season_to_date_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How warm each region's current season is so far among all its seasons."""
    return season_to_date(load_clean(spark, data_dir))


# Calendar years of the monthly climatology.
MONTHLY_BASELINE = (1986, 2015)


def monthly_anomaly(clean: DataFrame, first_year: int = MONTHLY_BASELINE[0],
                    last_year: int = MONTHLY_BASELINE[1]) -> DataFrame:
    """Monthly mean SST per region against the same month's baseline.

    The baseline is the mean of the finite monthly means of calendar
    years ``first_year``..``last_year`` per region and month.  Both
    aggregates combine map-side and the join pairs one row per region and
    month, so a region holding most of the rows costs no more than others.
    """
    months = clean.groupBy("esr_region", F.year("read_date").alias("year"), F.month("read_date").alias("month")) \
        .agg(F.avg("meansst").alias("mean_sst"), F.count("meansst").alias("days"))
    finite = F.col("mean_sst").isNotNull() & ~F.isnan("mean_sst")
    base = (months.filter(F.col("year").between(first_year, last_year) & finite)
            .groupBy("esr_region", "month")
            .agg(F.avg("mean_sst").alias("baseline_sst"), F.count(F.lit(1)).alias("baseline_years")))
    b = base.select(F.col("esr_region").alias("_region"), F.col("month").alias("_month"),
                    "baseline_sst", "baseline_years")
    # A null region code is a series of its own: null-safe keys.
    j = months.join(b, months["esr_region"].eqNullSafe(b["_region"]) & (months["month"] == b["_month"]), "left")
    return j.select("esr_region", F.col("year").cast("int"), F.col("month").cast("int"), "mean_sst",
                    F.col("days").cast("long"), "baseline_sst",
                    F.coalesce("baseline_years", F.lit(0)).cast("long").alias("baseline_years"),
                    (F.col("mean_sst") - F.col("baseline_sst")).alias("anomaly"))


def monthly_sst_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean SST per regional series against its 1986-2015 mean."""
    return monthly_anomaly(load_clean(spark, data_dir))


# ---------------------------------------------------------------- overlay

def overlay_series(daily: DataFrame, regions: list[str], first_year: int, last_year: int,
                   region_col: str, date_col: str, value_col: str, year_col: str) -> DataFrame:
    """Season overlay lines (older / last / current seasons) plus the
    baseline mean curve, for the selected regions.

    The current year is the largest calendar year over all regions; it
    reaches each row as a scalar subquery, so it is never collected to
    the driver.  Rows whose season lies beyond the current year
    (December of the current year) belong to no line.
    """
    current = daily.select(F.max(year_col)).scalar()
    sel = daily.filter(F.col(region_col).isin(regions))
    lines = (sel.select(region_col, value_col,
                        season_year(date_col, DECEMBER).alias("season_year"),
                        overlay_date(date_col, DECEMBER).alias("overlay_date"))
             .withColumn("current", current)
             .withColumn("series",
                         F.when(F.col("season_year") < F.col("current") - 1, F.lit("older"))
                          .when(F.col("season_year") == F.col("current") - 1, F.lit("last"))
                          .when(F.col("season_year") == F.col("current"), F.lit("current")))
             .filter(F.col("series").isNotNull())
             .select(region_col, "series", F.col("season_year").cast("int"), "overlay_date",
                     F.col(value_col)))
    mean = (baseline_means(sel, first_year, last_year, region_col, date_col, value_col, year_col)
            .select(region_col, F.lit("mean").alias("series"), F.lit(None).cast("int").alias("season_year"),
                    "overlay_date", F.col("baseline_mean").alias(value_col)))
    return lines.unionByName(mean)


def season_overlay(spark: SparkSession, data_dir: str, regions: list[str] | None = None,
                   first_year: int = 2003, last_year: int = 2012) -> DataFrame:
    """Season overlay of daily regional SST with a baseline mean curve."""
    d = load_clean(spark, data_dir)
    o = overlay_series(d, regions or ["NBS", "EBS"], first_year, last_year,
                       "esr_region", "read_date", "meansst", "year")
    return o.select("esr_region", region_label("esr_region").alias("label"), "series", "season_year",
                    "overlay_date", "meansst")


def season_overlay_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Season overlay written as a table for the figure."""
    out = out_dir or run_dir(spark, "season_overlay")
    df = season_overlay(spark, data_dir)
    write_table(df, out)
    return spark.read.parquet(out)
