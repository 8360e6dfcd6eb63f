"""Bottom temperature of the ocean model against surface temperature.

Pipeline (each step is also a query of its own):

1. ``cell_lookup``: model cells of the Bering Sea subareas, with wrapped
   longitude, bilinear depth and the containing subarea polygon;
2. ``clip_cube``: hindcast cube rows of those cells, dated, from 1985 on;
3. ``weekly_means``: strict mean bottom temperature per week and subarea
   over cells 10-200 m deep (unweighted by cell area);
4. ``surface_pairs``: joined with the same-day surface SST of the
   subregion service;
5. ``season_days`` / ``season_metrics``: surface-minus-bottom difference on
   September-August seasons, first cold-surface day and cold-week count.

The lookup is small next to the cube (one row per cell and subarea), so it
is written once and broadcast after a size check; the cube is only ever
scanned with the run and time predicates pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.functions.aggregates import strict_mean
from seastate.functions.dates import SEPTEMBER, ocean_time_date, ocean_time_of
from seastate.operators.spatial import (
    BATHYMETRY_BOXES, bounding_box, polygon_cell_index, with_bilinear_depth, with_containing_polygons)
from seastate.plans import feed
from seastate.plans.depth_bins import load_depth_bins
from seastate.plans.grids import BERING_SUBAREAS, cells_east_of_date_line, subarea_polygons, within_bbox
from seastate.session import BROADCAST_LIMIT_BYTES, estimated_bytes, run_dir
from seastate.sources.sinks import overwrite_partitions, read_back, write_table
from seastate.sources.tables import read_table

HINDCAST = "hindcast"
CLIP_START = "1985-01-01"
SURFACE_END = "2021-12-31"
FIRST_SEASON = 1986

LOOKUP_COLUMNS = ["Ecosystem_Subarea", "lat_rho", "lon_rho", "xi_rho", "eta_rho", "BSIERP_ID", "depth"]
CLIP_COLUMNS = ["xi_rho", "eta_rho", "ocean_time", "date", "temp", "Ecosystem_sub", "lat_rho", "lon_rho",
                "BSIERP_ID", "depth"]
WEEKLY_COLUMNS = ["date", "Ecosystem_sub", "meanbt", "cells"]
PAIR_COLUMNS = ["date", "Ecosystem_sub", "meanbt", "meansst"]
SEASON_COLUMNS = PAIR_COLUMNS + ["diff", "doy", "year", "month", "day", "newdate", "year2", "doy2"]


# ---------------------------------------------------------------- lookup

def cell_lookup(grid: DataFrame, areas: DataFrame, bathy: DataFrame,
                subareas: list[str] | None = None) -> DataFrame:
    """One row per (cell, containing subarea polygon).

    Cells west of the date line in model terms (lon_rho > 180) are kept
    with longitude minus 360, prefiltered by the subareas' bounding box,
    then tested exactly against the subarea polygons.  ``area_id`` names
    the matched polygon so that later steps can tell apart two polygons
    of one subarea.
    """
    polys = subarea_polygons(areas, subareas)
    cells = within_bbox(cells_east_of_date_line(grid), bounding_box(polys))
    west = [b for b in BATHYMETRY_BOXES if b[0] == "west"]
    with_depth = with_bilinear_depth(cells, "lon", "lat", bathy.filter(F.col("box") == "west"), boxes=west)
    index = polygon_cell_index(polys, "area_id", ["Ecosystem_Subarea", "BSIERP_ID"])
    matched = with_containing_polygons(with_depth, "lon", "lat", index)
    return matched.select(
        "xi_rho", "eta_rho", "lat", "lon", "depth", F.explode("matches").alias("m")
    ).select(
        F.col("m.Ecosystem_Subarea").alias("Ecosystem_Subarea"),
        F.col("lat").alias("lat_rho"), F.col("lon").alias("lon_rho"),
        "xi_rho", "eta_rho",
        F.col("m.BSIERP_ID").alias("BSIERP_ID"),
        "depth",
        F.col("m.area_id").alias("area_id"))


def write_lookup(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Build the cell lookup from the raw tables, write it, read it back."""
    lk = cell_lookup(read_table(spark, data_dir, "rho_grid"), read_table(spark, data_dir, "marine_areas"),
                     read_table(spark, data_dir, "bathymetry"))
    write_table(lk, path)
    return spark.read.parquet(path)


def lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_lookup(spark, data_dir, run_dir(spark, "bottom_cell_lookup"))


def bottom_cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-cell lookup of the two Bering Sea subareas, written."""
    return lookup_table(spark, data_dir).select(*LOOKUP_COLUMNS)


def depth_bin_label(subarea: str, depth: str = "depth"):
    """'<subarea> (51-200m)' below 50 m, else '<subarea> (0-50m)'."""
    return F.concat(F.col(subarea), F.when(F.col(depth) < -50, F.lit(" (51-200m)")).otherwise(F.lit(" (0-50m)")))


def depth_bin_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-bin label of every lookup cell 0-200 m deep."""
    lk = lookup_table(spark, data_dir)
    return lk.filter(F.col("depth").between(-200, 0)).select(
        "xi_rho", "eta_rho", "Ecosystem_Subarea", "depth", depth_bin_label("Ecosystem_Subarea").alias("eco2"))


# ---------------------------------------------------------------- clip

def year_windows(years: list[int], start: str | None = CLIP_START) -> list[tuple[str, str]]:
    """Half-open date windows covering the listed calendar years, runs of
    consecutive years merged, none starting before ``start``."""
    windows: list[tuple[str, str]] = []
    for y in sorted(set(years)):
        lo, hi = f"{y}-01-01", f"{y + 1}-01-01"
        if start is not None and hi <= start:
            continue
        lo = max(lo, start) if start is not None else lo
        if windows and windows[-1][1] == lo:
            windows[-1] = (windows[-1][0], hi)
        else:
            windows.append((lo, hi))
    return windows


def clip_cube(cube: DataFrame, lookup: DataFrame, runs: list[str] | None = None,
              start: str | None = CLIP_START, end: str | None = None,
              windows: list[tuple[str, str]] | None = None,
              broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Cube rows of the lookup cells, dated, with ``run`` kept.

    The run list and the time window (or the half-open ``windows``, ISO
    dates) become predicates on the cube scan.  Exact copies in the cube
    are removed after the join (on the clipped rows only), keyed together
    with the matched polygon so that a cell in two polygons still yields
    two rows.
    """
    rows = cube
    if runs is not None:
        rows = rows.filter(F.col("run").isin(runs))
    if start is not None:
        rows = rows.filter(F.col("ocean_time") >= F.lit(ocean_time_of(start)))
    if end is not None:
        rows = rows.filter(F.col("ocean_time") < F.lit(ocean_time_of(end)))
    if windows is not None:
        inside = F.lit(False)
        for lo, hi in windows:
            inside = inside | ((F.col("ocean_time") >= F.lit(ocean_time_of(lo)))
                               & (F.col("ocean_time") < F.lit(ocean_time_of(hi))))
        rows = rows.filter(inside)
    copy_key = ["run", "xi_rho", "eta_rho", "ocean_time", "temp", "area_id"]
    if estimated_bytes(lookup) <= broadcast_limit:
        # Exact copies are removed on numeric columns only (a hash
        # aggregate that also combines copies map-side); the lookup's text
        # attributes join back afterwards, by (cell, polygon), from the
        # same broadcast table.
        cells = F.broadcast(lookup.select("xi_rho", "eta_rho", "area_id"))
        distinct = rows.join(cells, ["xi_rho", "eta_rho"]).select(*copy_key).distinct()
        joined = distinct.join(F.broadcast(lookup), ["xi_rho", "eta_rho", "area_id"])
    else:
        # A lookup beyond the limit: the cube is hashed by cell once; the
        # join with the whole lookup and the copy removal (keyed on the
        # cell and more) both reuse that partitioning.  The lookup holds
        # one row per (cell, polygon), so keeping the first row of each
        # copy key keeps its attributes.
        by_cell = rows.repartition("xi_rho", "eta_rho")
        joined = by_cell.join(lookup, ["xi_rho", "eta_rho"]).dropDuplicates(copy_key)
    return joined.select(
        "run", "xi_rho", "eta_rho", "ocean_time", ocean_time_date("ocean_time").alias("date"), "temp",
        F.col("Ecosystem_Subarea").alias("Ecosystem_sub"), "lat_rho", "lon_rho", "BSIERP_ID", "depth")


def hindcast_clip(spark: SparkSession, data_dir: str, lookup: DataFrame, start: str | None = CLIP_START,
                  end: str | None = None, windows: list[tuple[str, str]] | None = None) -> DataFrame:
    cube = read_table(spark, data_dir, "bottom_temp_cube")
    return clip_cube(cube, lookup, [HINDCAST], start, end, windows).drop("run")


def write_clip(clip: DataFrame, path: str) -> None:
    """Clipped table partitioned by calendar year of the date."""
    with_year = clip.withColumn("year", F.year("date"))
    write_table(with_year, path, partition_by=["year"])


def bottom_cube_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hindcast cube clipped to the lookup cells, written by year."""
    clip = hindcast_clip(spark, data_dir, lookup_table(spark, data_dir))
    path = run_dir(spark, "bottom_cube_clip")
    write_clip(clip, path)
    return read_back(spark, path, CLIP_COLUMNS)


def refresh_clip_years(spark: SparkSession, data_dir: str, lookup: DataFrame, table: str, years: list[int]) -> None:
    """Replace the listed years' partitions of the clipped table.

    One scan of the cube recomputes them all (the years' time ranges are pushed
    into it) and replaces only those partitions; a listed year without rows
    in the lookup's cells gets an empty one.  A stop leaves every partition either old or new, and
    a rerun converges to the same table.
    """
    windows = year_windows(sorted(set(years)))
    if not windows:
        return
    clip = hindcast_clip(spark, data_dir, lookup, start=None, windows=windows).withColumn("year", F.year("date"))
    path = run_dir(spark, "bottom_clip_refresh")
    write_table(clip, path)
    part = spark.read.schema(clip.schema).parquet(path)
    overwrite_partitions(part, table, ["year"])
    present = {r["year"] for r in part.select("year").distinct().collect()}
    held = {r["year"] for r in spark.read.parquet(table).select("year").distinct().collect()}
    for year in sorted((set(years) & held) - present):
        write_table(part.drop("year").limit(0), f"{table}/year={year}")


def hindcast_years(spark: SparkSession, data_dir: str) -> list[int]:
    """Calendar years holding hindcast rows from the clip start on (a few
    dozen values, read from the one-column time axis)."""
    axis = time_axis(read_table(spark, data_dir, "bottom_temp_cube"))
    ys = axis.filter(F.col("date") >= F.lit(CLIP_START).cast("date")).select(F.year("date").alias("y")).distinct()
    return sorted(r["y"] for r in ys.collect())


def bottom_clip_year_refresh(spark: SparkSession, data_dir: str, years: list[int] | None = None,
                             table: str | None = None) -> DataFrame:
    """Re-clip the listed years (default all) into the clipped table."""
    lookup = lookup_table(spark, data_dir)
    listed = years if years is not None else hindcast_years(spark, data_dir)
    if table is None:
        table = run_dir(spark, "bottom_cube_clip")
        write_clip(hindcast_clip(spark, data_dir, lookup), table)
    else:
        refresh_clip_years(spark, data_dir, lookup, table, listed)
    t = spark.read.parquet(table)
    return t.filter(F.col("year").isin(listed)).select("year", *CLIP_COLUMNS)


# ---------------------------------------------------------------- means

def weekly_means(clip: DataFrame, keys: tuple[str, ...] = ("date", "Ecosystem_sub")) -> DataFrame:
    """Strict mean of temp over cells 10-200 m deep, per ``keys``."""
    deep = clip.filter(F.col("depth").between(-200, -10))
    return deep.groupBy(*keys).agg(strict_mean("temp").alias("meanbt"), F.count(F.lit(1)).alias("cells"))


# Bottom water colder than this (degrees C) belongs to the cold pool.
COLD_POOL_MAX_TEMP = 2.0


def cold_pool_extent(clip: DataFrame, max_temp: float = COLD_POOL_MAX_TEMP) -> DataFrame:
    """Per week and subarea, over cells 10-200 m deep: cells with a row,
    cells with a temperature, cells colder than ``max_temp`` and the cold
    share of the cells with a temperature.  A cell inside two polygons of
    one subarea counts once."""
    cells = (clip.filter(F.col("depth").between(-200, -10))
             .select("date", "Ecosystem_sub", "xi_rho", "eta_rho", "temp").distinct())
    g = cells.groupBy("date", "Ecosystem_sub").agg(
        F.count(F.lit(1)).alias("cells"), F.count("temp").alias("cells_with_temp"),
        F.count_if(F.col("temp") < max_temp).alias("cold_cells"))
    return g.select("date", "Ecosystem_sub", "cells", "cells_with_temp", "cold_cells",
                    F.try_divide(F.col("cold_cells"), F.col("cells_with_temp").cast("double")).alias("cold_share"))


def bottom_cold_pool_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cold-pool extent (bottom water below 2 C) per Bering Sea subarea."""
    return cold_pool_extent(hindcast_clip(spark, data_dir, lookup_table(spark, data_dir)))


def weekly_bottom_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean bottom temperature per Bering Sea subarea."""
    clip = hindcast_clip(spark, data_dir, lookup_table(spark, data_dir))
    return weekly_means(clip).select(*WEEKLY_COLUMNS)


def run_bottom_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bottom temperature per run, time step and subarea, written by run."""
    lookup = lookup_table(spark, data_dir).filter(F.col("depth").between(-200, -10))
    clip = clip_cube(read_table(spark, data_dir, "bottom_temp_cube"), lookup, runs=None, start=None)
    means = weekly_means(clip, ("run", "date", "Ecosystem_sub"))
    path = run_dir(spark, "run_bottom_means")
    write_table(means, path, partition_by=["run"])
    return read_back(spark, path, ["run", "date", "Ecosystem_sub", "meanbt", "cells"])


# ---------------------------------------------------------------- projections

# Calendar years that hindcast and projections share.
SHARED_YEARS = (2015, 2021)
FIRST_DECADE = 2020


def projection_outlook(means: DataFrame, base: tuple[int, int] = SHARED_YEARS, first_decade: int = FIRST_DECADE) -> DataFrame:
    """Change of bottom temperature per scenario, subregion, decade and month.

    ``means`` has (run, date, Ecosystem_sub, meanbt).  Each projection run is
    measured against its own mean of the same month in the ``base`` years, so a
    model that is too warm throughout adds nothing; then all runs of a scenario
    count alike.  ``projected`` puts the mean change on the hindcast's level.
    """
    series = ["run", "Ecosystem_sub", "month"]
    dated = (means.filter(F.col("meanbt").isNotNull())
             .select("run", "Ecosystem_sub", "meanbt", F.month("date").alias("month"), F.year("date").alias("year")))
    usual = dated.filter(F.col("year").between(*base)).groupBy(*series).agg(F.avg("meanbt").alias("usual"))
    decades = (dated.filter(F.startswith("run", F.lit("proj_")) & (F.col("year") >= first_decade))
               .groupBy(*series, (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")).agg(F.avg("meanbt").alias("then")))
    changes = decades.join(usual, series).select(
        F.substring_index("run", "_", -1).alias("scenario"), "Ecosystem_sub", "decade", "month", (F.col("then") - F.col("usual")).alias("change"))
    level = usual.filter(F.col("run") == HINDCAST).select("Ecosystem_sub", "month", "usual")
    over_runs = changes.groupBy("scenario", "Ecosystem_sub", "decade", "month").agg(
        F.count("*").alias("runs"), F.avg("change").alias("mean_change"), F.min("change").alias("min_change"), F.max("change").alias("max_change"))
    return over_runs.join(level, ["Ecosystem_sub", "month"], "left").select(
        "scenario", "Ecosystem_sub", "decade", "month", "runs", "mean_change", "min_change", "max_change",
        (F.col("usual") + F.col("mean_change")).alias("projected"))


def bottom_projection_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected change of bottom temperature in the two Bering Sea subareas."""
    return projection_outlook(run_bottom_means(spark, data_dir))


# ---------------------------------------------------------------- surface pairs

def bering_surface(daily: DataFrame, subareas: list[str] | None = None) -> DataFrame:
    """Daily surface SST of the subareas, 1985-2021, named as the bottom side."""
    return daily.filter(
        F.col("ecosystem_sub").isin(subareas or BERING_SUBAREAS)
        & F.col("date").between(F.lit(CLIP_START).cast("date"), F.lit(SURFACE_END).cast("date"))
    ).select("date", F.col("ecosystem_sub").alias("Ecosystem_sub"), "meansst")


def surface_pairs(weekly: DataFrame, daily: DataFrame) -> DataFrame:
    """Inner join of weekly bottom means with same-day surface SST."""
    return weekly.join(bering_surface(daily), ["date", "Ecosystem_sub"]).select(*PAIR_COLUMNS)


def season_days(pairs: DataFrame, first_season: int = FIRST_SEASON) -> DataFrame:
    """Difference and September-August season fields of each pair."""
    d = F.col("date")
    after = F.month(d) >= SEPTEMBER
    newdate = F.make_date(F.when(after, 1999).otherwise(2000), F.month(d), F.dayofmonth(d))
    out = pairs.select(
        *PAIR_COLUMNS,
        (F.col("meansst") - F.col("meanbt")).alias("diff"),
        F.dayofyear(d).alias("doy"), F.year(d).alias("year"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        newdate.alias("newdate"),
        (F.year(d) + F.when(after, 1).otherwise(0)).cast("int").alias("year2"),
        (F.datediff(newdate, F.make_date(F.lit(1999), F.lit(SEPTEMBER), F.lit(1))) + 1).alias("doy2"))
    return out.filter(F.col("year2") >= first_season)


def season_metrics(days: DataFrame) -> DataFrame:
    """First cold-surface season day and cold-week count per season.

    A missing difference makes the crossing day unknown and is counted
    as a cold week.
    """
    cold = F.col("diff") < 0
    missing = F.col("diff").isNull()
    return days.groupBy("Ecosystem_sub", "year2").agg(
        F.when(F.count_if(missing) == 0, F.min(F.when(cold, F.col("doy2")))).alias("crossdate"),
        F.count_if(cold | missing).alias("colddays"))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    weekly = weekly_means(hindcast_clip(spark, data_dir, lookup_table(spark, data_dir)))
    return surface_pairs(weekly, feed.load_daily(spark, data_dir))


def bottom_surface_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bottom temperature with same-day surface temperature."""
    return _pairs(spark, data_dir)


def surface_bottom_season_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface-minus-bottom difference with season year and season day."""
    return season_days(_pairs(spark, data_dir)).select(*SEASON_COLUMNS)


def first_cold_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """First season day with the surface colder than the bottom."""
    return season_metrics(season_days(_pairs(spark, data_dir))).select("Ecosystem_sub", "year2", "crossdate")


def cold_week_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks per season with the surface colder than the bottom."""
    return season_metrics(season_days(_pairs(spark, data_dir))).select("Ecosystem_sub", "year2", "colddays")


def bottom_surface_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both temperatures of each pair as rows, for one shared axis."""
    return _pairs(spark, data_dir).unpivot(
        ["date", "Ecosystem_sub"], ["meanbt", "meansst"], "index", "temperature")


def smooth_difference(days: DataFrame, half_window_days: int = 182) -> DataFrame:
    """Trend lines of the surface-minus-bottom difference per subarea.

    ``smooth`` is the mean of the non-null differences dated within
    ``half_window_days`` either side (a centred one-year running mean by
    date, not by row, so gaps in the weekly series do not stretch it);
    ``trend`` is the least-squares line of difference on date over the
    whole series of the subarea.
    """
    day = F.unix_date("date")
    keyed = days.select("Ecosystem_sub", "date", "diff", day.alias("_day"))
    near = Window.partitionBy("Ecosystem_sub").orderBy("_day").rangeBetween(-half_window_days, half_window_days)
    whole = Window.partitionBy("Ecosystem_sub")
    slope = F.regr_slope("diff", "_day").over(whole)
    intercept = F.regr_intercept("diff", "_day").over(whole)
    return keyed.select(
        "Ecosystem_sub", "date", "diff",
        F.avg("diff").over(near).alias("smooth"),
        F.count("diff").over(near).alias("window_values"),
        (intercept + slope * F.col("_day")).alias("trend"))


def surface_bottom_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed and linear trend of the weekly surface-minus-bottom difference."""
    return smooth_difference(season_days(_pairs(spark, data_dir)))


# ---------------------------------------------------------------- depth bins

def depth_bin_bottom(clip: DataFrame) -> DataFrame:
    """Strict mean bottom temperature per date and depth-bin label."""
    shallow = clip.filter(F.col("depth").between(-200, 0))
    return (shallow.withColumn("eco2", depth_bin_label("Ecosystem_sub"))
            .groupBy("date", "eco2").agg(strict_mean("temp").alias("meanbt")))


def depth_bin_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottom against surface temperature per depth bin and day."""
    clip = hindcast_clip(spark, data_dir, lookup_table(spark, data_dir))
    bt = depth_bin_bottom(clip)
    sst = load_depth_bins(spark, data_dir).select("date", "eco2", "sst")
    j = bt.join(sst, ["date", "eco2"])
    return j.select("date", "eco2", "meanbt", "sst", (F.col("sst") - F.col("meanbt")).alias("diff"))


def with_smooth_trends(values: DataFrame, key: str, columns: list[str], half_window_days: int = 182) -> DataFrame:
    """Add ``<column>_trend`` per column: a smooth curve over ``date`` per series.

    A series is filled to one value a day along straight lines, then averaged
    over a year around each date.  Towards both ends the window shrinks on both
    sides alike, so straight lines stay as they are and the curve never moves more
    than the values.  Null outside the series' values, and with values on fewer
    than two dates.  Means come from running sums over days, looked up at
    both ends of each window.
    """
    out = values.withColumn("_day", F.unix_date("date"))
    for c in columns:
        held = out.filter(F.col(c).isNotNull()).groupBy(key, "_day").agg(F.avg(c).alias("_v"))
        by_day = Window.partitionBy(key).orderBy("_day")
        after, length = F.lead("_v").over(by_day), F.lead("_day").over(by_day) - F.col("_day")
        steps = held.select(key, "_day", "_v", F.coalesce(length, F.lit(1)).alias("_length"), ((after - F.col("_v")) / length).alias("_slope"))
        daily = steps.select(key, "_day", "_v", "_slope", F.explode(F.sequence(F.lit(0), F.col("_length") - 1)).alias("_k")).select(
            key, (F.col("_day") + F.col("_k")).alias("_day"), (F.col("_v") + F.coalesce(F.col("_k") * F.col("_slope"), F.lit(0.0))).alias("_v"))
        sums = daily.select(key, "_day", F.sum("_v").over(by_day).alias("_sum"))
        ends = held.groupBy(key).agg(F.min("_day").alias("_first"), F.max("_day").alias("_last")).filter("_first < _last")
        half = F.least(F.lit(half_window_days), F.col("_day") - F.col("_first"), F.col("_last") - F.col("_day"))
        windows = out.join(ends, key, "left").withColumn("_half", half)
        till = lambda edge, name: sums.select(key, F.col("_day").alias(edge), F.col("_sum").alias(name))
        out = (windows.withColumns({"_to": F.col("_day") + F.col("_half"), "_before": F.col("_day") - F.col("_half") - 1})
               .join(till("_to", "_upper"), [key, "_to"], "left").join(till("_before", "_lower"), [key, "_before"], "left")
               .withColumn(f"{c}_trend", F.when(F.col("_half") >= 0, (F.col("_upper") - F.coalesce("_lower", F.lit(0.0))) / (2 * F.col("_half") + 1)))
               .drop("_first", "_last", "_half", "_to", "_before", "_upper", "_lower"))
    return out.select(*values.columns, *[f"{c}_trend" for c in columns])


def depth_bin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth trend of bottom temperature and of surface minus bottom per depth bin."""
    return with_smooth_trends(depth_bin_comparison(spark, data_dir).drop("sst"), "eco2", ["meanbt", "diff"])


# ---------------------------------------------------------------- trend per cell

def cell_trends(clip: DataFrame) -> DataFrame:
    """Mean and least-squares trend per decade of each cell's yearly mean bottom temperature."""
    cell = ["xi_rho", "eta_rho", "Ecosystem_sub", "lon_rho", "lat_rho", "depth"]
    yearly = clip.groupBy(*cell, F.year("date").alias("year")).agg(F.avg("temp").alias("mean"))
    return yearly.groupBy(*cell).agg(F.count("mean").alias("years"), F.avg("mean").alias("mean_temp"),
                                     (F.regr_slope("mean", "year") * 10).alias("trend"))


def bottom_trend_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast the sea floor warms at every model cell of the two Bering Sea subareas."""
    return cell_trends(hindcast_clip(spark, data_dir, lookup_table(spark, data_dir)))


# ---------------------------------------------------------------- whole job

def season_metrics_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Raw tables to per-season cold-surface metrics, every stage written.

    Stages: cell lookup; clipped cube by year; daily subregion table
    upserted from the service pages; weekly bottom and surface series;
    season metrics.  Each stage reads the previous stage's table, which
    also cuts the lineage.
    """
    paths = {k: f"{out_dir}/{k}" for k in ("lookup", "clip", "feed", "series", "metrics")}
    lookup = write_lookup(spark, data_dir, paths["lookup"])
    write_clip(hindcast_clip(spark, data_dir, lookup), paths["clip"])
    clip = spark.read.parquet(paths["clip"])
    fp = feed.apply_feed_pages(spark, read_table(spark, data_dir, "sst_feed_pages"), paths["feed"])
    daily = spark.read.parquet(fp["daily"])
    write_table(surface_pairs(weekly_means(clip), daily), paths["series"])
    series = spark.read.parquet(paths["series"])
    write_table(season_metrics(season_days(series)), paths["metrics"])
    return paths


def bottom_surface_season_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole bottom-versus-surface job; returns the season metrics."""
    paths = season_metrics_job(spark, data_dir, out_dir or run_dir(spark, "bottom_surface"))
    return read_back(spark, paths["metrics"], ["Ecosystem_sub", "year2", "crossdate", "colddays"])


# ---------------------------------------------------------------- time axis

def time_axis(cube: DataFrame, run: str = HINDCAST) -> DataFrame:
    """Distinct time steps of one run, 1-based in ascending order.

    The axis has one row per time step (thousands, not cells), so the
    global ordering window runs on a small, already de-duplicated input.
    """
    steps = cube.filter(F.col("run") == run).select("ocean_time").distinct()
    w = Window.orderBy("ocean_time")
    return steps.select(F.row_number().over(w).cast("int").alias("date_index"), "ocean_time",
                        ocean_time_date("ocean_time").alias("date"))


def cube_time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hindcast time axis with positional index and date."""
    return time_axis(read_table(spark, data_dir, "bottom_temp_cube"))


def cube_time_slice(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """All hindcast cells at the k-th time step.

    The step's time is read from the axis first (a single value), so the
    slice itself is a scan with ``ocean_time = t`` pushed into Parquet and
    prunes row groups of every other step.
    """
    cube = read_table(spark, data_dir, "bottom_temp_cube")
    hit = time_axis(cube).filter(F.col("date_index") == k).select("ocean_time").first()
    hindcast = cube.filter(F.col("run") == HINDCAST)
    if hit is None:
        return hindcast.limit(0).select("xi_rho", "eta_rho", "ocean_time", "temp")
    return (hindcast.filter(F.col("ocean_time") == F.lit(hit["ocean_time"]))
            .select("xi_rho", "eta_rho", "ocean_time", "temp").distinct())


def cube_index_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index rectangle of the lookup cells and first time step from 1985."""
    lk = lookup_table(spark, data_dir)
    rect = lk.agg(F.min("xi_rho").alias("min_xi"), F.max("xi_rho").alias("max_xi"),
                  F.min("eta_rho").alias("min_eta"), F.max("eta_rho").alias("max_eta"))
    axis = time_axis(read_table(spark, data_dir, "bottom_temp_cube"))
    first = (axis.filter(F.col("date") >= F.lit(CLIP_START).cast("date"))
             .select(F.min_by(F.struct("date_index", "ocean_time"), "date_index")).scalar())
    return rect.select(
        "min_xi", "max_xi", "min_eta", "max_eta",
        first["date_index"].alias("start_index"), first["ocean_time"].alias("start_time"))
