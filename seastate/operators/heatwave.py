"""Marine heatwaves (Hobday et al. 2016 definition) as DataFrame plans.

Every function works on many series at once: ``key`` names the column
that identifies a series (a region), and all windows and aggregates are
partitioned by it.  A series has one row per day, so the largest window
partition is bounded by the length of the record, not by the data size.

Climatology
    Days get an index on a 366-day axis (29 February is 60, 1 March is
    always 61).  For each index d the pool holds the baseline values of
    the days whose index is within ``pool_half`` of d, circularly; the raw
    seasonal mean and 90th percentile of the pool are then averaged over
    ``smooth_half`` indices either side, circularly.  A series' values are
    kept as one array per index, so no row is copied for its neighbours.

Events
    A day is hot when its value exceeds the threshold.  Maximal runs of
    hot days are found with the classic "date minus row number" island
    key; runs of at least ``min_days`` are events, and events whose gap
    (days between the end of one and the start of the next) is at most
    ``max_gap`` are joined, repeatedly, by a running sum over the gaps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastate.functions.dates import day_index_366

DAYS_ON_AXIS = 366
POOL_HALF = 5
SMOOTH_HALF = 15
PERCENTILE = 0.9
MIN_DAYS = 5
MAX_GAP = 2
EXACT = "decimal(38,18)"
# Category names by threshold multiple (1x to 4x), from the Hobday et al. 2018 scheme.
CATEGORY_NAMES = ["Moderate", "Strong", "Severe", "Extreme"]


def _held(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _exact_mean(sums: Column, count: Column) -> Column:
    """Mean of ``count`` values from their partial sums, in exact decimal
    arithmetic: the result does not depend on the order in which rows meet after
    a shuffle, so a threshold that ties with a temperature ties on every run."""
    whole = F.reduce(sums, F.lit(0).cast(EXACT), lambda a, b: (a + b).cast(EXACT))
    return (whole.cast("decimal(38,22)") / count).cast("double")


def _near(days: Column, index: Column, half: int) -> Column:
    """Entries of a whole year's array within ``half`` days of an index, circularly."""
    offsets = F.sequence(F.lit(-half), F.lit(half))
    return F.filter(F.transform(offsets, lambda o: F.get(days, F.pmod(index - 1 + o, F.lit(DAYS_ON_AXIS)))), lambda day: day.isNotNull())


def _percentile(ordered: Column, share: float) -> Column:
    """Percentile of a sorted array, between neighbours in proportion."""
    place = (F.size(ordered) - 1) * F.lit(share)
    low, high = F.floor(place).cast("int"), F.ceil(place).cast("int")
    return F.when(low == high, F.get(ordered, low)).otherwise((high - place) * F.get(ordered, low) + (place - low) * F.get(ordered, high))


def climatology(daily: DataFrame, key: str, date_col: str, value_col: str, first: str, last: str,
                pool_half: int = POOL_HALF, smooth_half: int = SMOOTH_HALF, percentile: float = PERCENTILE,
                hashed: bool = False) -> DataFrame:
    """Seasonal mean ``seas`` and threshold ``thresh`` per (key, doy).

    Baseline days are ``first``..``last`` inclusive (ISO dates).  The values are
    hashed by series once; all further steps stay with the series.  Rows that
    are ``hashed`` by series already, for other uses too, are left as they are:
    the baseline is then chosen after that shuffle, so that one serves all uses.
    """
    inside = (F.col(date_col).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
              & F.col(value_col).isNotNull())
    base = (daily if hashed else daily.filter(inside).repartition(key)).select(
        F.col(key), day_index_366(date_col).alias("_idx"), F.when(inside, F.col(value_col)).alias("_v"))
    held = (base.groupBy(key, "_idx").agg(F.struct(F.collect_list("_v").alias("values"), F.sum(F.col("_v").cast(EXACT)).alias("sum")).alias("_day"))
            .filter(F.size("_day.values") > 0))
    series = held.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("_idx", "_day"))).alias("_held"))
    axis = F.sequence(F.lit(1), F.lit(DAYS_ON_AXIS))

    def pooled(pool: Column) -> Column:
        values = F.sort_array(F.flatten(F.transform(pool, lambda day: day["values"])))
        return _held(values, lambda v: F.when(F.size(v) > 0, F.struct(
            _exact_mean(F.transform(pool, lambda day: day["sum"]), F.size(v)).alias("seas"), _percentile(v, percentile).cast("double").alias("thresh"))))

    def smoothed(index: Column, near: Column) -> Column:
        mean = lambda name: _exact_mean(F.transform(near, lambda day: day[name].cast(EXACT)), F.size(near)).alias(name)
        return F.when(F.size(near) > 0, F.struct(index.alias("doy"), mean("seas"), mean("thresh")))

    year = F.transform(axis, lambda d: F.element_at("_held", d))
    raw = _held(year, lambda days: F.transform(axis, lambda d: _held(_near(days, d, pool_half), pooled)))
    smooth = _held(raw, lambda days: F.transform(axis, lambda d: _held(_near(days, d, smooth_half), lambda near: smoothed(d, near))))
    return series.select(key, F.inline(F.filter(smooth, lambda day: day.isNotNull())))


def complete_series(daily: DataFrame, key: str, date_col: str, value_col: str) -> DataFrame:
    """Every day from each series' own first to last date as ``t`` with
    ``temp`` (null on days without a value).

    Each row fills the days up to the series' next row, so nothing is joined.
    """
    day = F.col(date_col)
    following = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    filled = F.sequence(day, F.greatest(day, F.date_sub(following, 1)))
    have = F.col(key).isNotNull() & (F.col("t") == F.col("_from"))
    return (daily.filter(day.isNotNull()).select(F.col(key), day.alias("_from"), F.col(value_col).alias("_v"), filled.alias("_filled"))
            .select(key, "_from", "_v", F.explode("_filled").alias("t"))
            .select(key, "t", F.when(have, F.col("_v")).alias("temp")))


def with_climatology(series: DataFrame, clim: DataFrame, key: str) -> DataFrame:
    """Attach seas and thresh to each day by its 366-day index.

    The climatology is joined as one array per series: days stay with their
    series, and each finds its entry by position.
    """
    held = clim.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("doy", F.struct("seas", "thresh")))).alias("_held"))
    year = held.select(key, F.transform(F.sequence(F.lit(1), F.lit(DAYS_ON_AXIS)), lambda d: F.element_at("_held", d)).alias("_year"))
    entry = F.get("_year", day_index_366("t") - 1)
    return series.join(year, key, "left").select(*series.columns, entry["seas"].alias("seas"), entry["thresh"].alias("thresh"))


def _inside(key: str) -> Column:
    """Whether day ``t`` lies in the event date_start..date_end of the same series (``_series`` on one side)."""
    return (F.col(key) == F.col("_series")) & F.col("t").between(F.col("date_start"), F.col("date_end"))


def with_event(days: DataFrame, ev: DataFrame, key: str) -> DataFrame:
    """Attach to each day the event of its series that contains it (event_no,
    date_start, date_end; null outside events).

    Days meet the few events of their series, so events are never expanded to
    their days, whose number a planner cannot foresee.
    """
    spans = ev.select(F.col(key).alias("_series"), "event_no", "date_start", "date_end")
    return days.join(spans, _inside(key), "left").drop("_series")


def event_spans(days: DataFrame, key: str, min_days: int = MIN_DAYS, max_gap: int = MAX_GAP) -> DataFrame:
    """First and last day of the events of day rows (key, t, temp, thresh), numbered per series."""
    hot = days.filter(F.coalesce(F.col("temp") > F.col("thresh"), F.lit(False)))
    by_date = Window.partitionBy(key).orderBy("t")
    island = F.date_sub(F.col("t"), F.row_number().over(by_date).cast("int"))
    runs = (hot.select(key, "t", island.alias("_island"))
            .groupBy(key, "_island").agg(F.min("t").alias("s"), F.max("t").alias("e"))
            .filter(F.datediff("e", "s") + 1 >= min_days))
    by_start = Window.partitionBy(key).orderBy("s")
    gap = F.datediff(F.col("s"), F.lag("e").over(by_start)) - 1
    opens = F.when(gap.isNull() | (gap > max_gap), 1).otherwise(0)
    merged = (runs.withColumn("_open", opens)
              .withColumn("_grp", F.sum("_open").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(key, "_grp").agg(F.min("s").alias("date_start"), F.max("e").alias("date_end")))
    # Groups count up from 1 in the order of their first days.
    return merged.select(key, F.col("_grp").cast("int").alias("event_no"), "date_start", "date_end")


def events(days: DataFrame, key: str, min_days: int = MIN_DAYS, max_gap: int = MAX_GAP) -> DataFrame:
    """Heatwave events of day rows (key, t, temp, seas, thresh).

    Columns: key, event_no, date_start, date_end, duration,
    intensity_max, intensity_mean.
    """
    anomaly = days.select(F.col(key).alias("_series"), "t", (F.col("temp") - F.col("seas")).alias("_anom"))
    measured = event_spans(days, key, min_days, max_gap).join(anomaly, _inside(key), "left")
    return measured.groupBy(key, "event_no", "date_start", "date_end").agg(
        (F.datediff("date_end", "date_start") + 1).alias("duration"),
        F.max("_anom").alias("intensity_max"),
        F.avg("_anom").alias("intensity_mean"),
    ).select(key, "event_no", "date_start", "date_end", F.col("duration").cast("int"),
             "intensity_max", "intensity_mean")


def event_metrics(days: DataFrame, ev: DataFrame, key: str) -> DataFrame:
    """Further metrics of each event of ``ev`` over the day rows ``days``.

    Anomalies are temp - seas (``rel`` forms use temp - thresh) over the
    event's days with a value.  ``date_peak`` is the earliest day of the
    largest anomaly.  Onset rate: the peak anomaly minus the mean anomaly
    of the first day and the day before, per day from that midpoint to the
    peak; decline rate likewise towards the last day and the day after.
    A rate is null when its outer day has no value (series edge, gap).
    Each event is expanded to its days plus one either side and joined to
    the day rows on (key, day), so the work grows with event days only.
    """
    start, end = F.col("date_start"), F.col("date_end")
    span = ev.select(key, "event_no", "date_start", "date_end",
                     F.explode(F.sequence(F.date_sub(start, 1), F.date_add(end, 1))).alias("t"))
    values = days.select(key, "t", (F.col("temp") - F.col("seas")).alias("_anom"),
                         (F.col("temp") - F.col("thresh")).alias("_rel"))
    j = span.join(values, [key, "t"], "left")
    inside = F.col("t").between(start, end)
    anom = F.when(inside, F.col("_anom"))
    rel = F.when(inside, F.col("_rel"))

    def on_day(day: Column) -> Column:
        return F.max(F.when(F.col("t") == day, F.col("_anom")))

    # min_by skips null orderings, so days without a value never peak.
    peak_order = F.when(anom.isNotNull(), F.struct(F.negative(anom), F.col("t")))
    m = j.groupBy(key, "event_no", "date_start", "date_end").agg(
        F.min_by("t", peak_order).alias("date_peak"),
        F.max(anom).alias("intensity_max"), F.avg(anom).alias("intensity_mean"),
        F.stddev_samp(anom).alias("intensity_sd"), F.sum(anom).alias("intensity_cumulative"),
        F.max(rel).alias("intensity_max_relthresh"), F.avg(rel).alias("intensity_mean_relthresh"),
        on_day(F.date_sub(start, 1)).alias("_before"), on_day(start).alias("_first"),
        on_day(end).alias("_last"), on_day(F.date_add(end, 1)).alias("_after"))
    peak = F.col("intensity_max")
    onset = (peak - (F.col("_before") + F.col("_first")) / 2) / (F.datediff("date_peak", start) + 0.5)
    decline = (peak - (F.col("_last") + F.col("_after")) / 2) / (F.datediff(end, "date_peak") + 0.5)
    return m.select(key, "event_no", "date_start", "date_peak", "date_end",
                    (F.datediff(end, start) + 1).cast("int").alias("duration"),
                    "intensity_max", "intensity_mean", "intensity_sd", "intensity_cumulative",
                    "intensity_max_relthresh", "intensity_mean_relthresh",
                    onset.alias("rate_onset"), decline.alias("rate_decline"))


def event_days(ev: DataFrame, key: str) -> DataFrame:
    """One row per day inside an event: key, t, event_no, date_start."""
    return ev.select(key, "event_no", "date_start",
                     F.explode(F.sequence("date_start", "date_end")).alias("t"))


def categories(days: DataFrame) -> DataFrame:
    """Threshold multiples and the category each day reaches.

    diff = thresh - seas; thresh_kx = thresh + (k - 1) diff.  Strict
    comparisons; null temperature gives a null category.
    """
    diff = F.col("thresh") - F.col("seas")
    t = F.col("temp")
    with_x = (days.withColumn("diff", diff)
              .withColumn("thresh_2x", F.col("thresh") + F.col("diff"))
              .withColumn("thresh_3x", F.col("thresh_2x") + F.col("diff"))
              .withColumn("thresh_4x", F.col("thresh_3x") + F.col("diff")))
    cat = (F.when(t.isNull(), F.lit(None).cast("string"))
           .when(t > F.col("thresh_4x"), F.lit(CATEGORY_NAMES[3]))
           .when(t > F.col("thresh_3x"), F.lit(CATEGORY_NAMES[2]))
           .when(t > F.col("thresh_2x"), F.lit(CATEGORY_NAMES[1]))
           .when(t > F.col("thresh"), F.lit(CATEGORY_NAMES[0]))
           .otherwise(F.lit("none")))
    return with_x.withColumn("year", F.year("t")).withColumn("category", cat)
