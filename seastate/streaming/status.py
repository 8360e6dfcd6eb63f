"""Heatwave status of every subregion, updated from stored state.

A status row also keeps what the next update needs: the region's climatology
and the spans of its events.  New values then cost a pass over the days since
the last quiet stretch before the earliest of them, not over the whole record.

A changed day can only affect events that end close to it or later.  A run of
hot days is an event from ``MIN_DAYS`` days on, so one that the change completes
starts less than that before it, and it joins an earlier event across ``MAX_GAP``
days at most.  Events that ended earlier keep their place and number; days from
the first other event on are searched again.  Values inside the baseline change
the thresholds, so they rebuild their region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.operators import heatwave as hw
from seastate.plans.heatwaves import BASELINE, Heatwaves
from seastate.sources.sinks import overwrite_partitions, staged, table_exists

STATUS_COLUMNS = ["region", "last_date", "temp", "category", "event_no", "event_start", "event_days"]
STATUS_SCHEMA = ("last_date date, temp double, category string, event_no int, event_start date, "
                 "event_days int, region string")
SPANS = "array<struct<date_start:date,date_end:date>>"
STATE_SCHEMA = f"climatology array<struct<doy:int,seas:double,thresh:double>>, events {SPANS}, region string"


def heatwave_status(series: DataFrame) -> DataFrame:
    """Latest valued day of each region of (region, date, temp) with its heatwave
    category and the event running on that day, if any, from the whole record."""
    waves = Heatwaves(series)
    last = (series.filter(F.col("temp").isNotNull()).groupBy("region")
            .agg(F.max("date").alias("last_date")))
    cats = hw.categories(waves.days).select("region", F.col("t").alias("last_date"), "temp", "category")
    inside = hw.event_days(waves.events(), "region").select(
        "region", F.col("t").alias("last_date"), "event_no", F.col("date_start").alias("event_start"))
    regions = series.select("region").distinct()
    status = (regions.join(last, "region", "left")
              .join(cats, ["region", "last_date"], "left")
              .join(inside, ["region", "last_date"], "left"))
    return status.select(
        "region", "last_date", "temp", "category", "event_no", "event_start",
        (F.datediff("last_date", "event_start") + 1).alias("event_days"))


def _restart_points(changed: DataFrame, path: str, baseline: tuple[str, str]) -> DataFrame:
    """Per changed region: the state that stays valid and the first day to search again (null: all)."""
    spark = changed.sparkSession
    held = (spark.read.schema(STATE_SCHEMA).parquet(path) if table_exists(spark, path)
            else spark.createDataFrame([], STATE_SCHEMA))
    first, last = (F.lit(day).cast("date") for day in baseline)
    changes = changed.groupBy("region").agg(F.min("date").alias("changed"), F.max(F.col("date").between(first, last)).alias("in_baseline"))
    near = F.date_sub("changed", hw.MIN_DAYS + hw.MAX_GAP)
    rebuilt = F.col("climatology").isNull() | F.col("in_baseline")
    reopened = F.get(F.filter("events", lambda e: e["date_end"] >= near), F.lit(0))
    return changes.join(held, "region", "left").select(
        "region", rebuilt.alias("rebuilt"), F.when(~rebuilt, F.col("climatology")).alias("climatology"),
        F.when(~rebuilt, F.filter("events", lambda e: e["date_end"] < near)).otherwise(F.array().cast(SPANS)).alias("settled"),
        F.when(~rebuilt, F.least(near, reopened["date_start"])).alias("since"))


def update_status(series: DataFrame, changed: DataFrame, path: str, baseline: tuple[str, str] = BASELINE) -> None:
    """Bring the status table at ``path`` up to date with new values.

    ``series`` (region, date, temp) holds the current values, the new ones
    included; ``changed`` (region, date) names every day that may have another
    value than at the last update.  Repeating an update changes nothing.
    """
    with staged(_restart_points(changed, path, baseline), "status_restarts") as points:
        series = series.join(F.broadcast(points.select("region", "since", "rebuilt")), "region")
        rebuilt = hw.climatology(series.filter("rebuilt"), "region", "date", "temp", *baseline)
        thresholds = points.select("region", F.inline("climatology")).unionByName(rebuilt)
        with staged(thresholds, "status_thresholds") as clim:
            recent = series.filter(F.col("since").isNull() | (F.col("date") >= F.col("since"))).select("region", F.col("date").alias("t"), "temp")
            found = (hw.event_spans(hw.with_climatology(recent, clim, "region"), "region")
                     .groupBy("region").agg(F.sort_array(F.collect_list(F.struct("date_start", "date_end"))).alias("found")))
            last = (series.filter(F.col("temp").isNotNull()).groupBy("region")
                    .agg(F.max("date").alias("t"), F.max_by("temp", "date").alias("temp")))
            latest = hw.categories(hw.with_climatology(last, clim, "region")).select("region", F.col("t").alias("last_date"), "temp", "category")
            kept = clim.groupBy("region").agg(F.collect_list(F.struct("doy", "seas", "thresh")).alias("climatology"))
            events = F.concat("settled", F.coalesce("found", F.array().cast(SPANS)))
            numbered = F.transform("events", lambda e, i: F.struct((i + 1).alias("event_no"), e["date_start"].alias("event_start"), e["date_end"].alias("event_end")))
            running = F.get(F.filter(numbered, lambda e: F.col("last_date").between(e["event_start"], e["event_end"])), F.lit(0))
            status = (points.select("region", "settled").join(latest, "region", "left").join(kept, "region", "left").join(found, "region", "left")
                      .withColumn("events", events).withColumn("running", running)
                      .select("region", "last_date", "temp", "category", "running.event_no", "running.event_start",
                              (F.datediff("last_date", "running.event_start") + 1).alias("event_days"),
                              F.coalesce("climatology", F.array().cast("array<struct<doy:int,seas:double,thresh:double>>")).alias("climatology"), "events"))
            overwrite_partitions(status, path, ["region"])
