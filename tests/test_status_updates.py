"""The heatwave status updated from stored state equals the one computed from
the whole record, whatever days were revised."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from seastate.streaming import status

START = dt.date(2013, 1, 1)


def _frame(spark, values):
    rows = [(region, day, temp) for (region, day), temp in values.items()]
    return spark.createDataFrame(rows, "region string, date date, temp double").repartition(3)


def _update_and_compare(spark, values, changed, path):
    series = _frame(spark, values)
    days = spark.createDataFrame(sorted(changed), "region string, date date")
    status.update_status(series, days, path)
    got = spark.read.schema(status.STATUS_SCHEMA).parquet(path).select(*status.STATUS_COLUMNS)
    want = status.heatwave_status(series).select(*status.STATUS_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    return {r["region"]: r for r in got.collect()}


def test_late_revisions_give_the_status_of_the_whole_record(spark, tmp_path):
    rng, path = random.Random(5), str(tmp_path / "status")
    values = {}
    for region in ("Inner Shelf", "Outer/Shelf = 2"):
        level = 0.0
        for k in range(1500):
            level = 0.9 * level + rng.gauss(0, 0.5)
            values[region, START + dt.timedelta(k)] = round(5 + level, 2)
    end = START + dt.timedelta(1499)
    _update_and_compare(spark, values, values, path)

    # A running event: six hot days, of which the third is missing at first.
    hot = {("Inner Shelf", end + dt.timedelta(k)): 30.0 for k in range(1, 13) if k != 6}
    values |= hot
    found = _update_and_compare(spark, values, hot, path)
    assert found["Inner Shelf"]["event_no"] is not None

    # Single late values bridge, shorten, split and remove events.
    for back, temp in ((6, 30.0), (9, -5.0), (3, -5.0), (-40, 30.0), (12, None), (2, -5.0), (1, 30.0)):
        key = ("Inner Shelf", end + dt.timedelta(back))
        values[key] = temp
        _update_and_compare(spark, values, {key}, path)

    # Random revisions of both regions at any day after the baseline.
    for _ in range(4):
        changed = {(region, end - dt.timedelta(rng.randrange(380))) for region in ("Inner Shelf", "Outer/Shelf = 2") for _ in range(3)}
        values |= {key: rng.choice([30.0, -5.0, None]) for key in changed}
        _update_and_compare(spark, values, changed, path)


def test_baseline_values_rebuild_their_region_only(spark, tmp_path):
    path = str(tmp_path / "status")
    values = {(region, START + dt.timedelta(k)): float(k % 7) for region in ("a", "b") for k in range(1400)}
    _update_and_compare(spark, values, values, path)
    before = {r["region"]: r["climatology"] for r in spark.read.schema(status.STATE_SCHEMA).parquet(path).collect()}
    changed = ("a", START + dt.timedelta(30))
    values[changed] = 50.0
    _update_and_compare(spark, values, {changed}, path)
    after = {r["region"]: r["climatology"] for r in spark.read.schema(status.STATE_SCHEMA).parquet(path).collect()}
    assert after["b"] == before["b"] and sorted(after["a"]) != sorted(before["a"])


def test_regions_without_values_or_baseline(spark, tmp_path):
    path = str(tmp_path / "status")
    values = {("empty", dt.date(2020, 1, 1)): None, ("new", dt.date(2020, 1, 1)): 4.0}
    found = _update_and_compare(spark, values, values, path)
    assert found["empty"]["last_date"] is None and found["new"]["category"] == "none"
    events = spark.read.schema(status.STATE_SCHEMA).parquet(path).filter(F.size("events") > 0)
    assert events.count() == 0
