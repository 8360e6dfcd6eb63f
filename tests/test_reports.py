"""Reports and trends on small made-up rows, and pages applied once after a stop."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from seastate.plans import bottom, feed, heatwaves, regional_sst, service_checks
from seastate.sources.tables import read_table

DAY = dt.date(2021, 1, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("stop", range(3))
def test_pages_count_once_after_a_stop(spark, odd, tmp_path, monkeypatch, stop):
    pages = read_table(spark, odd, "sst_feed_pages")
    whole = feed.apply_feed_pages(spark, pages, str(tmp_path / "whole"))
    name, real = [("append_missing", feed.append_missing), ("overwrite_partitions", feed.overwrite_partitions),
                  ("append_table", feed.append_table)][stop]

    def stopped(df, path, *rest):
        if path.endswith("records"):
            return real(df, path, *rest)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(feed, name, stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            feed.apply_feed_pages(spark, pages, str(tmp_path / "again"))
    again = feed.apply_feed_pages(spark, pages, str(tmp_path / "again"))
    for table in whole:
        assert rows(spark.read.parquet(again[table])) == rows(spark.read.parquet(whole[table])), table


def test_trend_keeps_lines_and_series_apart(spark):
    line = [("a", DAY + dt.timedelta(days=9 * k), 3.0 - 0.01 * k) for k in range(90)]
    wave = [("b", DAY + dt.timedelta(days=7 * k), float(k % 52 < 26)) for k in range(260)]
    single = [("c", DAY, 1.0), ("c", DAY + dt.timedelta(days=1), None)]
    values = spark.createDataFrame(line + wave + single, "eco2 string, date date, v double")
    found = bottom.with_smooth_trends(values, "eco2", ["v"]).orderBy("date").collect()
    assert len(found) == len(line + wave + single)
    assert all(abs(r["v"] - r["v_trend"]) < 1e-9 for r in found if r["eco2"] == "a")
    assert all(r["v_trend"] is None for r in found if r["eco2"] == "c")
    moved = lambda column: sum(abs(b - a) for a, b in zip(column, column[1:]))
    curve = [r for r in found if r["eco2"] == "b"]
    assert moved([r["v_trend"] for r in curve]) < moved([r["v"] for r in curve])


def test_trend_moves_no_more_than_the_values(spark):
    rng = random.Random(4)
    series = {"step": [(7 * k, 0.0 if k < 60 else 10.0) for k in range(120)], "line": [(k * k % 11 + 12 * k, 2.5 * (k * k % 11 + 12 * k)) for k in range(90)]}
    series |= {f"random {n}": [(day, rng.gauss(0, 3)) for day in sorted(rng.sample(range(1500), 150))] for n in range(20)}
    series["shifted"] = [(day, v + 100) for day, v in series["random 0"]]
    rows = [(name, DAY + dt.timedelta(days=day), v, -v) for name, held in series.items() for day, v in held]
    rng.shuffle(rows)
    found: dict[str, list] = {}
    for r in bottom.with_smooth_trends(spark.createDataFrame(rows, "eco2 string, date date, v double, w double"), "eco2", ["v", "w"]).orderBy("date").collect():
        found.setdefault(r["eco2"], []).append(r)
    moved = lambda held, column: sum(abs(b[column] - a[column]) for a, b in zip(held, held[1:]))
    for name, held in found.items():
        assert len(held) == len(series[name]) and moved(held, "v_trend") <= moved(held, "v") + 1e-9, name
        assert all(r["w_trend"] == pytest.approx(-r["v_trend"]) for r in held)
    assert all(r["v_trend"] == pytest.approx(r["v"]) for r in found["line"])
    assert [r["v_trend"] for r in found["shifted"]] == pytest.approx([r["v_trend"] + 100 for r in found["random 0"]])


def test_cell_trend_weighs_years_alike(spark):
    cell = (1, 2, "Northern Bering Sea", -170.0, 60.0, -50.0)
    temps = [(2000, 1, 1.0), (2000, 2, 3.0), (2001, 1, 4.0), (2002, 1, None), (2003, 1, 8.0)]
    clip = spark.createDataFrame([(*cell, dt.date(y, m, 1), t) for y, m, t in temps],
                                 "xi_rho int, eta_rho int, Ecosystem_sub string, lon_rho double, lat_rho double, depth double, date date, temp double")
    (found,) = bottom.cell_trends(clip).collect()
    assert (found["years"], round(found["mean_temp"], 9), round(found["trend"], 9)) == (3, round(14 / 3, 9), 20.0)


def test_season_so_far_is_ranked(spark):
    means = {2019: 5.0, 2020: 4.0, 2021: 4.0, 2022: 3.0}
    clean = [("NBS", dt.date(y - 1, 12, d), 0.0, y, t) for y, t in means.items() for d in (1, 9)]
    clean += [("NBS", dt.date(2018, 12, 10), 0.0, 2018, 99.0), ("NBS", dt.date(2021, 12, 20), 0.0, 2021, None)]
    found = regional_sst.season_to_date(spark.createDataFrame(clean, "esr_region string, read_date date, julian double, year int, meansst double"))
    assert sorted((r["season_year"], r["cutoff_day"], r["days"], r["mean_sst"], r["is_current"], r["rank"]) for r in found.collect()) == [
        (2019, 9, 2, 5.0, False, 1), (2020, 9, 2, 4.0, False, 2), (2021, 9, 2, 4.0, False, 2), (2022, 9, 2, 3.0, True, 4)]


def test_revisions_compare_with_the_latest_page(spark):
    at = lambda day: dt.datetime(2021, 1, day)
    records = [(1, 1, at(3), DAY, 1.0, "x"), (2, 1, at(5), DAY, 2.0, "x"), (3, 1, at(9), DAY, 2.0, "x"),
               (1, 2, at(3), DAY, 5.0, "y"), (2, 2, at(5), DAY, None, "y")]
    found = service_checks.revisions(spark.createDataFrame(
        records, "page_id long, position int, fetched_at timestamp, date date, meansst double, ecosystem_sub string"))
    assert rows(found) == [("x", 2, 1, 1, 1.0, 2.0, 1.0), ("x", 4, 1, 0, 2.0, 2.0, 0.0)]


def test_sources_are_compared_by_day(spark):
    day = lambda k: DAY + dt.timedelta(days=k)
    regional = spark.createDataFrame([("NBS", day(k), t) for k, t in enumerate([1.0, 2.0, 3.0, None])] + [("EBS", DAY, 1.0), ("GOA", DAY, 1.0)],
                                     "esr_region string, read_date date, meansst double")
    service = spark.createDataFrame([("Northern Bering Sea", day(k), t) for k, t in [(0, 2.0), (1, 3.0), (3, 4.0)]],
                                    "ecosystem_sub string, date date, meansst double")
    assert rows(service_checks.source_agreement(regional, service)) == [
        ("EBS", 2021, "Southeastern Bering Sea", 0, 1, 0, None, None, None),
        ("NBS", 2021, "Northern Bering Sea", 2, 1, 1, 1.0, 1.0, pytest.approx(1.0))]


def test_extent_counts_series_with_a_temperature(spark):
    cats = spark.createDataFrame([("STAT 1", DAY, 1.0, "Strong"), ("STAT 2", DAY, 1.0, "Severe"), ("STAT 3", DAY, None, None), ("NBS", DAY, 1.0, "none")],
                                 "region string, t date, temp double, category string")
    ev = spark.createDataFrame([("STAT 1", 1, DAY, DAY), ("STAT 3", 1, DAY, DAY), ("NBS", 1, DAY, DAY)],
                               "region string, event_no int, date_start date, date_end date")
    assert rows(heatwaves.extent(cats, ev)) == [(DAY, "area", 2, 1, 1, 0.5), (DAY, "region", 1, 1, 0, 1.0)]


def test_bottom_anomaly_of_events(spark):
    weekly = [("x", dt.date(y, 1, 10), t) for y, t in [(2000, 1.0), (2001, 3.0), (2020, 5.0)]] + [("x", dt.date(2020, 2, 10), 9.0)]
    ev = [("x", 1, dt.date(2020, 1, 8), dt.date(2020, 2, 12), 1.5), ("x", 2, dt.date(2021, 1, 1), dt.date(2021, 1, 9), 2.0)]
    found = heatwaves.bottom_response(
        spark.createDataFrame(ev, "region string, event_no int, date_start date, date_end date, intensity_mean double"),
        spark.createDataFrame(weekly, "region string, t date, meanbt double"))
    assert [(r["event_no"], r["surface_anomaly"], r["bottom_weeks"], r["bottom_anomaly"]) for r in found.orderBy("event_no").collect()] == [
        (1, 1.5, 1, 3.0), (2, 2.0, 0, None)]
