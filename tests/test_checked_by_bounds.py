"""Queries without an exact reference: each is compared with a
brute-force version, on rows the test builds and on the landed tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from compare import duck
from seastate.operators import heatwave as hw
from seastate.operators.ordering import with_position
from seastate.plans import bottom, heatwaves
from seastate.plans.sql import expand_fragments

# ---------------------------------------------------------------- smoothing


def _brute_smooth(rows, half):
    """Per subarea: running mean and count of non-null differences within
    ``half`` days, and the least-squares line over non-null pairs."""
    out = {}
    by_sub = {}
    for sub, d, diff in rows:
        by_sub.setdefault(sub, []).append((d, diff))
    for sub, pts in by_sub.items():
        known = [(d.toordinal(), v) for d, v in pts if v is not None]
        xs = np.array([x for x, _ in known], dtype=float)
        ys = np.array([y for _, y in known], dtype=float)
        slope = intercept = None
        if len(known) >= 2 and np.ptp(xs) > 0:
            slope, intercept = np.polyfit(xs - 719163, ys, 1)
        for d, v in pts:
            near = [y for x, y in known if abs(x - d.toordinal()) <= half]
            out[(sub, d)] = (np.mean(near) if near else None, len(near),
                             None if slope is None else intercept + slope * (d.toordinal() - 719163))
    return out


def test_smooth_difference_matches_brute_force(spark):
    # Made-up weekly differences: two subareas, a gap, null differences
    # and a subarea with a single row.
    start = dt.date(2001, 1, 3)
    rows = [("A", start + dt.timedelta(days=7 * k), None if k % 9 == 4 else math.sin(k / 5.0) + 0.01 * k)
            for k in range(120) if not 40 <= k < 52]
    rows += [("B", start + dt.timedelta(days=7 * k), 0.5 - 0.02 * k) for k in range(60)]
    rows += [("C", dt.date(2005, 6, 1), None)]
    df = spark.createDataFrame(rows, "Ecosystem_sub string, date date, diff double")
    got = {(r["Ecosystem_sub"], r["date"]): r for r in bottom.smooth_difference(df, 182).collect()}
    want = _brute_smooth(rows, 182)
    assert set(got) == set(want)
    for k, (smooth, n, trend) in want.items():
        r = got[k]
        assert r["window_values"] == n
        if smooth is None:
            assert r["smooth"] is None
        else:
            assert r["smooth"] == pytest.approx(smooth, rel=1e-9, abs=1e-12)
        if trend is None:
            assert r["trend"] is None
        else:
            assert r["trend"] == pytest.approx(trend, rel=1e-7, abs=1e-9)


def test_surface_bottom_smooth_on_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    days = bottom.surface_bottom_season_days(spark, data_dir).select("Ecosystem_sub", "date", "diff").collect()
    got = {(r["Ecosystem_sub"], r["date"]): r for r in bottom.surface_bottom_smooth(spark, data_dir).collect()}
    want = _brute_smooth([tuple(r) for r in days], 182)
    assert len(want) > 0 and set(got) == set(want)
    for k, (smooth, n, _) in want.items():
        assert got[k]["window_values"] == n
        assert (got[k]["smooth"] is None) == (smooth is None)
        if smooth is not None:
            assert got[k]["smooth"] == pytest.approx(smooth, rel=1e-9, abs=1e-12)


# ---------------------------------------------------------------- approximate threshold

# Exact 89th and 91st percentile pools, smoothed like the threshold, over
# the clean regional series: the band the approximate threshold must lie in.
THRESHOLD_BAND_SQL = """
WITH {{hw_area_input}},
idx AS (
    SELECT region, date, temp,
           CAST(CASE WHEN NOT ((year(date) % 4 = 0 AND year(date) % 100 <> 0) OR year(date) % 400 = 0)
                      AND dayofyear(date) >= 60 THEN dayofyear(date) + 1 ELSE dayofyear(date) END AS INTEGER) AS idx
    FROM hw_daily
), pool AS (
    SELECT b.region, d.doy, b.temp
    FROM idx b, (SELECT CAST(unnest(range(1, 367)) AS INTEGER) AS doy) d
    WHERE b.date BETWEEN DATE '1985-12-01' AND DATE '2015-11-30' AND b.temp IS NOT NULL
      AND least(abs(b.idx - d.doy), 366 - abs(b.idx - d.doy)) <= 5
), raw AS (
    SELECT region, doy, avg(CAST(temp AS DECIMAL(38, 18))) AS seas_raw,
           quantile_cont(temp, 0.89) AS lo_raw, quantile_cont(temp, 0.91) AS hi_raw
    FROM pool GROUP BY region, doy
)
SELECT r.region AS esr_region, d.doy, CAST(avg(r.seas_raw) AS DOUBLE) AS seas,
       avg(r.lo_raw) AS lo, avg(r.hi_raw) AS hi
FROM raw r, (SELECT CAST(unnest(range(1, 367)) AS INTEGER) AS doy) d
WHERE least(abs(r.doy - d.doy), 366 - abs(r.doy - d.doy)) <= 15
GROUP BY r.region, d.doy
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_threshold_lies_in_the_exact_band(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r["esr_region"], r["doy"]): r for r in heatwaves.approx_threshold_climatology(spark, data_dir).collect()}
    band = {(r[0], r[1]): r for r in duck(data_dir).execute(expand_fragments(THRESHOLD_BAND_SQL)).fetchall()}
    assert len(band) > 0 and set(got) == set(band)
    for k, (_, _, seas, lo, hi) in band.items():
        assert got[k]["seas"] == pytest.approx(seas, rel=1e-12, abs=1e-12)
        assert lo - 1e-9 <= got[k]["thresh"] <= hi + 1e-9


def test_approx_threshold_on_built_rows(spark):
    # Made-up daily series over a short baseline: one with repeated values
    # and nulls, one constant series.
    d0 = dt.date(2000, 1, 1)
    rows = [("X", d0 + dt.timedelta(days=k), None if k % 17 == 0 else float((k * 37) % 23))
            for k in range(3 * 366)]
    rows += [("Y", d0 + dt.timedelta(days=k), 4.0) for k in range(400)]
    df = spark.createDataFrame(rows, "region string, date date, temp double")
    args = ("region", "date", "temp", "2000-01-01", "2002-12-31")
    approx = {(r["region"], r["doy"]): r for r in hw.climatology(df, *args).collect()}
    lo = {(r["region"], r["doy"]): r["thresh"] for r in hw.climatology(df, *args, percentile=0.89).collect()}
    hi = {(r["region"], r["doy"]): r["thresh"] for r in hw.climatology(df, *args, percentile=0.91).collect()}
    assert set(approx) == set(lo) == set(hi)
    for k, r in approx.items():
        assert lo[k] - 1e-9 <= r["thresh"] <= hi[k] + 1e-9
    assert all(approx[("Y", doy)]["thresh"] == 4.0 for doy in range(1, 367) if ("Y", doy) in approx)


# ---------------------------------------------------------------- lookup validation


# ---------------------------------------------------------------- positions


def test_with_position_numbers_rows_in_order(spark):
    # Made-up keys with a shared first sort column and unlisted codes.
    rng = np.random.default_rng(11)
    keys = sorted({(int(a), f"c{int(b):05d}") for a, b in zip(rng.integers(1, 7, 3000), rng.integers(0, 99999, 3000))})
    df = spark.createDataFrame(keys, "sort_key int, code string").repartition(7)
    got = sorted((r["position"], r["sort_key"], r["code"]) for r in with_position(df, ["sort_key", "code"]).collect())
    assert got == [(k + 1, a, b) for k, (a, b) in enumerate(keys)]
