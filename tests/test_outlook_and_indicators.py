"""The projection outlook and the seasonal indicators on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from seastate.plans import bottom, indicators

NORTH, SOUTH = "Northern Bering Sea", "Southeastern Bering Sea"


def means(spark, shift: float = 0.0):
    temps = {("hindcast", 2016): 1.0, ("hindcast", 2021): 3.0, ("hindcast", 2025): 50.0,
             ("proj_a_b_hot", 2016): 10.0 + shift, ("proj_a_b_hot", 2021): 12.0 + shift, ("proj_a_b_hot", 2031): 15.0 + shift, ("proj_a_b_hot", 2039): 17.0 + shift,
             ("proj_c_hot", 2018): 0.0, ("proj_c_hot", 2035): 1.0, ("proj_c_hot", 2036): None, ("proj_late_hot", 2035): 9.0, ("proj_c_mild", 2018): 5.0}
    rows = [(run, dt.date(year, 3, 15), NORTH, temp) for (run, year), temp in temps.items()]
    return spark.createDataFrame(rows, "run string, date date, Ecosystem_sub string, meanbt double")


@pytest.mark.parametrize("shift", [0.0, 7.5])
def test_runs_are_measured_against_themselves(spark, shift):
    found = {(r["scenario"], r["decade"], r["month"]): tuple(r)[4:] for r in bottom.projection_outlook(means(spark, shift)).collect()}
    assert found == {("hot", 2020, 3): (1, 1.0, 1.0, 1.0, 3.0), ("hot", 2030, 3): (2, 3.0, 1.0, 5.0, 5.0)}


SOURCES = {
    "daily": [(SOUTH, dt.date(2019, 11, 30), 1.0), (SOUTH, dt.date(2019, 12, 1), 2.0), (SOUTH, dt.date(2020, 3, 1), 4.0), (SOUTH, dt.date(2020, 3, 2), None)],
    "events": [(SOUTH, 1, dt.date(2019, 11, 29), dt.date(2019, 12, 3))],
    "weekly": [(SOUTH, dt.date(2020, 1, 1), 0.5), (NORTH, dt.date(2021, 1, 1), None)],
    "composites": [(SOUTH, dt.date(2022, 1, 1), 3.0), ("elsewhere", dt.date(2022, 1, 1), 3.0)]}
SHAPES = {"daily": "ecosystem_sub string, date date, meansst double", "events": "region string, event_no int, date_start date, date_end date",
          "weekly": "Ecosystem_sub string, date date, meanbt double", "composites": "Ecosystem_sub string, date date, mean_chl double"}
OWN = {"daily": ["sst_days", "mean_sst"], "events": ["heatwave_days"], "weekly": ["bottom_weeks", "mean_bottom"], "composites": ["composites", "mean_chl"]}


def report(spark, **changed) -> dict[tuple, dict]:
    frames = {name: spark.createDataFrame(changed.get(name, held), SHAPES[name]) for name, held in SOURCES.items()}
    found = [r.asDict() for r in indicators.season_indicators(**frames).collect()]
    assert len({(r["Ecosystem_sub"], r["season_year"]) for r in found}) == len(found)
    return {(r.pop("Ecosystem_sub"), r.pop("season_year")): r for r in found}


def test_seasons_of_all_sources_are_matched(spark):
    found = {key: tuple(r.values()) for key, r in report(spark).items()}
    assert found == {(SOUTH, 2019): (1, 1.0, 2, 0, None, 0, None), (SOUTH, 2020): (2, 3.0, 3, 1, 0.5, 0, None),
                     (NORTH, 2021): (0, None, 0, 0, None, 0, None), (SOUTH, 2022): (0, None, 0, 0, None, 1, 3.0)}


@pytest.mark.parametrize("source", list(SOURCES))
def test_a_source_changes_only_its_own_columns(spark, source):
    whole = report(spark)
    for rows in ([], SOURCES[source] + SOURCES[source][:1]):
        for key, found in report(spark, **{source: rows}).items():
            assert {c: v for c, v in found.items() if c not in OWN[source]} == {c: v for c, v in whole[key].items() if c not in OWN[source]}
