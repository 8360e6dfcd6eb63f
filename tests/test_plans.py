"""Plan shapes that matter at scale, read from the physical plan with
broadcasts and adaptive execution off (the shape a large input gets)."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

from seastate.plans import heatwaves
from seastate.sources.tables import read_table


@contextlib.contextmanager
def _no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_climatology_copies_no_row(spark):
    from seastate.operators import heatwave as hw

    daily = spark.createDataFrame([], "region string, date date, temp double")
    plan = _plan(hw.climatology(daily, "region", "date", "temp", "1985-12-01", "2015-11-30"))
    assert "explode" not in plan and plan.count("Exchange") == 1, plan


def test_heatwave_days_are_never_broadcast(spark, tmp_path):
    """Series expand to many days, which planners take for few: no join may send them to every task."""
    rows = spark.range(40 * 800).selectExpr("date_add(date'2014-01-01', cast(id % 800 as int)) AS day", "id div 800 AS series", "id % 7 AS warm")
    rows.selectExpr("date_format(day, 'MM/dd/yyyy') AS READ_DATE", "cast(dayofyear(day) as string) AS JULIAN",
                    "format_string('STAT %06d', series) AS ESR_REGION", "year(day) AS YEAR", "cast(warm as double) AS MEANSST"
                    ).write.parquet(f"{tmp_path}/sst_region_daily.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        for job in (heatwaves.heatwave_extent, heatwaves.area_heatwave_days):
            found = job(spark, str(tmp_path))
            assert found.collect()
            final = _plan(found).split("== Initial Plan ==")[0]
            assert "isFinalPlan=true" in final and "BroadcastExchange" not in final, final
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _land_spells(spark, folder) -> str:
    """Twelve years of made-up days at 1 degree with a warm spell from 24 November 1991:
    one plain series, one with the spell's first day given twice, and one without a region."""
    days = spark.range(12 * 365).selectExpr("date_add(date'1986-01-01', cast(id as int)) AS day").selectExpr(
        "day", "IF(day BETWEEN date'1991-11-24' AND date'1991-12-04', 5D, 1D) AS temp")
    again = spark.sql("SELECT date'1991-11-24' AS day, 6D AS temp, 'STAT 2' AS region")
    series = spark.createDataFrame([("STAT 1",), ("STAT 2",), (None,)], "region string")
    days.crossJoin(series).unionByName(again).selectExpr(
        "date_format(day, 'MM/dd/yyyy') AS READ_DATE", "cast(dayofyear(day) as string) AS JULIAN",
        "region AS ESR_REGION", "year(day) AS YEAR", "temp AS MEANSST").write.parquet(f"{folder}/sst_region_daily.parquet")
    return str(folder)


def _series_exchanges(plan: str) -> int:
    """Shuffles of landed rows with a region; a reused one counts once."""
    parts = [p.split("FileScan")[0] for p in re.split(r"[:+]- Exchange hashpartitioning\(esr_region", plan)[1:]]
    return sum("isnull(ESR_REGION" not in p for p in parts)


def test_area_heatwave_jobs_shuffle_the_series_once(spark, tmp_path):
    data_dir = _land_spells(spark, tmp_path)
    with _no_broadcast(spark):
        for job in (heatwaves.area_heatwave_days, heatwaves.heatwave_extent):
            plan = _plan(job(spark, data_dir))
            assert _series_exchanges(plan) == 1, plan


def test_area_heatwave_days_of_repeated_days_and_rows_without_region(spark, tmp_path):
    found = heatwaves.area_heatwave_days(spark, _land_spells(spark, tmp_path))
    seasons = {(r[0], r[1]): (r[2], r[3]) for r in found.collect()}
    assert len(seasons) == 3 * 13
    assert {k: v for k, v in seasons.items() if v != (0, 0)} == {
        ("STAT 1", 1991): (1, 7), ("STAT 1", 1992): (0, 4), ("STAT 2", 1991): (1, 8), ("STAT 2", 1992): (0, 4)}


def test_heatwave_extent_of_repeated_days_and_rows_without_region(spark, tmp_path):
    found = heatwaves.heatwave_extent(spark, _land_spells(spark, tmp_path))
    days = {(str(r["date"]), r["area_type"]): (r["series"], r["in_heatwave"]) for r in found.collect()}
    assert len(days) == 12 * 365
    assert days["1991-11-24", "area"] == (3, 3) and days["1991-12-04", "area"] == (2, 2)
    assert days["1991-12-05", "area"] == (2, 0)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bottom_clip_beyond_the_broadcast_limit(spark, data_root, tmp_path):
    from seastate.plans import bottom

    for folder in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{folder}"
        lookup = bottom.write_lookup(spark, data_dir, str(tmp_path / folder / "lookup"))
        cube = read_table(spark, data_dir, "bottom_temp_cube")
        small = bottom.clip_cube(cube, lookup)
        large = bottom.clip_cube(cube, lookup, broadcast_limit=0)
        want = _rows(small)
        assert want, folder
        assert _rows(large) == want, folder
    with _no_broadcast(spark):
        plan = _plan(bottom.clip_cube(cube, lookup, broadcast_limit=0))
    # The cube's repartition by cell, reused by the join and the copy
    # removal, and the lookup's side of the join.
    assert plan.count("Exchange hashpartitioning") == 2, plan
