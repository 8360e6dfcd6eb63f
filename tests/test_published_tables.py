"""The four-panel figure's tables are published together.  The pages are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from seastate.plans import feed, four_panel, heatwaves
from seastate.sources import versions
from seastate.sources.tables import SCHEMAS

AREAS = ["Northern Bering Sea", "Southeastern Bering Sea"]


def page(number: int, area: str, first: dt.date, days: int, base: float) -> tuple:
    records = [{"READ_DATE": f"{first + dt.timedelta(days=d)}T00:00:00Z", "MEANSST": base + d % 7 / 10, "ECOSYSTEM_SUB": area} for d in range(days)]
    return number, dt.datetime(2021, 1, 1) + dt.timedelta(days=number), "", json.dumps(records)


OLD = [page(k, area, dt.date(year, 12, 1), 40, float(k)) for k, (area, year) in enumerate((a, y) for a in AREAS for y in (1990, 1991, 2019))]
NEW = [page(20, AREAS[0], dt.date(2019, 12, 20), 60, 9.0), page(21, AREAS[1], dt.date(2020, 3, 1), 10, 9.0)]


def rows(df) -> list[str]:
    return sorted(map(repr, df.collect()))


def published(spark, root: str) -> dict[str, list[str]]:
    folder = versions.current_version(spark, root)
    return {table: rows(spark.read.parquet(f"{folder}/{table}")) for table in four_panel.VALUES}


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory):
    """The tables after the old and after all pages."""
    root = str(tmp_path_factory.mktemp("undisturbed"))
    frame = lambda pages: spark.createDataFrame(pages, SCHEMAS["sst_feed_pages"])
    four_panel.update_four_panels(spark, frame(OLD), root)
    old = published(spark, root)
    report = four_panel.update_four_panels(spark, frame(OLD + NEW), root).collect()
    return old, published(spark, root), report


def test_tables_are_those_of_their_own_queries(spark, undisturbed):
    _, new, report = undisturbed
    daily = feed.daily_from_pages(spark.createDataFrame(NEW[::-1] + OLD, SCHEMAS["sst_feed_pages"]))
    cats = heatwaves.Heatwaves(heatwaves.feed_series(daily)).categories()
    assert new["overlay"] == rows(feed.season_overlay_of(daily)) and new["captions"] == rows(heatwaves.caption_anchors_of(cats))
    assert len(new["heatwaves"]) > 60
    assert {r["table"]: r["rows"] for r in report} == {table: len(found) for table, found in new.items()}
    assert {r["data_date"] for r in report} == {dt.date(2020, 3, 10)}


@pytest.mark.parametrize("stop", range(4))
def test_readers_never_see_a_mix(spark, undisturbed, tmp_path, monkeypatch, stop):
    old, new, _ = undisturbed
    root, calls, write = str(tmp_path), [], versions.write_table
    frame = spark.createDataFrame(OLD + NEW, SCHEMAS["sst_feed_pages"])
    four_panel.update_four_panels(spark, spark.createDataFrame(OLD, SCHEMAS["sst_feed_pages"]), root)

    def stopped(df, path):
        if len(calls) == stop:
            raise RuntimeError("stopped")
        calls.append(path)
        write(df, path)

    with monkeypatch.context() as m:
        m.setattr(versions, "write_table", stopped)
        if stop == 3:  # all tables are written, but not yet current
            m.setattr(versions, "_markers", lambda *a, real=versions._markers: real(*a) if len(calls) < 3 else stopped(None, ""))
        with pytest.raises(RuntimeError, match="stopped"):
            four_panel.update_four_panels(spark, frame, root)
    assert published(spark, root) == old
    for _ in range(2):  # the second run has no new pages
        four_panel.update_four_panels(spark, frame, root)
        assert published(spark, root) == new


def test_a_page_rewrites_only_its_bucket(spark, tmp_path):
    files = lambda: {str(p.relative_to(tmp_path)) for p in tmp_path.glob("daily/decade=*/bucket=*/*.parquet")}
    feed.apply_feed_pages(spark, spark.createDataFrame(OLD, SCHEMAS["sst_feed_pages"]), str(tmp_path))
    before = files()
    feed.apply_feed_pages(spark, spark.createDataFrame([page(30, AREAS[0], dt.date(1991, 12, 5), 3, 7.0)], SCHEMAS["sst_feed_pages"]), str(tmp_path))
    folder = lambda names: {name.rsplit("/", 1)[0] for name in names}
    gone = folder(before - files())
    assert len(gone) == 1 == len(folder(files() - before)) and len(folder(before)) >= 4
    assert rows(feed.daily_table(spark, str(tmp_path)).filter("meansst >= 7")) != []


def test_no_version_before_the_first(spark, tmp_path):
    assert versions.current_version(spark, str(tmp_path)) is None
    (report,) = {tuple(r)[1:] for r in four_panel.update_four_panels(spark, spark.createDataFrame([], SCHEMAS["sst_feed_pages"]), str(tmp_path))
                 .filter("table <> 'captions'").collect()}
    assert report == (0, 0, None)
