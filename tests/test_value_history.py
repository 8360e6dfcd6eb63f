"""The history gives the daily values of any earlier time, however pages landed."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from seastate.plans import feed, value_history


def _page(page_id, hour, *values):
    """A made-up service page with the values of 1 May and the days after it."""
    records = [{"READ_DATE": f"2021-05-0{k + 1}T12:00:00Z", "MEANSST": v, "ECOSYSTEM_SUB": "Shelf"} for k, v in enumerate(values)]
    return page_id, dt.datetime(2021, 6, 1, hour), json.dumps(records)


PAGES = [_page(1, 1, "4.0", None), _page(2, 2, "4.0", None), _page(3, 3, "5.0", "1.0"), _page(4, 4, "4.0", None),
         _page(5, 4, None, "2.0"), _page(6, 5, "4.0", "2.0")]


def test_late_pages_take_their_place(spark, tmp_path):
    pages = lambda rows: spark.createDataFrame(rows, "page_id long, fetched_at timestamp, body string")
    for landed in ([PAGES[4:], PAGES[:1], PAGES[1:5]], [PAGES]):
        folder = str(tmp_path / str(len(landed)))
        for rows in landed:
            path = value_history.apply_to_history(spark, pages(rows), folder)
        history = spark.read.parquet(path).select(*value_history.COLUMNS)
        at = lambda hour: dt.datetime(2021, 6, 1, hour)
        first = [tuple(r)[2:] for r in history.filter("day(date) = 1").orderBy("version").collect()]
        assert first == [(1, 4.0, at(1), at(3)), (2, 5.0, at(3), at(4)), (3, None, at(4), at(5)), (4, 4.0, at(5), None)]
        second = [tuple(r)[2:] for r in history.filter("day(date) = 2").orderBy("version").collect()]
        assert second == [(1, None, at(1), at(3)), (2, 1.0, at(3), at(4)), (3, 2.0, at(4), None)]
    for hour in (0, 2, 4):
        then = feed.daily_from_pages(pages(PAGES).filter(F.col("fetched_at") <= F.lit(at(hour))))
        assert set(value_history.values_as_of(history, at(hour)).collect()) == set(then.select("ecosystem_sub", "date", "meansst").collect())
