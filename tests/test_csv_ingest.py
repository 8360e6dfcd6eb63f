"""Landed CSV files of the regional service.  The rows are made up for these tests."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from seastate.plans import regional_sst
from seastate.sources import csv_files
from seastate.sources.csv_files import MissingColumnError
from seastate.sources.sinks import staged

NAMES = ["READ_DATE", "JULIAN", "ESR_REGION", "YEAR", "MEANSST"]
ROWS = [("01/02/2020", "2", "NBS", 2020, 1.5), ("01/03/2020", "3", 'a "quoted", region', 2020, -0.1), ("01/03/2020", "3", "two\r\nlines\n", 2020, 1e-17),
        ("01/03/2020", "003", "  007 ", 2020, None), ("01/04/2020", "4", "", 2020, 3.25), ("01/05/2020", "5", "Bering—море", 2020, 0.1 + 0.2),
        ("2020-01-06", "6", "NBS", 2020, 1.0), ("", "7", "NBS", 2020, 1.0), ("01/02/2020", "2", "NBS", 2020, 1.5)]


def land(folder, name: str, rows: list[tuple], order: list[int], case=str.upper, mark: str = "") -> None:
    folder.mkdir(exist_ok=True)
    with open(folder / name, "w", newline="", encoding="utf-8") as f:
        f.write(mark)
        out = csv.writer(f)
        out.writerow([case(NAMES[k]) for k in order])
        for row in rows:
            out.writerow(["" if row[k] is None else repr(row[k]) if isinstance(row[k], float) else row[k] for k in order])


def loaded(spark, folder, out) -> list[tuple]:
    return sorted(map(tuple, regional_sst.ingest_regional_csv(spark, str(folder), str(out)).collect()), key=repr)


def expected(spark, out) -> list[tuple]:
    raw = spark.createDataFrame(ROWS, "READ_DATE string, JULIAN string, ESR_REGION string, YEAR int, MEANSST double")
    paths = regional_sst.ingest_regional_sst(spark, raw, str(out))
    return sorted((tuple(r[c] for c in regional_sst.CLEAN_COLUMNS) for r in spark.read.parquet(paths["clean"]).collect()), key=repr)


def test_files_with_own_headers_load_as_the_rows_do(spark, tmp_path):
    folder = tmp_path / "landed"
    land(folder, "a.csv", ROWS[:4], [0, 1, 2, 3, 4])
    land(folder, "b.csv", ROWS[4:], [4, 2, 0, 3, 1], str.lower, "\ufeff")
    wanted = expected(spark, tmp_path / "rows")
    assert loaded(spark, folder, tmp_path / "one") == wanted and len(wanted) == 6
    assert (dt.date(2020, 1, 4) in {r[1] for r in wanted if r[0] == ""}) and {"  007 ", "two\r\nlines\n"} <= {r[0] for r in wanted}
    report = spark.read.parquet(str(tmp_path / "one" / "report")).first()
    assert tuple(report) == (9, 2, 1, 6)
    reasons = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "one" / "quarantine")).select("READ_DATE", "reject_reason").collect())
    assert reasons == [("", "empty READ_DATE"), ("2020-01-06", "READ_DATE is not MM/dd/yyyy")]


def test_landing_a_file_again_changes_nothing(spark, tmp_path):
    folder = tmp_path / "landed"
    land(folder, "a.csv", ROWS, [3, 4, 0, 1, 2])
    before = loaded(spark, folder, tmp_path / "one")
    land(folder, "again.csv", ROWS, [0, 1, 2, 3, 4])
    land(folder, "header_only.csv", [], [0, 1, 2, 3, 4])
    assert loaded(spark, folder, tmp_path / "two") == before == expected(spark, tmp_path / "rows")


def test_a_file_without_a_column_is_named(spark, tmp_path):
    folder = tmp_path / "landed"
    land(folder, "good.csv", ROWS, [0, 1, 2, 3, 4])
    land(folder, "short.csv", ROWS, [0, 1, 2, 3])
    with pytest.raises(MissingColumnError, match="short.csv has no column MEANSST"):
        loaded(spark, folder, tmp_path / "out")


def test_no_line_is_sorted_to_find_the_headers(spark, tmp_path, monkeypatch):
    folder, plans = tmp_path / "landed", []
    land(folder, "a.csv", ROWS, [0, 1, 2, 3, 4])
    land(folder, "b.csv", ROWS, [4, 2, 3, 1, 0], str.lower)

    def noted(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staged(df, job)

    monkeypatch.setattr(csv_files, "staged", noted)
    with csv_files.csv_folder(spark, str(folder), NAMES) as rows:
        assert rows.count() == 2 * len(ROWS)
    assert len(plans) > 1 and not [p for p in plans if "Sort" in p]
