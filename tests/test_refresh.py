"""Refreshing written tables: untouched years, withdrawn years, the CSV extract
and membership in polygon layers."""

from __future__ import annotations

import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from seastate.plans import bottom


def year_files(table: str) -> dict[str, dict[str, str]]:
    """Digest of every data file, by year folder."""
    found: dict[str, dict[str, str]] = {}
    for path in glob.glob(f"{table}/year=*/*.parquet"):
        with open(path, "rb") as f:
            found.setdefault(path.split("/")[-2], {})[os.path.basename(path)] = hashlib.sha256(f.read()).hexdigest()
    return found


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("moved", [False, True])
def test_withdrawn_year_is_emptied(spark, small, tmp_path, moved):
    data, table = tmp_path / "data", str(tmp_path / "clip")
    data.mkdir()
    for path in glob.glob(f"{small}/*.parquet"):
        if not path.endswith("bottom_temp_cube.parquet"):
            os.symlink(path, data / os.path.basename(path))
    cube = spark.read.parquet(f"{small}/bottom_temp_cube.parquet")
    bottom.write_clip(bottom.hindcast_clip(spark, small, bottom.lookup_table(spark, small)), table)
    before = year_files(table)
    year = F.year(F.timestamp_seconds(F.col("ocean_time") - 2208988800))
    gone = (year == 2000) & (F.col("run") == "hindcast")
    # Moved rows stay in the cube, in a cell that the lookup does not have.
    outside = cube.withColumn("xi_rho", F.when(gone, F.lit(-1)).otherwise(F.col("xi_rho")).cast(cube.schema["xi_rho"].dataType))
    (outside if moved else cube.filter(~gone)).write.parquet(str(data / "bottom_temp_cube.parquet"))
    assert bottom.bottom_clip_year_refresh(spark, str(data), [2000], table).count() == 0
    after = year_files(table)
    assert {y: f for y, f in after.items() if y != "year=2000"} == {y: f for y, f in before.items() if y != "year=2000"}
