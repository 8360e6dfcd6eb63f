"""Several tables published together as one version.

A version's tables are written to a folder of their own.  Only when all of them
are complete does an empty marker file, created in one step, make the version
the current one.  Readers look up the newest marker, so they see all tables of
one version and never a mix, whenever a job stops.  Folders of earlier versions
stay for readers still using them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from seastate.sources.sinks import write_table


def _markers(spark: SparkSession, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/published")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the current version's tables; None before the first one."""
    files, markers = _markers(spark, root)
    names = [status.getPath().getName() for status in files.listStatus(markers)] if files.exists(markers) else []
    return f"{root}/versions/{max(names)}" if names else None


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` and make them current all at once; returns their folder."""
    before = current_version(spark, root)
    number = int(before.rsplit("/", 1)[1].split("-")[0]) + 1 if before else 1
    # The random part keeps the remains of a stopped attempt apart.
    name = f"{number:012d}-{uuid.uuid4().hex[:12]}"
    for table, df in tables.items():
        write_table(df, f"{root}/versions/{name}/{table}")
    files, markers = _markers(spark, root)
    files.createNewFile(spark._jvm.org.apache.hadoop.fs.Path(markers, name))
    return f"{root}/versions/{name}"
