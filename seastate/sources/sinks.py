"""Writers for job outputs.

Partitioned tables are written with dynamic partition overwrite, so a
job replaces exactly the partitions it produces and a rerun of the same
job on the same input leaves the same table.

Before a partitioned write the rows are rebalanced on the partition
columns: adaptive execution then merges small shuffle partitions and
splits large ones, so each task writes few partition folders (few files)
and a large partition value is spread over several tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from seastate.session import run_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write (replace) a whole Parquet table."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def append_missing(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows whose key the table does not hold yet, so that a
    repeated append changes nothing.  Only the table's partitions that ``df``
    has rows for are compared."""
    if table_exists(df.sparkSession, path):
        held = df.sparkSession.read.parquet(path)
        for column in partition_by or []:
            held = held.filter(held[column].isin([r[0] for r in df.select(column).distinct().collect()]))
        df = df.join(held.select(*key), key, "left_anti").select(*df.columns)
    append_table(df, path, partition_by)


@contextmanager
def staged(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` computed once: written to a new folder, read back, and removed
    when the block ends."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line and missing values written as NA."""
    df.write.mode("overwrite").option("header", True).option("nullValue", "NA").csv(path)


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written table with its columns in the given order."""
    return spark.read.parquet(path).select(*columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table exists at ``path``."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to the end at ``path``."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)
