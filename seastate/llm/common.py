"""Helpers shared by the corpus operators: written intermediate tables and
batches of whole texts of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.session import run_dir

# Text bytes handled at once inside a task; a longer text is a batch of its own.
BATCH_BYTES = 4 << 20


_listening: list[list[Scratch]] = []


@contextmanager
def cleared() -> Iterator[None]:
    """Remove all intermediate tables begun inside the block when it ends."""
    _listening.append([])
    try:
        yield
    finally:
        for scratch in _listening.pop():
            for name in list(scratch.written):
                scratch.drop_path(name)


class Scratch:
    """Intermediate tables of one run, written to the folder all executors share.

    A written table cuts lineage and survives lost executors.  ``drop``
    removes a table this object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)
        # Tables are held too: the id of one that was let go could name another.
        self.written: dict[int, tuple[str, DataFrame]] = {}
        for begun in _listening[-1:]:
            begun.append(self)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.written[id(table)] = path, table
        return table

    def drop(self, table: DataFrame) -> None:
        self.drop_path(id(table))

    def drop_path(self, name: int) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.written.pop(name)[0])
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def free_prefix(documents: DataFrame, *names: str) -> str:
    """Underscores that make none of the names one of the documents' columns."""
    taken, prefix = {c.lower() for c in documents.columns}, "_"
    while any(f"{prefix}{name}" in taken for name in names):
        prefix += "_"
    return prefix


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` text bytes, or one row."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def held_out(doc_id: Column) -> Column:
    """Documents no model learns from: a third of them, chosen by their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def shipped(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast an object of bounded size; tasks call the result to get it."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
