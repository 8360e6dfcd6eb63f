"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest estimated in-memory size of a side that is broadcast by hand.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for job outputs and checkpoints.

    Uses the checkpoint folder the session names in ``spark.checkpoint.dir``
    (or one set on the SparkContext).  Only a local-mode session without
    that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="seastate-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def _width(dt: T.DataType) -> int:
    """Rough in-memory bytes of one value; strings and nested values are
    charged a generous flat size."""
    if isinstance(dt, (T.ByteType, T.BooleanType)):
        return 1
    if isinstance(dt, (T.ShortType,)):
        return 2
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(dt, T.StructType):
        return sum(_width(f.dataType) for f in dt.fields)
    if isinstance(dt, (T.ArrayType, T.MapType)):
        return 256
    return 48


def estimated_bytes(df: DataFrame) -> int:
    """Row count times an estimated row width: a size bound used before
    broadcasting a table that was already materialised."""
    width = sum(_width(f.dataType) for f in df.schema.fields) + 16
    return df.count() * width


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the measured size is under ``limit``.

    Meant for tables that are cheap to count (small lookups, written
    tables).  Larger tables are returned unchanged so that the join falls
    back to a shuffled sort-merge join.
    """
    if estimated_bytes(df) <= limit:
        return F.broadcast(df)
    return df
