"""Global row positions without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
``with_position`` numbers rows in a total order instead by range
partitioning and sorting them, counting the rows of each partition
(one small row per partition), turning the counts into offsets, and
adding each row's index inside its partition.  The tagged rows are
checkpointed to the session's checkpoint folder first, so the counts and
the numbered rows come from one and the same partitioning, also when a
lost executor forces a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.session import shared_dir

# monotonically_increasing_id() keeps the partition index above bit 33.
_ROW_BITS = 33


def with_position(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row ordered by ``order_cols``.

    ``order_cols`` must order the rows totally (no two rows equal on all
    of them), otherwise tied rows are numbered in an arbitrary order.
    """
    shared_dir(df.sparkSession)
    sorted_rows = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    pid = F.spark_partition_id()
    tagged = sorted_rows.select(
        "*", pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _ROW_BITS)).alias("_row"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: small whatever the size of the data.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_row") + 1).cast("long").alias(name))
