"""Streaming jobs fed in several landings, stopped and restarted in
between, end with the same tables as the batch jobs over all input."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from seastate.plans import feed, regional_sst
from seastate.sources.tables import read_table
from seastate.streaming import ingest, status


def _land(src_dir: str, landing: str, name: str, parts: list) -> None:
    """Write slices of a landed table as separate files of one folder."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    folder = f"{landing}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    for k, idx in enumerate(parts):
        pq.write_table(table.take(idx), f"{folder}/part-{k:03d}.parquet")


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_regional_stream_restarts_without_loss_or_repeats(spark, data_root):
    src = f"{data_root}/odd"
    n = pq.read_metadata(f"{src}/sst_region_daily.parquet").num_rows
    landing, tables = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="tables-")
    half = n // 2
    # First landing: the first half.  Second landing (after a restart): the
    # rest plus a copy of some first-half rows, so copies cross batches.
    _land(src, landing, "sst_region_daily", [list(range(half))])
    q = ingest.start_regional_ingest(ingest.stream_table(spark, landing, "sst_region_daily"), tables)
    q.awaitTermination()
    _land(src, landing, "sst_region_daily", [list(range(half)), list(range(half, n)) + list(range(0, half, 7))])
    q = ingest.start_regional_ingest(ingest.stream_table(spark, landing, "sst_region_daily", max_files=1), tables)
    q.awaitTermination()
    got = spark.read.parquet(f"{tables}/clean").select(*regional_sst.CLEAN_COLUMNS)
    want = regional_sst.clean_rows(read_table(spark, src, "sst_region_daily"))
    assert _rows(got, regional_sst.CLEAN_COLUMNS) == _rows(want, regional_sst.CLEAN_COLUMNS)
    rejected = spark.read.parquet(f"{tables}/quarantine").count()
    parsed = regional_sst.parsed_rows(spark.read.parquet(f"{landing}/sst_region_daily.parquet"))
    assert rejected == parsed.filter(F.col("reject_reason").isNotNull()).count()


def test_feed_stream_restarts_in_any_landing_order(spark, data_root):
    src = f"{data_root}/sf0.001"
    n = pq.read_metadata(f"{src}/sst_feed_pages.parquet").num_rows
    landing, tables = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="tables-")
    order = list(range(n))[::-1]
    # Pages land newest first, in three files; the last file repeats pages.
    parts = [order[: n // 3], order[n // 3: 2 * n // 3], order[2 * n // 3:] + order[:5]]
    _land(src, landing, "sst_feed_pages", parts[:1])
    ingest.start_feed_upsert(ingest.stream_table(spark, landing, "sst_feed_pages"), tables).awaitTermination()
    _land(src, landing, "sst_feed_pages", parts)
    ingest.start_heatwave_status(ingest.stream_table(spark, landing, "sst_feed_pages", max_files=1),
                                 tables).awaitTermination()
    got = spark.read.parquet(feed.feed_table_paths(tables)["daily"]).select(*feed.DAILY_COLUMNS)
    want = feed.load_daily(spark, src).select(*feed.DAILY_COLUMNS)
    assert _rows(got, feed.DAILY_COLUMNS) == _rows(want, feed.DAILY_COLUMNS)
    states = spark.read.schema(status.STATUS_SCHEMA).parquet(f"{tables}/status")
    series = want.select(F.col("ecosystem_sub").alias("region"), "date", F.col("meansst").alias("temp"))
    assert _rows(states, status.STATUS_COLUMNS) == _rows(status.heatwave_status(series), status.STATUS_COLUMNS)
