"""Structured Streaming versions of the ingest jobs.

Each job reads a landing folder as a file stream and keeps a table
current.  Progress lives in a checkpoint folder, so a stopped job resumes
with the first unprocessed files; every sink is an idempotent upsert,
so a batch that is replayed after a failure changes nothing.

* ``start_regional_ingest``: landed regional rows -> clean daily table
  (idempotent upsert: rows already in the table are skipped, so copies
  arriving in later batches count once) and a quarantine table.
* ``start_feed_upsert``: service pages -> the daily subregion table,
  applied batch by batch with the order-independent upsert of
  :func:`seastate.plans.feed.apply_feed_pages`.
* ``start_heatwave_status``: the same upsert, then the heatwave status of
  every subregion the batch touched, from the days around the new values on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seastate.plans import feed
from seastate.plans.regional_sst import CLEAN_COLUMNS, parsed_rows
from seastate.session import run_dir
from seastate.sources.sinks import append_table, overwrite_partitions, read_back, table_exists
from seastate.sources.tables import SCHEMAS, table_path
from seastate.streaming.status import STATUS_COLUMNS, STATUS_SCHEMA, update_status


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table as a file stream with its declared schema.

    A table stored as a folder is watched as such; a table stored as one
    file is watched in its parent folder through a file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


# ---------------------------------------------------------------- regional rows

def apply_regional_rows(spark: SparkSession, batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Add one batch of landed rows to the clean and quarantine tables.

    Accepted rows already in the clean table (compared on every column,
    nulls equal) are skipped, so a copy arriving in a later batch, or a
    replayed batch, adds nothing; only the clean partitions of the years
    the batch touches are read for that test.  Rejected rows land in the
    quarantine partition of the batch, which a replay overwrites.
    """
    parsed = parsed_rows(batch)
    clean = parsed.filter(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS).distinct()
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
        F.col("read_date_text").alias("READ_DATE"), F.col("julian_text").alias("JULIAN"),
        F.col("esr_region").alias("ESR_REGION"), F.col("year").alias("YEAR"),
        F.col("meansst").alias("MEANSST"), "reject_reason", F.lit(batch_id).cast("long").alias("batch_id"))
    overwrite_partitions(rejected, f"{table_dir}/quarantine", ["batch_id"])
    target = f"{table_dir}/clean"
    if table_exists(spark, target):
        # The years of one batch are a handful of values, used to prune partitions.
        years = [r[0] for r in clean.select("year").distinct().collect()]
        have = spark.read.parquet(target).filter(F.col("year").isin(years)).select(*CLEAN_COLUMNS)
        same = None
        for c in CLEAN_COLUMNS:
            eq = clean[c].eqNullSafe(have[c])
            same = eq if same is None else same & eq
        clean = clean.join(have, same, "left_anti")
    append_table(clean, target, partition_by=["year"])


def start_regional_ingest(rows: DataFrame, table_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream of landed regional rows into the clean table.

    The streaming checkpoint records which files were applied, so a
    restart continues with the first unapplied file; the upsert makes a
    replayed batch harmless.  No streaming state is kept: repeats are
    found in the clean table itself.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_regional_rows(batch.sparkSession, batch, table_dir, batch_id)

    w = (rows.writeStream.foreachBatch(apply)
         .option("checkpointLocation", f"{table_dir}/_checkpoints/rows"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def regional_sst_stream_ingest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Ingest landed regional rows as a stream; returns the clean table."""
    out = table_dir or run_dir(spark, "regional_stream")
    start_regional_ingest(stream_table(spark, data_dir, "sst_region_daily"), out).awaitTermination()
    return read_back(spark, f"{out}/clean", CLEAN_COLUMNS)


# ---------------------------------------------------------------- feed pages

def start_feed_upsert(pages: DataFrame, table_dir: str, on_batch=None,
                      available_now: bool = True) -> StreamingQuery:
    """Apply each micro-batch of pages to the daily subregion table.

    The upsert skips pages already applied and rebuilds touched years
    from the full record history, so a replayed batch is harmless; the
    streaming checkpoint keeps restarts from re-reading applied files.
    ``on_batch(spark, table_paths, batch_pages)`` runs after each upsert.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        paths = feed.apply_feed_pages(spark, batch, table_dir)
        if on_batch is not None:
            on_batch(spark, paths, batch)

    w = (pages.writeStream.foreachBatch(apply)
         .option("checkpointLocation", f"{table_dir}/_checkpoints/pages"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def subregion_feed_stream(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply service pages as a stream; returns the daily subregion table."""
    out = table_dir or run_dir(spark, "feed_stream")
    start_feed_upsert(stream_table(spark, data_dir, "sst_feed_pages"), out).awaitTermination()
    return read_back(spark, feed.feed_table_paths(out)["daily"], feed.DAILY_COLUMNS)


# ---------------------------------------------------------------- heatwave status

def _refresh_status(status_path: str):
    def run(spark: SparkSession, paths: dict[str, str], batch: DataFrame) -> None:
        if not table_exists(spark, paths["daily"]):
            return
        recs = feed.page_records(batch.select("page_id", "fetched_at", "body")).filter("valid")
        changed = recs.select(F.col("ecosystem_sub").alias("region"), "date").distinct()
        daily = read_back(spark, paths["daily"], feed.DAILY_COLUMNS)
        update_status(daily.select(F.col("ecosystem_sub").alias("region"), "date", F.col("meansst").alias("temp")), changed, status_path)
    return run


def start_heatwave_status(pages: DataFrame, table_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the daily table and each touched subregion's heatwave status current.

    The status knows only the pages applied here: if another job applied some
    to the same tables, start with a new status by removing ``status``.
    """
    return start_feed_upsert(pages, table_dir, on_batch=_refresh_status(f"{table_dir}/status"),
                             available_now=available_now)


def heatwave_stream_status(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Stream service pages and return every subregion's heatwave status."""
    out = table_dir or run_dir(spark, "heatwave_status")
    start_heatwave_status(stream_table(spark, data_dir, "sst_feed_pages"), out).awaitTermination()
    # The region partition values are read as text, never type-inferred.
    return spark.read.schema(STATUS_SCHEMA).parquet(f"{out}/status").select(*STATUS_COLUMNS)
