"""Subregion SST service pages: records, the upserted daily table, gap
fill and the subregion season overlay.

Each landed page holds a JSON array of daily records.  Pages may be
fetched twice, arrive out of order, and near-real-time pages repeat the
last weeks with provisional values that later pages revise.  The daily
table therefore keeps, per (subregion, day), the record of the page with
the latest ``fetched_at`` (ties: larger ``page_id``).  Choosing the
winner is a max-by aggregate, so the result is the same whatever the
order or grouping in which pages are applied.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.functions.dates import parse_iso_timestamp, utc_date
from seastate.plans.regional_sst import overlay_series
from seastate.session import run_dir
from seastate.sources.sinks import append_missing, append_table, overwrite_partitions, read_back, staged, table_exists
from seastate.sources.tables import read_table

# Records are parsed as text first so that one odd value cannot null a page.
RECORD_SCHEMA = "array<struct<READ_DATE:string,MEANSST:string,ECOSYSTEM_SUB:string>>"
RECORD_COLUMNS = ["page_id", "position", "fetched_at", "read_ts", "date", "meansst", "ecosystem_sub", "valid"]
RECORD_KEY = ["page_id", "position"]
DAILY_COLUMNS = ["ecosystem_sub", "date", "meansst", "page_id", "fetched_at"]
DAILY_SCHEMA = "ecosystem_sub string, date date, meansst double, page_id long, fetched_at timestamp"
BERING_SUBREGIONS = ["Northern Bering Sea", "Southeastern Bering Sea"]


def page_records(pages: DataFrame) -> DataFrame:
    """One row per element of each page's body array, with validity."""
    exploded = pages.select(
        "page_id", "fetched_at",
        F.posexplode(F.from_json("body", RECORD_SCHEMA)).alias("pos", "r"))
    read_ts = parse_iso_timestamp(F.col("r.READ_DATE"))
    out = exploded.select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "fetched_at",
        read_ts.alias("read_ts"),
        F.col("r.MEANSST").try_cast("double").alias("meansst"),
        F.col("r.ECOSYSTEM_SUB").alias("ecosystem_sub"),
    )
    return out.select(
        "page_id", "position", "fetched_at", "read_ts", utc_date("read_ts").alias("date"),
        "meansst", "ecosystem_sub",
        (F.col("read_ts").isNotNull() & F.col("ecosystem_sub").isNotNull()).alias("valid"))


def latest_values(records: DataFrame) -> DataFrame:
    """Winning record per (subregion, day): latest fetch, then larger page
    id (then later array position, for a page repeating a day)."""
    order = F.struct("fetched_at", "page_id", "position")
    payload = F.struct("meansst", "page_id", "fetched_at")
    won = (records.groupBy("ecosystem_sub", "date")
           .agg(F.max_by(payload, order).alias("w")))
    return won.select("ecosystem_sub", "date", "w.meansst", "w.page_id", "w.fetched_at")


def daily_from_pages(pages: DataFrame) -> DataFrame:
    """The daily subregion table as it results from all given pages."""
    return latest_values(page_records(pages).filter("valid"))


def load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_from_pages(read_table(spark, data_dir, "sst_feed_pages"))


# ---------------------------------------------------------------- upsert job

# Subregions are dealt to this many buckets, so that a page rewrites the files of
# its own decade and bucket only; a single year would make for very small files.
BUCKETS = 16
PARTS = ["decade", "bucket"]


def with_parts(rows: DataFrame) -> DataFrame:
    """Add the partition columns: decade of the date and subregion bucket."""
    return rows.withColumns({"decade": F.floor(F.year("date") / 10).cast("int") * 10, "bucket": F.pmod(F.xxhash64("ecosystem_sub"), F.lit(BUCKETS)).cast("int")})


def feed_table_paths(table_dir: str) -> dict[str, str]:
    return {
        "daily": f"{table_dir}/daily",
        "records": f"{table_dir}/records",
        "quarantine": f"{table_dir}/quarantine",
        "processed": f"{table_dir}/processed_pages",
    }


def apply_feed_pages(spark: SparkSession, pages: DataFrame, table_dir: str,
                     derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> dict[str, str]:
    """Merge new service pages into the daily subregion table.

    Order of work, each step safe to repeat after a stop:

    1. pages already listed in ``processed_pages`` are skipped; the others
       are parsed once;
    2. valid records go to ``records`` (partitioned by decade and
       subregion bucket), invalid ones to ``quarantine`` with their page id; a record
       already there, known by page id and position, is not added again;
    3. every partition of ``daily`` with new records is recomputed from
       ``records`` and replaced;
    4. the page ids are appended to ``processed_pages``.

    A stop before step 4 makes the next run repeat the same pages and leaves
    the tables an undisturbed run would have written.  ``derived`` names further
    tables by path, each with the function that makes it from the records; they
    are partitioned and kept current like ``daily``.
    """
    p = feed_table_paths(table_dir)
    new_pages = pages.select("page_id", "fetched_at", "body")
    if table_exists(spark, p["processed"]):
        done = spark.read.parquet(p["processed"]).select("page_id")
        new_pages = new_pages.join(done, "page_id", "left_anti")
    with staged(with_parts(page_records(new_pages)), "feed_records") as recs:
        valid = recs.filter("valid").drop("valid", "read_ts")
        append_missing(valid, p["records"], RECORD_KEY, PARTS)
        append_missing(recs.filter(~F.col("valid")).drop(*PARTS), p["quarantine"], RECORD_KEY)
        # The touched partitions are few values, used for partition pruning.
        touched: dict[int, list[int]] = {}
        for decade, bucket in valid.select(*PARTS).distinct().collect():
            touched.setdefault(decade, []).append(bucket)
        if touched:
            changed = reduce(or_, [(F.col("decade") == decade) & F.col("bucket").isin(buckets) for decade, buckets in touched.items()])
            for path, made in {p["daily"]: latest_values, **(derived or {})}.items():
                overwrite_partitions(with_parts(made(spark.read.parquet(p["records"]).filter(changed))), path, PARTS)
    append_table(new_pages.select("page_id", "fetched_at"), p["processed"])
    return p


def daily_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The upserted daily subregion table; no rows before the first valid page."""
    path = feed_table_paths(table_dir)["daily"]
    if not table_exists(spark, path):
        return spark.createDataFrame([], DAILY_SCHEMA)
    return read_back(spark, path, DAILY_COLUMNS)


def subregion_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily subregion table built by applying all landed pages."""
    table_dir = out_dir or run_dir(spark, "subregion_feed")
    p = apply_feed_pages(spark, read_table(spark, data_dir, "sst_feed_pages"), table_dir)
    return read_back(spark, p["daily"], DAILY_COLUMNS)


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every landed page, flagged valid or not."""
    return page_records(read_table(spark, data_dir, "sst_feed_pages")).select(*RECORD_COLUMNS)


# ---------------------------------------------------------------- gap fill

def complete_daily_axis(daily: DataFrame, key: str = "ecosystem_sub", date_col: str = "date",
                        value_col: str = "meansst") -> DataFrame:
    """Every (series, day) from the smallest to the largest day over all
    series; missing days get a null value and ``present`` false."""
    # The overall first and last day reach every series as one scalar subquery.
    bounds = daily.select(F.struct(F.min(date_col).alias("d0"), F.max(date_col).alias("d1"))).scalar()
    keys = daily.select(key).distinct()
    axis = keys.select(key, F.explode(F.sequence(bounds["d0"], bounds["d1"])).alias(date_col))
    have = daily.select(key, date_col, value_col, F.lit(True).alias("present"))
    out = axis.join(have, [key, date_col], "left")
    return out.select(key, date_col, value_col, F.coalesce("present", F.lit(False)).alias("present"))


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete daily axis for every subregion so gaps show as nulls."""
    return complete_daily_axis(load_daily(spark, data_dir))


def season_overlay_of(daily: DataFrame, regions: list[str] | None = None, first_year: int = 1986,
                      last_year: int = 2015) -> DataFrame:
    """Season overlay of a daily subregion table against a baseline."""
    o = overlay_series(daily.withColumn("year", F.year("date")), regions or BERING_SUBREGIONS, first_year, last_year,
                       "ecosystem_sub", "date", "meansst", "year")
    return o.select("ecosystem_sub", "series", "season_year", "overlay_date", "meansst")


def subregion_season_overlay(spark: SparkSession, data_dir: str, regions: list[str] | None = None,
                             first_year: int = 1986, last_year: int = 2015) -> DataFrame:
    """Season overlay of the Bering Sea subregions against a baseline."""
    return season_overlay_of(load_daily(spark, data_dir), regions, first_year, last_year)
