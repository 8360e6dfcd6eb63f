"""Checks of the subregion SST service: how much its early values are revised
later, and whether it agrees with the regional series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.functions.dates import utc_date
from seastate.plans import feed, regional_sst
from seastate.sources.tables import read_table

# Regional series and the service's subregion for the same waters.
SAME_WATERS = {"NBS": "Northern Bering Sea", "EBS": "Southeastern Bering Sea"}


def revisions(records: DataFrame) -> DataFrame:
    """Earlier values against the current one per subregion and age in days.

    ``records`` are valid service records.  The current value of a day is
    that of the latest page; the window holds one day of one subregion, as
    often as it was fetched.
    """
    day = Window.partitionBy("ecosystem_sub", "date")
    current = F.max_by(F.struct("meansst", "page_id"), F.struct("fetched_at", "page_id", "position")).over(day)
    earlier = (records.withColumn("current", current)
               .filter(F.col("meansst").isNotNull() & F.col("current.meansst").isNotNull()
                       & (F.col("page_id") != F.col("current.page_id"))))
    now = F.col("current.meansst")
    return (earlier.groupBy("ecosystem_sub", F.datediff(utc_date("fetched_at"), "date").alias("lag_days"))
            .agg(F.count("*").alias("records"), F.count_if(F.col("meansst") != now).alias("revised"),
                 F.avg("meansst").alias("mean_earlier"), F.avg(now).alias("mean_current"),
                 F.avg(F.abs(now - F.col("meansst"))).alias("mean_abs_revision")))


def feed_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far early service values lie from the current ones."""
    return revisions(feed.page_records(read_table(spark, data_dir, "sst_feed_pages")).filter("valid"))


def source_agreement(regional: DataFrame, service: DataFrame) -> DataFrame:
    """Common days, mean difference (service minus regional), root mean square
    difference and correlation of both sources per region and calendar year."""
    pairs = F.create_map(*[F.lit(v) for pair in SAME_WATERS.items() for v in pair])
    ours = (regional.filter(F.col("esr_region").isin(list(SAME_WATERS)) & F.col("meansst").isNotNull())
            .select(pairs[F.col("esr_region")].alias("ecosystem_sub"), F.col("read_date").alias("date"), F.col("meansst").alias("x")))
    theirs = (service.filter(F.col("ecosystem_sub").isin(list(SAME_WATERS.values())) & F.col("meansst").isNotNull())
              .select("ecosystem_sub", "date", F.col("meansst").alias("y")))
    difference = F.col("y") - F.col("x")
    both = difference.isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    found = (ours.join(theirs, ["ecosystem_sub", "date"], "full").groupBy("ecosystem_sub", F.year("date").alias("year"))
             .agg(F.count_if(both).alias("both_days"), F.count_if(F.col("y").isNull()).alias("regional_only_days"),
                  F.count_if(F.col("x").isNull()).alias("service_only_days"), F.avg(difference).alias("mean_difference"),
                  F.sqrt(F.avg(difference * difference)).alias("rmse"),
                  ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"),
                  F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("r")))
    codes = F.create_map(*[F.lit(v) for code, name in SAME_WATERS.items() for v in (name, code)])
    return found.select(codes[F.col("ecosystem_sub")].alias("esr_region"), "year", "ecosystem_sub", "both_days",
                        "regional_only_days", "service_only_days", "mean_difference", "rmse",
                        F.when(F.col("varies"), F.col("r")).alias("correlation"))


def sst_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the service and the regional series agree, per region and year."""
    return source_agreement(regional_sst.load_clean(spark, data_dir), feed.load_daily(spark, data_dir))
