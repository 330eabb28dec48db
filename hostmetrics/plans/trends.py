"""Trend and growth of service sizes from stored daily figures, so that no run reads the whole history again."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostmetrics.functions.times import DAY, utc_date
from hostmetrics.operators.trend import window_growth
from hostmetrics.plans.history import REPORT_AS_OF
from hostmetrics.plans.stored import JOB, update_daily
from hostmetrics.sources.warehouse import Warehouse, work_warehouse

GROWTH_DAYS = 30
DAILY_SIZES = (
    "service_id bigint, day date, samples bigint, mean_time double, mean_mb double, time_squares double, products double, "
    "first_ts timestamp, first_mb decimal(10,2), last_ts timestamp, last_mb decimal(10,2)"
)


def daily_sizes(samples: DataFrame) -> DataFrame:
    """What a straight line through the sizes of a service needs to know of each UTC day.

    Times are in days since midnight.  ``time_squares`` and ``products`` are sums of squared deviations from the day's mean
    time, and of their products with the deviations of the size.  Samples without a size are left out.
    """
    day_micros = DAY * 1_000_000
    time, size = F.pmod(F.unix_micros("ts"), F.lit(day_micros)) / day_micros, F.col("size_mb").cast("double")
    return samples.where("size_mb is not null").groupBy("service_id", utc_date("ts").alias("day")).agg(
        F.count("*").alias("samples"), F.avg(time).alias("mean_time"), F.avg(size).alias("mean_mb"),
        F.regr_sxx(size, time).alias("time_squares"), F.regr_sxy(size, time).alias("products"),
        F.min("ts").alias("first_ts"), F.min_by("size_mb", "ts").alias("first_mb"),
        F.max("ts").alias("last_ts"), F.max_by("size_mb", "ts").alias("last_mb"),
    )


def merged_trends(days: DataFrame, as_of: date) -> DataFrame:
    """Line through all sizes of every service and its growth over the last 30 days, from rows of :func:`daily_sizes`.

    The line is the one through the single samples: deviations within the days and between their means add up.
    """
    of_service = Window.partitionBy("service_id")  # a row per day
    weight = F.col("samples")
    time = F.date_diff("day", F.lit(as_of)) + F.col("mean_time")
    days = days.withColumn("time", time).withColumn("total", F.sum(weight).over(of_service))
    for column, mean in (("time", "centre"), ("mean_mb", "centre_mb")):
        days = days.withColumn(mean, F.sum(weight * F.col(column)).over(of_service) / F.col("total"))
    apart = F.col("time") - F.col("centre")
    lines = days.groupBy("service_id").agg(
        F.first("total").alias("points"), F.first("centre").alias("centre"), F.first("centre_mb").alias("centre_mb"),
        F.sum(F.col("time_squares") + weight * apart * apart).alias("squares"),
        F.sum(F.col("products") + weight * apart * (F.col("mean_mb") - F.col("centre_mb"))).alias("products"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )
    slope = F.when(F.col("first_ts") < F.col("last_ts"), F.col("products") / F.col("squares"))
    recent = days.where(F.col("day") >= F.lit(as_of - timedelta(days=GROWTH_DAYS)))
    ends = [F.struct(F.col(f"{end}_ts").alias("ts"), F.col(f"{end}_mb").alias("size_mb")) for end in ("first", "last")]
    ends = recent.select("service_id", F.inline(F.array(*ends)))
    growth = window_growth(ends, ["service_id"], "size_mb", as_of, GROWTH_DAYS).select("service_id", "growth_per_day")
    return lines.withColumn("slope", slope).join(growth, "service_id", "left").select(
        "service_id", "points", F.col("slope").alias("slope_mb_per_day"),
        (F.col("centre_mb") - F.col("slope") * F.col("centre")).alias("fitted_at_as_of"), "growth_per_day", "first_ts", "last_ts",
    )


def update_size_trends(store: Warehouse, commit: str, as_of: date = REPORT_AS_OF.date()) -> DataFrame:
    """Bring the stored daily sizes up to date and return the trends at midnight of ``as_of``.

    Only days that gained samples are read, and samples removed since then still count.
    """
    return merged_trends(update_daily(store, commit, "daily_sizes", DAILY_SIZES, "size_samples", "service_id", daily_sizes), as_of)


def size_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line trend and 30-day growth of every service's size, from daily figures that outlive the samples."""
    return update_size_trends(work_warehouse(spark, data_dir), JOB)
