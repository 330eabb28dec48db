"""Trend, growth and forecast reports for service sizes, account disks and the store itself."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.functions.times import fractional_days, plus_days, ts_lit, utc
from hostmetrics.operators.dimensions import technology_list
from hostmetrics.operators.latest import latest_per_key
from hostmetrics.operators.timeseries import age_tier_keep_at, downsample_by_age
from hostmetrics.operators.trend import full_date, linear_fit, weekly_forecast, window_growth
from hostmetrics.plans.history import REPORT_AS_OF, service_history_frame
from hostmetrics.plans.snapshots import current_disk_limits_frame, current_sizes_frame
from hostmetrics.sources.tables import Tables

# Size the monitoring store may reach, in MB.
STORE_MAX_MB = 51200


def linear_trend(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Least-squares line of size over time for every service, with its value at ``as_of``."""
    fit = linear_fit(Tables(spark, data_dir).size_samples, ["service_id"], "size_mb", as_of)
    return fit.where(F.col("slope").isNotNull()).select(
        "service_id",
        F.col("points").cast("long").alias("points"),
        F.col("slope").alias("slope_mb_per_day"),
        F.col("intercept").alias("fitted_at_as_of"),
    )


def average_growth(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Average daily size growth of every service over the trailing 30 days."""
    return window_growth(Tables(spark, data_dir).size_samples, ["service_id"], "size_mb", as_of)


AVERAGE_GROWTH_SQL = """
WITH w AS (SELECT * FROM size_samples WHERE ts >= TIMESTAMPTZ '2026-12-02 00:00:00+00'),
a AS (SELECT service_id, count(*) AS points, min(ts) AS first_ts, max(ts) AS last_ts,
             arg_min(size_mb, ts) AS f, arg_max(size_mb, ts) AS l FROM w GROUP BY service_id)
SELECT service_id, points, first_ts, last_ts,
  CASE WHEN points >= 2 AND epoch_us(last_ts) > epoch_us(first_ts) THEN
    floor(CAST(l - f AS DOUBLE) / (CAST(epoch_us(last_ts) - epoch_us(first_ts) AS DOUBLE) / 86400000000.0)
          * 100.0 + (0.5 + 1e-9)) / 100.0 END AS growth_per_day
FROM a
"""


def predict_full_date(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """For every server service with samples, the day its account's disk fills at the current growth."""
    t = Tables(spark, data_dir)
    servers = t.services.where(F.col("kind") == "server").select("service_id", "account_id")
    sizes = t.size_samples.join(servers.select("service_id"), "service_id", "left_semi")
    current = current_sizes_frame(sizes)
    growth = window_growth(sizes, ["service_id"], "size_mb", as_of).select("service_id", "growth_per_day")
    limits = current_disk_limits_frame(t.resource_samples).select("account_id", "disk_limit_mb")
    joined = current.join(servers, "service_id").join(growth, "service_id", "left").join(limits, "account_id", "left")
    return joined.select(
        "service_id",
        "account_id",
        F.col("ts").alias("current_ts"),
        F.col("size_mb").alias("current_size_mb"),
        "disk_limit_mb",
        "growth_per_day",
        full_date(F.col("ts"), F.col("size_mb"), F.col("disk_limit_mb"), F.col("growth_per_day")).alias("full_at"),
    )


def _kept_service_sizes(t: Tables, as_of: datetime) -> DataFrame:
    known = t.services.join(t.accounts.select("account_id"), "account_id", "left_semi").select("service_id")
    return downsample_by_age(t.size_samples, as_of).join(known, "service_id", "left_semi")


def service_detail_forecast(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Weekly straight-line size forecast of every service to the end of its history's first year."""
    return service_forecast_frame(Tables(spark, data_dir), as_of)


def service_forecast_frame(t: Tables, as_of: datetime) -> DataFrame:
    kept = _kept_service_sizes(t, as_of)
    fit = linear_fit(kept, ["service_id"], "size_mb", as_of)
    return weekly_forecast(fit, ["service_id"], as_of, "forecast_mb")


def service_detail_summary(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per service: owner, technologies, current size, 30-day growth and, for servers, the full date."""
    return service_summary_frame(Tables(spark, data_dir), as_of)


def service_summary_frame(t: Tables, as_of: datetime) -> DataFrame:
    services = t.services.join(t.accounts.select("account_id", "login"), "account_id", "inner")
    kept = _kept_service_sizes(t, as_of)
    growth = window_growth(kept, ["service_id"], "size_mb", as_of).select("service_id", "growth_per_day")
    newest_kept = latest_per_key(kept, ["service_id"], ["ts"], ["ts", "size_mb"]).select(
        "service_id", F.col("ts").alias("_kept_ts"), F.col("size_mb").alias("_kept_size")
    )
    current = current_sizes_frame(t.size_samples).select("service_id", F.col("size_mb").alias("current_size_mb"))
    limits = current_disk_limits_frame(t.resource_samples).select("account_id", "disk_limit_mb")
    techs = technology_list(t.service_technologies, t.technologies)
    j = (
        services.join(techs, "service_id", "left")
        .join(current, "service_id", "left")
        .join(limits, "account_id", "left")
        .join(growth, "service_id", "left")
        .join(newest_kept, "service_id", "left")
    )
    full = full_date(F.col("_kept_ts"), F.col("_kept_size"), F.col("disk_limit_mb"), F.col("growth_per_day"))
    return j.select(
        "service_id", "account_id", "login", "name", "kind", "technologies", "current_size_mb", "disk_limit_mb",
        "growth_per_day", F.when(F.col("kind") == "server", full).alias("full_at"),
    )


def resource_forecast(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Weekly straight-line disk usage forecast of every account, fitted on its thinned history."""
    return resource_forecast_frame(Tables(spark, data_dir), as_of)


def resource_forecast_frame(t: Tables, as_of: datetime) -> DataFrame:
    kept = downsample_by_age(t.resource_samples, as_of)
    fit = linear_fit(kept, ["account_id"], "disk_mb", as_of)
    return weekly_forecast(fit, ["account_id"], as_of, "disk_forecast_mb")


def resource_summary_frame(t: Tables, as_of: datetime) -> DataFrame:
    """Growth, limit and full date per account, with ``disk_mb``, the usage that the prediction starts from."""
    kept = downsample_by_age(t.resource_samples, as_of).select("account_id", "ts", "disk_mb")
    growth = window_growth(kept, ["account_id"], "disk_mb", as_of).select("account_id", "growth_per_day")
    newest_kept = latest_per_key(kept, ["account_id"], ["ts"], ["ts", "disk_mb"])
    limits = current_disk_limits_frame(t.resource_samples).select("account_id", "disk_limit_mb")
    j = newest_kept.join(growth, "account_id", "left").join(limits, "account_id", "left")
    return j.select(
        "account_id",
        "growth_per_day",
        "disk_limit_mb",
        full_date(F.col("ts"), F.col("disk_mb"), F.col("disk_limit_mb"), F.col("growth_per_day")).alias("full_at"),
        "disk_mb",
    )


def resource_summary(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per account: 30-day disk growth, current disk limit and the day the disk fills."""
    return resource_summary_frame(Tables(spark, data_dir), as_of).drop("disk_mb")


def forecast_backtest(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Size predicted 30 days ahead beside the size measured, for every service and each of the last 12 months.

    Each cutoff is the first of a month.  The line is fitted on the thinned history before it and compared with the
    earliest sample of the week that begins 30 days after it.  One scan serves all cutoffs.
    """
    as_of = utc(as_of)
    months = [as_of.year * 12 + as_of.month - 1 - n for n in range(1, 13)]
    cutoffs = F.array(*(ts_lit(datetime(m // 12, m % 12 + 1, 1)) for m in months))
    rows = Tables(spark, data_dir).size_samples.withColumn("cutoff", F.explode(cutoffs))
    days = fractional_days(F.col("ts"), F.col("cutoff"))
    known = (days < 0) & age_tier_keep_at(F.col("ts"), F.col("cutoff"))
    rows = rows.select("service_id", "cutoff", "ts", "size_mb", days.alias("days"), known.alias("known"))
    rows = rows.where(F.col("known") | ((F.col("days") >= 30) & (F.col("days") < 37)))
    x, y = F.when(F.col("known"), F.col("days")), F.col("size_mb").cast("double")
    later = F.when(~F.col("known"), F.col("ts"))
    fits = rows.groupBy("service_id", "cutoff").agg(
        F.regr_count(y, x).alias("points"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.min(later).alias("actual_ts"), F.min_by("size_mb", later).alias("actual_mb"),
    )
    predicted = F.col("intercept") + F.col("slope") * fractional_days(F.col("actual_ts"), F.col("cutoff"))
    return fits.where("slope is not null and actual_ts is not null").select(
        "service_id", "cutoff", "points", "actual_ts", "actual_mb", predicted.alias("predicted_mb")
    )


def history_with_forecast_frame(
    t: Tables, as_of: datetime = REPORT_AS_OF, start: date | None = None, end: date | None = None
) -> DataFrame:
    """History and forecast as one series; a date range limits only the history."""
    history = service_history_frame(t, as_of, start, end).withColumn("row_kind", F.lit("history"))
    forecast = service_forecast_frame(t, as_of).withColumn("row_kind", F.lit("forecast"))
    return history.unionByName(forecast, allowMissingColumns=True).select(
        "service_id", "ts", "source_ts", "row_kind", "is_gap", "size_mb", "forecast_mb"
    )


def history_with_forecast(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Thinned, gap-filled size history and weekly forecast of every service as one series."""
    return history_with_forecast_frame(Tables(spark, data_dir), as_of)


def store_report(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, max_mb: float = STORE_MAX_MB
) -> DataFrame:
    """Newest size of the monitoring store, its 30-day growth per day and when it reaches ``max_mb``.

    Ties on time take the larger size as newest and the smaller as oldest.
    Growth is unrounded and 0 with fewer than two rows; a store already at
    the maximum is full at its newest time.  All aggregates are global and
    combine partially per partition.
    """
    sizes = Tables(spark, data_dir).store_sizes
    recent = F.col("ts") >= ts_lit(utc(as_of) - timedelta(days=30))
    order = F.struct("ts", "size_mb")
    agg = sizes.agg(
        F.max_by("size_mb", order).alias("size_mb"),
        F.max("ts").alias("ts"),
        F.count(F.when(recent, F.lit(1))).alias("_n"),
        F.min_by(F.when(recent, F.col("size_mb")), F.when(recent, order)).alias("_first"),
        F.max_by(F.when(recent, F.col("size_mb")), F.when(recent, order)).alias("_last"),
        F.min(F.when(recent, F.col("ts"))).alias("_first_ts"),
        F.max(F.when(recent, F.col("ts"))).alias("_last_ts"),
    )
    span = fractional_days(F.col("_last_ts"), F.col("_first_ts"))
    growth = F.when((F.col("_n") >= 2) & (span > 0), (F.col("_last") - F.col("_first")).cast("double") / span)
    agg = agg.withColumn("growth_per_day", F.coalesce(growth, F.lit(0.0)))
    limit = F.lit(max_mb).cast("double")
    days = F.ceil((limit - F.col("size_mb").cast("double")) / F.col("growth_per_day"))
    full_at = (
        F.when(F.col("growth_per_day") <= 0, F.lit(None).cast("timestamp"))
        .when(F.col("size_mb") >= limit, F.col("ts"))
        .otherwise(plus_days(F.col("ts"), days))
    )
    return agg.select("size_mb", "ts", "growth_per_day", full_at.alias("full_at"))
