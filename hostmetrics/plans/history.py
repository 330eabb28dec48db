"""History reports: age-thinned, gap-filled series for sizes, resources and site status."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.functions.times import utc
from hostmetrics.operators.dimensions import technology_list
from hostmetrics.operators.latest import newest_n_per_key
from hostmetrics.operators.timeseries import (
    downsample_by_age,
    fill_gaps,
    fill_newest_points,
    fill_range,
    filter_date_range,
    trailing_window,
)
from hostmetrics.plans.snapshots import current_disk_limits_frame
from hostmetrics.sources.tables import Tables

# The instant reports are evaluated at unless a caller passes another.
REPORT_AS_OF = utc(datetime(2027, 1, 1))

# Points a service overview shows per service.
OVERVIEW_POINTS = 200

RESOURCE_HISTORY_COLUMNS = ["cpu_pct", "ram_mb", "disk_mb", "processes", "disk_limit_mb"]
RESOURCE_GAP_NULLS = ["cpu_pct", "ram_mb", "disk_mb", "processes"]
STATUS_GAP_NULLS = ["status", "ping_ms", "error"]


def downsampled_resources(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Resource samples thinned by age."""
    return downsample_by_age(Tables(spark, data_dir).resource_samples, as_of)


def recent_size_samples(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 30) -> DataFrame:
    """Size samples of the trailing 30 days (future rows included)."""
    return trailing_window(Tables(spark, data_dir).size_samples, as_of, days)


def resources_in_date_range(
    spark: SparkSession, data_dir: str, start: date | None = date(2026, 12, 1), end: date | None = date(2026, 12, 15)
) -> DataFrame:
    """Resource samples inside an optional date range whose end date counts in full."""
    return filter_date_range(Tables(spark, data_dir).resource_samples, start, end)


def filled_sizes(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Whole size history with NULL-size placeholders in its gaps."""
    sizes = Tables(spark, data_dir).size_samples
    return fill_gaps(sizes, ["service_id"], ["size_mb"], as_of).select(
        "service_id", "ts", "source_ts", "is_gap", "size_mb"
    )


def filled_resources(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Whole resource history with placeholders that keep only the disk limit."""
    samples = Tables(spark, data_dir).resource_samples.select("account_id", "ts", *RESOURCE_HISTORY_COLUMNS)
    return fill_gaps(samples, ["account_id"], RESOURCE_GAP_NULLS, as_of).select(
        "account_id", "ts", "source_ts", "is_gap", *RESOURCE_HISTORY_COLUMNS
    )


def filled_statuses(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Whole status history with 'no data' placeholders (status, ping and error NULL)."""
    checks = Tables(spark, data_dir).status_samples
    return fill_gaps(checks, ["service_id"], STATUS_GAP_NULLS, as_of).select(
        "service_id", "ts", "source_ts", "is_gap", *STATUS_GAP_NULLS
    )


def _known_services(t: Tables) -> DataFrame:
    return t.services.join(t.accounts.select("account_id", "login"), "account_id", "inner").select(
        "service_id", "account_id", "login", "name", "kind"
    )


def service_overview_frame(
    t: Tables, as_of: datetime = REPORT_AS_OF, points: int = OVERVIEW_POINTS, where: Column | None = None
) -> DataFrame:
    """Overview points of every service of a known account, or of those that ``where`` selects."""
    services = _known_services(t) if where is None else _known_services(t).where(where)
    sizes = t.size_samples.join(services.select("service_id"), "service_id", "left_semi")
    newest = newest_n_per_key(sizes, ["service_id"], "ts", points)
    current = newest.where(F.col("rank") == 1).select("service_id", F.col("size_mb").alias("current_size_mb"))
    top = fill_newest_points(newest.drop("rank"), "service_id", ["size_mb"], as_of, points)
    limits = current_disk_limits_frame(t.resource_samples).select("account_id", "disk_limit_mb")
    techs = technology_list(t.service_technologies, t.technologies)
    # A left join from the services keeps one all-NULL row for a service without samples.
    return (
        services.join(top, "service_id", "left")
        .join(techs, "service_id", "left")
        .join(current, "service_id", "left")
        .join(limits, "account_id", "left")
        .select(
            "account_id", "login", "service_id", "name", "kind", "technologies", "current_size_mb",
            "disk_limit_mb", "ts", "source_ts", F.coalesce("is_gap", F.lit(False)).alias("is_gap"), "size_mb",
        )
    )


def service_overview(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Every service with owner, technologies, current size, disk limit and its newest 200 filled points."""
    frame = service_overview_frame(Tables(spark, data_dir), as_of)
    return frame.orderBy("login", "name", F.col("ts").desc(), F.col("source_ts").desc(), "service_id")


def service_history_frame(
    t: Tables, as_of: datetime = REPORT_AS_OF, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Age-thinned, gap-filled sizes, of a date range if one is given."""
    services = _known_services(t).select("service_id")
    kept = downsample_by_age(t.size_samples, as_of).join(services, "service_id", "left_semi")
    filled = fill_range(kept, ["service_id"], ["size_mb"], as_of, start, end).select("service_id", "ts", "source_ts", "is_gap", "size_mb")
    # A left join from the services keeps one all-NULL row for a service without kept samples.
    return services.join(filled, "service_id", "left").select(
        "service_id", "ts", "source_ts", F.coalesce("is_gap", F.lit(False)).alias("is_gap"), "size_mb"
    )


def service_detail_history(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Age-thinned, gap-filled size history of every service of a known account."""
    return service_history_frame(Tables(spark, data_dir), as_of)


def resource_history_frame(
    t: Tables, as_of: datetime = REPORT_AS_OF, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Age-thinned, gap-filled usage, of a date range if one is given."""
    kept = downsample_by_age(t.resource_samples, as_of).select("account_id", "ts", *RESOURCE_HISTORY_COLUMNS)
    return fill_range(kept, ["account_id"], RESOURCE_GAP_NULLS, as_of, start, end).select(
        "account_id", "ts", "source_ts", "is_gap", *RESOURCE_HISTORY_COLUMNS
    )


def resource_history(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Age-thinned, gap-filled CPU, RAM, disk and process history of every account."""
    return resource_history_frame(Tables(spark, data_dir), as_of)


def status_history_frame(
    t: Tables, as_of: datetime = REPORT_AS_OF, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Age-thinned, gap-filled site checks, of a date range if one is given."""
    sites = _known_services(t).where(F.col("kind") == "www").drop("kind")
    kept = downsample_by_age(t.status_samples, as_of).join(sites.select("service_id"), "service_id", "left_semi")
    about = sites.join(technology_list(t.service_technologies, t.technologies), "service_id", "left")
    return fill_range(kept, ["service_id"], STATUS_GAP_NULLS, as_of, start, end, about).select(
        "service_id", "account_id", "login", "name", "technologies", "ts", "source_ts", "is_gap",
        *STATUS_GAP_NULLS,
    )


def status_history(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Age-thinned, gap-filled reachability history of every site, newest first."""
    frame = status_history_frame(Tables(spark, data_dir), as_of)
    return frame.orderBy("service_id", F.col("ts").desc(), F.col("source_ts").desc())


_TIER_FILTER = """
  ts >= TIMESTAMPTZ '2026-12-31 00:00:00+00'
  OR (ts >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND ts < TIMESTAMPTZ '2026-12-31 00:00:00+00'
      AND minute(ts) % 10 = 0)
  OR (ts >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-12-25 00:00:00+00'
      AND minute(ts) = 0)
  OR (ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-12-02 00:00:00+00'
      AND minute(ts) = 0 AND hour(ts) IN (0, 12))
  OR (ts < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND minute(ts) = 0 AND hour(ts) = 0
      AND dayofyear(ts) % 2 = 0)"""

DOWNSAMPLE_BY_AGE_SQL = f"SELECT * FROM resource_samples WHERE {_TIER_FILTER}"

TRAILING_WINDOW_SQL = """
SELECT service_id, ts, size_mb FROM size_samples WHERE ts >= TIMESTAMPTZ '2026-12-02 00:00:00+00'
"""

FILTER_DATE_RANGE_SQL = """
SELECT * FROM resource_samples
WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-12-16 00:00:00+00'
"""
