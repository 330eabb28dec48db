"""Everything the detail pages show for one chosen account."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.plans.forecasts import resource_forecast_frame, resource_summary_frame, service_forecast_frame, service_summary_frame
from hostmetrics.plans.history import REPORT_AS_OF, resource_history_frame, service_history_frame, status_history_frame
from hostmetrics.plans.snapshots import site_status_frame
from hostmetrics.plans.views import select_sites, service_filter
from hostmetrics.sources.tables import SeriesTables, Tables

POINT = {
    "ts": "timestamp", "source_ts": "timestamp", "is_gap": "boolean", "size_mb": "decimal(10,2)", "cpu_pct": "decimal(5,2)",
    "ram_mb": "decimal(10,2)", "processes": "int", "disk_limit_mb": "decimal(10,2)",
}
FORECAST = {"ts": "timestamp", "forecast_mb": "double"}
CHECK = {"ts": "timestamp", "source_ts": "timestamp", "is_gap": "boolean", "status": "string", "ping_ms": "int", "error": "string"}


def busiest_account(t: Tables) -> int | None:
    """The known account with most resource samples, the smallest id on ties."""
    counts = t.resource_samples.groupBy("account_id").count().join(t.accounts, "account_id", "left_semi")
    row = counts.orderBy(F.col("count").desc(), "account_id").first()
    return row and row.account_id


def _points(rows: DataFrame, key: str | None, fields: dict[str, str], name: str, newest_first: bool = True) -> DataFrame:
    """All points of a series as one sorted array; fields that the rows lack are null.

    A thinned history has some thousands of points at most, however many samples it came from.
    """
    values = [(F.col(f) if f in rows.columns else F.lit(None)).cast(kind).alias(f) for f, kind in fields.items()]
    points = F.sort_array(F.collect_list(F.struct(*values)), asc=not newest_first)
    keys = [F.col(key).alias("service_id")] if key else [F.lit(None).cast("long").alias("service_id")]
    return rows.where("ts is not null").groupBy(*keys).agg(points.alias(name))


def _chosen_services(t: SeriesTables, kind: str | None, name_part: str | None, status: str | None, technologies: str | None) -> list[int]:
    services = t.services.where(service_filter(kind=kind, name_part=name_part))
    if status or technologies:
        services = services.join(select_sites(site_status_frame(t), technologies=technologies, status=status), "service_id", "left_semi")
    return [row.service_id for row in services.select("service_id").collect()]


def account_detail(
    spark: SparkSession,
    data_dir: str,
    account_id: int | None = None,
    kind: str | None = None,
    name_part: str | None = None,
    status: str | None = None,
    technologies: str | None = None,
    as_of: datetime = REPORT_AS_OF,
) -> DataFrame:
    """Histories, forecasts, growth and full dates of an account and of its services that pass the filters.

    One row has kind 'account'.  ``status`` and ``technologies`` (the whole list) leave only web sites.  Without
    ``account_id`` the busiest account is shown; an unknown one gives no rows.
    """
    if account_id is None:
        account_id = busiest_account(Tables(spark, data_dir))
    t = SeriesTables(spark, data_dir, -1 if account_id is None else account_id)
    t = SeriesTables(spark, data_dir, t.account_id, _chosen_services(t, kind, name_part, status, technologies))

    usage = resource_history_frame(t, as_of).withColumnRenamed("disk_mb", "size_mb")
    forecast = resource_forecast_frame(t, as_of).withColumnRenamed("disk_forecast_mb", "forecast_mb")
    account = t.accounts.select("account_id", F.lit(None).cast("long").alias("service_id"), F.lit(None).cast("string").alias("name"), F.lit("account").alias("kind"))
    account = account.join(resource_summary_frame(t, as_of).drop("disk_mb"), "account_id", "left")
    services = service_summary_frame(t, as_of)
    rows = account.unionByName(services.select(account.columns))
    for name, fields, of_account, of_services, newest_first in (
        ("history", POINT, usage, service_history_frame(t, as_of), True),
        ("forecast", FORECAST, forecast, service_forecast_frame(t, as_of), False),
        ("checks", CHECK, None, status_history_frame(t, as_of), True),
    ):
        points = _points(of_services, "service_id", fields, name, newest_first)
        if of_account is not None:
            points = points.unionByName(_points(of_account, None, fields, name, newest_first))
        rows = rows.join(points.withColumnRenamed("service_id", "of"), F.col("service_id").eqNullSafe(F.col("of")), "left").drop("of")
    return rows.select("account_id", "service_id", "name", "kind", *[_or_empty(c, rows) for c in ("history", "forecast", "checks")], "disk_limit_mb", "growth_per_day", "full_at")


def _or_empty(name: str, rows: DataFrame) -> Column:
    return F.coalesce(name, F.array().cast(rows.schema[name].dataType)).alias(name)
