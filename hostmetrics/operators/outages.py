"""Outages of web sites: unbroken runs of offline checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.operators.latest import latest_per_key
from hostmetrics.operators.series import with_previous


def outages(checks: DataFrame) -> DataFrame:
    """``service_id, began_at, ended_at, first_error`` of every outage in ``service_id, ts, status, error``.

    ``status`` is 'online' or 'offline'.  An outage lasts from its first offline check to the next online one, or to
    the site's last check if none follows.  ``first_error`` is the error of its first check.
    """
    site = ["service_id"]
    linked = with_previous(checks.select("service_id", "ts", "status", "error"), site, ["ts"], ["status"])
    changes = linked.where(~F.col("status").eqNullSafe(F.col("prev_status"))).drop("prev_status")
    ended = with_previous(changes, site, ["ts"], ["ts", "status", "error"]).where("status = 'online' and prev_status = 'offline'")
    newest = checks.groupBy("service_id").agg(F.max("ts").alias("ended_at"))
    going_on = latest_per_key(changes, site, ["ts"]).where("status = 'offline'").join(newest, "service_id")
    return ended.select(
        "service_id", F.col("prev_ts").alias("began_at"), F.col("ts").alias("ended_at"), F.col("prev_error").alias("first_error")
    ).unionByName(going_on.select("service_id", F.col("ts").alias("began_at"), "ended_at", F.col("error").alias("first_error")))
