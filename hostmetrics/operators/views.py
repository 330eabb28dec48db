"""Dashboard shaping: usage bands, status encoding, limit lines, pages and nesting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.numbers import pct_of
from hostmetrics.operators.series import rank_descending

# Traffic-light thresholds on a percentage.
DANGER_PCT = 90
WARNING_PCT = 70
# Share of the disk limit where the warning line is drawn.
WARN_SHARE = 0.9
PAGE_SIZE = 200
RESOURCES = ["cpu", "ram", "disk", "processes"]


def band(pct: Column) -> Column:
    return F.when(pct >= DANGER_PCT, "danger").when(pct >= WARNING_PCT, "warning").otherwise("success")


def utilisation_bands(usage: DataFrame) -> DataFrame:
    """Four rows per account (cpu, ram, disk, processes) with usage, limit, percent and band, as doubles."""
    rows = F.array(
        F.struct(F.lit("cpu").alias("resource"), F.col("cpu_pct").cast("double").alias("usage"),
                 F.lit(100.0).alias("limit_value"), F.col("cpu_pct").cast("double").alias("pct")),
        F.struct(F.lit("ram").alias("resource"), F.col("ram_mb").cast("double").alias("usage"),
                 F.col("ram_limit_mb").cast("double").alias("limit_value"), F.col("ram_pct").cast("double").alias("pct")),
        F.struct(F.lit("disk").alias("resource"), F.col("disk_mb").cast("double").alias("usage"),
                 F.col("disk_limit_mb").cast("double").alias("limit_value"), F.col("disk_pct").cast("double").alias("pct")),
        F.struct(F.lit("processes").alias("resource"), F.col("processes").cast("double").alias("usage"),
                 F.col("process_limit").cast("double").alias("limit_value"),
                 pct_of(F.col("processes"), F.col("process_limit")).alias("pct")),
    )
    out = usage.select("account_id", F.inline(rows))
    return out.withColumn("band", band(F.col("pct")))


def encode_status(history: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Status as chart values: online 1, offline 0, no data 0.5, as three sparse series and a label.

    ``keep`` names further columns of the history to hand on.
    """
    online, offline = F.col("status") == "online", F.col("status") == "offline"
    value = F.when(online, 1.0).when(offline, 0.0).otherwise(0.5)
    none = ~F.coalesce(online | offline, F.lit(False))
    return history.select(
        "service_id", "ts", "source_ts", *keep,
        value.alias("value"),
        F.when(online, value).alias("online_value"),
        F.when(offline, value).alias("offline_value"),
        F.when(none, value).alias("nodata_value"),
        F.when(online, "Online").when(offline, "Offline").otherwise("Brak danych").alias("label"),
    )


def limit_lines(limit: Column, applies: Column) -> tuple[Column, Column]:
    """(limit, 90% warning line) as doubles where ``applies``; NULL elsewhere."""
    lim = F.when(applies, limit.cast("double"))
    warn = F.when(applies, (limit * F.lit(WARN_SHARE)).cast("double"))
    return lim, warn


def paginate(df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int = PAGE_SIZE) -> DataFrame:
    """Per series, newest first: ``page`` (1-based), ``position`` on it and ``page_count`` (at least 1)."""
    ranked = rank_descending(df, keys, order, "_r", count_col="_rows")
    page = F.ceil(F.col("_r") / F.lit(size)).cast("int")
    return ranked.select(
        *df.columns,
        page.alias("page"),
        (F.col("_r") - F.lit(size) * (page - 1)).cast("int").alias("position"),
        F.greatest(F.ceil(F.col("_rows") / F.lit(size)), F.lit(1)).cast("int").alias("page_count"),
    )


def nest_sites(sites: DataFrame) -> DataFrame:
    """One row per account with its sites as an array sorted by name, then service id."""
    packed = F.struct("name", "service_id", "technologies", "ts", "status", "ping_ms", "error")
    agg = sites.groupBy("account_id").agg(
        F.first("login").alias("login"),
        F.count(F.lit(1)).cast("int").alias("site_count"),
        F.max("ts").alias("last_check"),
        F.array_sort(F.collect_list(packed)).alias("_sites"),
    )
    reorder = F.transform(
        "_sites",
        lambda s: F.struct(
            s["service_id"].alias("service_id"), s["name"].alias("name"), s["technologies"].alias("technologies"),
            s["ts"].alias("ts"), s["status"].alias("status"), s["ping_ms"].alias("ping_ms"), s["error"].alias("error"),
        ),
    )
    return agg.select("account_id", "login", "site_count", "last_check", reorder.alias("sites"))


def nest_service_history(overview: DataFrame) -> DataFrame:
    """One row per service of the overview: owner, headline size (its newest point with a
    size) and its points newest first.

    Points are bounded (the overview keeps at most 200 per service), so each
    nested row has a fixed upper size; accounts are a grouping key of the
    output, not one collected row, so a large account never becomes one row.
    """
    point = F.struct(F.col("ts"), F.col("source_ts"), F.col("is_gap"), F.col("size_mb"))
    newest_sized = F.max_by(F.col("size_mb"), F.when(F.col("size_mb").isNotNull(), F.struct("ts", "source_ts")))
    agg = overview.groupBy("account_id", "login", "service_id", "name", "kind", "technologies").agg(
        newest_sized.alias("headline_size_mb"),
        F.sort_array(F.collect_list(F.when(F.col("ts").isNotNull(), point)), asc=False).alias("points"),
    )
    return agg.select("account_id", "login", "service_id", "name", "kind", "technologies", "headline_size_mb", "points")
