"""Dashboard pages and their building blocks, for every account, site and service at once."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.functions.labels import compact_number, human_size
from hostmetrics.functions.numbers import pct_of
from hostmetrics.operators.series import carry_forward
from hostmetrics.operators.timeseries import filter_date_range
from hostmetrics.operators.views import (
    RESOURCES,
    encode_status,
    limit_lines,
    nest_service_history,
    nest_sites,
    paginate,
    utilisation_bands,
)
from hostmetrics.plans.forecasts import history_with_forecast_frame, resource_forecast
from hostmetrics.plans.history import (
    REPORT_AS_OF,
    resource_history_frame,
    service_overview_frame,
    status_history_frame,
)
from hostmetrics.plans.snapshots import (
    TECH_LIST_CTE,
    current_disk_limits_frame,
    current_sizes_frame,
    current_usage_frame,
    site_status_frame,
)
from hostmetrics.sources.tables import Tables

# Date range the history pages show by default (end date inclusive).
PAGE_START = date(2026, 12, 1)
PAGE_END = date(2026, 12, 15)


def _usage(t: Tables) -> DataFrame:
    return current_usage_frame(t.resource_samples, t.accounts)


def utilisation_bands_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account's current usage: one row per resource with usage, limit, percent and band."""
    return utilisation_bands(_usage(Tables(spark, data_dir)))


UTILISATION_BANDS_SQL = """
WITH u AS (
  SELECT r.* FROM resource_samples r
  JOIN (SELECT account_id, max(ts) AS ts FROM resource_samples GROUP BY account_id) m
    ON r.account_id = m.account_id AND r.ts = m.ts
  WHERE r.account_id IN (SELECT account_id FROM accounts)),
x AS (
  SELECT account_id, 'cpu' AS resource, CAST(cpu_pct AS DOUBLE) AS usage, 100.0 AS limit_value,
         CAST(cpu_pct AS DOUBLE) AS pct FROM u
  UNION ALL SELECT account_id, 'ram', CAST(ram_mb AS DOUBLE), CAST(ram_limit_mb AS DOUBLE), CAST(ram_pct AS DOUBLE) FROM u
  UNION ALL SELECT account_id, 'disk', CAST(disk_mb AS DOUBLE), CAST(disk_limit_mb AS DOUBLE), CAST(disk_pct AS DOUBLE) FROM u
  UNION ALL SELECT account_id, 'processes', CAST(processes AS DOUBLE), CAST(process_limit AS DOUBLE),
    CASE WHEN process_limit <> 0 THEN CAST(processes AS DOUBLE) / CAST(process_limit AS DOUBLE) * 100.0 END FROM u)
SELECT account_id, resource, usage, limit_value, pct,
  CASE WHEN pct >= 90 THEN 'danger' WHEN pct >= 70 THEN 'warning' ELSE 'success' END AS band FROM x
"""


def encode_status_report(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Site status history encoded as chart values."""
    return encode_status(status_history_frame(Tables(spark, data_dir), as_of))


def limit_thresholds(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Disk limit and 90% warning line beside every overview point of server services."""
    ov = service_overview_frame(Tables(spark, data_dir), as_of)
    lim, warn = limit_lines(F.col("disk_limit_mb"), F.col("kind") == "server")
    return ov.select("service_id", "ts", "source_ts", lim.alias("limit_mb"), warn.alias("warn_mb"))


CARRIED_RESOURCES = ["cpu_pct", "ram_mb", "disk_mb", "processes"]


def carry_forward_resources(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Last known CPU, RAM, disk and process values on the gap rows of every account's history."""
    hist = resource_history_frame(Tables(spark, data_dir), as_of)
    marked = carry_forward(hist, ["account_id"], ["ts", "source_ts"], CARRIED_RESOURCES)
    return marked.select("account_id", "ts", "source_ts", *[c + "_carried" for c in CARRIED_RESOURCES])


def carry_forward_sizes(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Last known size on the gap rows of every service overview, leading gaps taking the first one."""
    ov = service_overview_frame(Tables(spark, data_dir), as_of)
    marked = carry_forward(ov, ["service_id"], ["ts", "source_ts"], ["size_mb"], seed_first=True)
    return marked.select("service_id", "ts", "source_ts", F.col("size_mb_carried").alias("size_carried"))


def select_sites(
    sites: DataFrame,
    account_id: int | None = None,
    technologies: str | None = None,
    status: str | None = None,
    name_part: str | None = None,
) -> DataFrame:
    """Site statuses that all given filters let pass; empty arguments do not filter."""
    cond = F.lit(True)
    if account_id is not None:
        cond = cond & (F.col("account_id") == account_id)
    if technologies:
        cond = cond & (F.col("technologies") == technologies)
    if status:
        cond = cond & (F.col("status") == status)
    if name_part:
        cond = cond & F.col("name").contains(name_part)
    return sites.where(cond)


def filter_sites(
    spark: SparkSession,
    data_dir: str,
    account_id: int | None = None,
    technologies: str | None = None,
    status: str | None = "online",
    name_part: str | None = "sklep",
) -> DataFrame:
    """Latest site statuses filtered by account, exact technology list, status and a case-sensitive name part."""
    return select_sites(site_status_frame(Tables(spark, data_dir)), account_id, technologies, status, name_part)


_SITE_ROWS = f"""
WITH {TECH_LIST_CTE},
latest AS (
  SELECT s.* FROM status_samples s
  JOIN (SELECT service_id, max(ts) AS ts FROM status_samples GROUP BY service_id) m
    ON s.service_id = m.service_id AND s.ts = m.ts),
sites AS (
  SELECT l.service_id, v.name, v.account_id, a.login, t.technologies, l.ts, l.status, l.ping_ms, l.error
  FROM latest l
  JOIN services v ON v.service_id = l.service_id AND v.kind = 'www'
  JOIN accounts a ON a.account_id = v.account_id
  LEFT JOIN techs t ON t.service_id = l.service_id)"""

FILTER_SITES_SQL = f"""{_SITE_ROWS}
SELECT * FROM sites WHERE status = 'online' AND strpos(name, 'sklep') > 0
"""


def service_filter(account_id: int | None = None, kind: str | None = None, name_part: str | None = None) -> Column:
    """Services of an account and kind whose name has a part in any case; empty arguments do not filter."""
    cond = F.lit(True)
    if account_id is not None:
        cond = cond & (F.col("account_id") == account_id)
    if kind:
        cond = cond & (F.col("kind") == kind)
    if name_part:
        cond = cond & F.lower(F.col("name")).contains(F.lower(F.lit(name_part)))
    return cond


def filter_services(
    spark: SparkSession,
    data_dir: str,
    account_id: int | None = None,
    kind: str | None = "mail",
    name_part: str | None = "BIURO",
    as_of: datetime = REPORT_AS_OF,
) -> DataFrame:
    """Service overview filtered by account, kind and a case-insensitive name part."""
    chosen = service_filter(account_id, kind, name_part)
    return service_overview_frame(Tables(spark, data_dir), as_of, where=chosen).select(
        "account_id", "service_id", "name", "kind", "ts", "source_ts", "is_gap", "size_mb"
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter choices: site technology lists and statuses, service kinds and accounts."""
    t = Tables(spark, data_dir)
    sites = site_status_frame(t)
    services = t.services.join(t.accounts.select("account_id"), "account_id", "left_semi")
    parts = [
        sites.where(F.col("technologies").isNotNull() & (F.col("technologies") != ""))
        .select(F.lit("technologies").alias("facet"), F.col("technologies").alias("value")),
        sites.select(F.lit("status").alias("facet"), F.col("status").alias("value")),
        services.where(F.col("kind").isNotNull() & (F.col("kind") != ""))
        .select(F.lit("kind").alias("facet"), F.col("kind").alias("value")),
        services.select(F.lit("account").alias("facet"), F.col("account_id").cast("string").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


FACET_VALUES_SQL = f"""{_SITE_ROWS},
svc AS (SELECT * FROM services WHERE account_id IN (SELECT account_id FROM accounts))
SELECT DISTINCT 'technologies' AS facet, technologies AS value FROM sites
  WHERE technologies IS NOT NULL AND technologies <> ''
UNION SELECT DISTINCT 'status', status FROM sites
UNION SELECT DISTINCT 'kind', kind FROM svc WHERE kind IS NOT NULL AND kind <> ''
UNION SELECT DISTINCT 'account', CAST(account_id AS VARCHAR) FROM svc
"""


def nest_sites_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest site statuses grouped into one row per account with a sorted array of sites."""
    return nest_sites(site_status_frame(Tables(spark, data_dir))).drop("last_check")


def last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest usage and site check time per account, plus an overall row with a NULL account."""
    t = Tables(spark, data_dir)
    usage = _usage(t).select("account_id", F.col("ts").alias("usage_ts"))
    sites = site_status_frame(t).groupBy("account_id").agg(F.max("ts").alias("site_ts"))
    per = usage.join(sites, "account_id", "full")
    overall = per.agg(F.max("usage_ts").alias("usage_ts"), F.max("site_ts").alias("site_ts")).select(
        F.lit(None).cast("long").alias("account_id"), "usage_ts", "site_ts"
    )
    return per.unionByName(overall)


LAST_UPDATE_SQL = f"""{_SITE_ROWS},
u AS (SELECT r.account_id, max(r.ts) AS usage_ts FROM resource_samples r
      WHERE r.account_id IN (SELECT account_id FROM accounts) GROUP BY r.account_id),
s AS (SELECT account_id, max(ts) AS site_ts FROM sites GROUP BY account_id),
p AS (SELECT coalesce(u.account_id, s.account_id) AS account_id, usage_ts, site_ts
      FROM u FULL JOIN s ON u.account_id = s.account_id)
SELECT * FROM p UNION ALL SELECT NULL, max(usage_ts), max(site_ts) FROM p
"""


def human_size_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable label (MB, GB, TB or PB) for every service's current size."""
    cur = current_sizes_frame(Tables(spark, data_dir).size_samples)
    return cur.select("service_id", "size_mb", human_size(F.col("size_mb")).alias("label"))


def _process_pct() -> Column:
    return pct_of(F.col("processes"), F.col("process_limit"))


def compact_number_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent labels of current usage, dropping only an exact '.00'."""
    u = _usage(Tables(spark, data_dir))
    return u.select(
        "account_id",
        compact_number(F.col("cpu_pct")).alias("cpu_label"),
        compact_number(F.col("ram_pct")).alias("ram_label"),
        compact_number(F.col("disk_pct")).alias("disk_label"),
        compact_number(_process_pct()).alias("processes_label"),
    )


COMPACT_NUMBER_LABELS_SQL = """
WITH u AS (
  SELECT r.* FROM resource_samples r
  JOIN (SELECT account_id, max(ts) AS ts FROM resource_samples GROUP BY account_id) m
    ON r.account_id = m.account_id AND r.ts = m.ts
  WHERE r.account_id IN (SELECT account_id FROM accounts))
SELECT account_id,
  regexp_replace(CAST(CAST(round(CAST(cpu_pct AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR), '\\.00$', '') AS cpu_label,
  regexp_replace(CAST(CAST(round(CAST(ram_pct AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR), '\\.00$', '') AS ram_label,
  regexp_replace(CAST(CAST(round(CAST(disk_pct AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR), '\\.00$', '') AS disk_label,
  regexp_replace(CAST(CAST(round(CAST(CASE WHEN process_limit <> 0
      THEN CAST(processes AS DOUBLE) / CAST(process_limit AS DOUBLE) * 100.0 END AS DECIMAL(38,10)), 2)
      AS DECIMAL(38,2)) AS VARCHAR), '\\.00$', '') AS processes_label
FROM u
"""


def dashboard_usage_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home dashboard: per account and resource, display labels and traffic-light band."""
    u = _usage(Tables(spark, data_dir))
    bands = utilisation_bands(u)
    j = bands.join(u.select("account_id", "login"), "account_id")
    res, usage, limit = F.col("resource"), F.col("usage"), F.col("limit_value")
    pct_text = F.concat(compact_number(F.col("pct")), F.lit("%"))
    usage_label = (
        F.when(res.isin("ram", "disk"), human_size(usage))
        .when(res == "cpu", F.concat(compact_number(usage), F.lit("%")))
        .otherwise(usage.cast("long").cast("string"))
    )
    limit_label = (
        F.when(res.isin("ram", "disk"), human_size(limit))
        .when(res == "cpu", F.lit("100%"))
        .otherwise(limit.cast("long").cast("string"))
    )
    order = F.array_position(F.array(*[F.lit(r) for r in RESOURCES]), res)
    return j.select(
        "account_id", "login", "resource",
        usage_label.alias("usage_label"), limit_label.alias("limit_label"), pct_text.alias("pct_label"), "band",
        order.alias("_order"),
    ).orderBy("login", "account_id", "_order").drop("_order")


def site_status_board(
    spark: SparkSession,
    data_dir: str,
    account_id: int | None = None,
    technologies: str | None = None,
    status: str | None = "online",
    name_part: str | None = "sklep",
) -> DataFrame:
    """Site status page: filtered latest statuses grouped per account with the last check time."""
    kept = select_sites(site_status_frame(Tables(spark, data_dir)), account_id, technologies, status, name_part)
    return nest_sites(kept).select("account_id", "login", "site_count", "last_check", "sites")


def service_list_board(
    spark: SparkSession,
    data_dir: str,
    account_id: int | None = None,
    kind: str | None = "mail",
    name_part: str | None = "BIURO",
    as_of: datetime = REPORT_AS_OF,
) -> DataFrame:
    """Service list page: filtered overview with carried sizes and limit lines, flat per point."""
    kept = service_overview_frame(Tables(spark, data_dir), as_of, where=service_filter(account_id, kind, name_part))
    marked = carry_forward(kept, ["service_id"], ["ts", "source_ts"], ["size_mb"], seed_first=True)
    lim, warn = limit_lines(F.col("disk_limit_mb"), F.col("kind") == "server")
    return marked.select(
        "account_id", "login", "service_id", "name", "kind", "ts", "source_ts", "is_gap", "size_mb",
        F.col("size_mb_carried").alias("size_carried"), lim.alias("limit_mb"), warn.alias("warn_mb"),
    )


def paginate_resource_history(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Each account's resource history in pages of 200 rows, newest first, with the page count."""
    hist = resource_history_frame(Tables(spark, data_dir), as_of).select("account_id", "ts", "source_ts")
    return paginate(hist, ["account_id"], ["ts", "source_ts"])


def resource_history_page(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_AS_OF,
    start: date | None = PAGE_START,
    end: date | None = PAGE_END,
) -> DataFrame:
    """Resource page for every account: history and disk forecast in a date range, carried values, limit lines, pages."""
    t = Tables(spark, data_dir)
    hist = resource_history_frame(t, as_of, start, end).withColumn("row_kind", F.lit("history"))
    fc = filter_date_range(resource_forecast(spark, data_dir, as_of), start, end).withColumn("row_kind", F.lit("forecast"))
    rows = hist.unionByName(fc, allowMissingColumns=True)
    is_hist = F.col("row_kind") == "history"
    marked = carry_forward(rows, ["account_id"], ["ts", "source_ts"], ["cpu_pct", "disk_mb"], when=is_hist)
    paged = paginate(hist.select("account_id", "ts", "source_ts", "row_kind"), ["account_id"], ["ts", "source_ts"])
    lim, warn = limit_lines(F.col("disk_limit_mb"), is_hist)
    out = marked.join(paged.select("account_id", "ts", "source_ts", "row_kind", "page"),
                      ["account_id", "ts", "source_ts", "row_kind"], "left")
    return out.select(
        "account_id", "ts", "source_ts", "row_kind", "cpu_pct", "disk_mb", "disk_forecast_mb",
        F.col("cpu_pct_carried").alias("cpu_carried"), F.col("disk_mb_carried").alias("disk_carried"),
        lim.alias("limit_mb"), warn.alias("warn_mb"), "page",
    )


def service_detail_page(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_AS_OF,
    start: date | None = PAGE_START,
    end: date | None = PAGE_END,
) -> DataFrame:
    """Service detail page for every service: history and forecast in a date range, carried sizes, server limit lines."""
    t = Tables(spark, data_dir)
    rows = filter_date_range(history_with_forecast_frame(t, as_of, start, end), start, end)
    is_hist = F.col("row_kind") == "history"
    marked = carry_forward(rows, ["service_id"], ["ts", "source_ts"], ["size_mb"], when=is_hist)
    owner = t.services.select("service_id", "account_id", "kind")
    limits = current_disk_limits_frame(t.resource_samples).select("account_id", "disk_limit_mb")
    j = marked.join(owner, "service_id", "left").join(limits, "account_id", "left")
    lim, warn = limit_lines(F.col("disk_limit_mb"), F.col("kind") == "server")
    return j.select(
        "service_id", "ts", "source_ts", "row_kind", "size_mb", "forecast_mb",
        F.col("size_mb_carried").alias("size_carried"), lim.alias("limit_mb"), warn.alias("warn_mb"),
    )


def status_history_page(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_AS_OF,
    start: date | None = PAGE_START,
    end: date | None = PAGE_END,
) -> DataFrame:
    """Status page for every site: encoded status in a date range, last known ping through gaps, table pages."""
    rows = encode_status(status_history_frame(Tables(spark, data_dir), as_of, start, end), keep=["status", "ping_ms"])
    marked = carry_forward(rows, ["service_id"], ["ts", "source_ts"], ["ping_ms"])
    paged = paginate(marked, ["service_id"], ["ts", "source_ts"])
    return paged.select(
        "service_id", "ts", "source_ts", "status", "ping_ms", "value", "label",
        F.col("ping_ms_carried").alias("ping_carried"), "page",
    )


def service_history_nested(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Service list tree: per service its owner, headline size and its overview points, newest first."""
    return nest_service_history(service_overview_frame(Tables(spark, data_dir), as_of))
