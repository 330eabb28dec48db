"""Current-state reports: newest sample per account or service, and small summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.operators.dimensions import technology_list, with_owner
from hostmetrics.operators.latest import latest_per_key, newest_n, newest_n_per_key
from hostmetrics.sources.tables import RESOURCE_MEASURE_NAMES, Tables


def current_usage_frame(samples: DataFrame, accounts: DataFrame) -> DataFrame:
    """Newest usage sample per account with its login; accounts without samples are absent."""
    latest = latest_per_key(samples, ["account_id"], ["ts"])
    return latest.join(accounts.select("account_id", "login"), "account_id", "inner").select(
        "account_id", "login", "ts", *RESOURCE_MEASURE_NAMES
    )


def current_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current resource usage of every account, ordered by login then id."""
    t = Tables(spark, data_dir)
    return current_usage_frame(t.resource_samples, t.accounts).orderBy("login", "account_id")


CURRENT_USAGE_SQL = """
SELECT r.account_id, a.login, r.ts, r.cpu_pct, r.ram_mb, r.ram_limit_mb, r.ram_pct, r.disk_mb,
       r.disk_limit_mb, r.disk_pct, r.processes, r.process_limit
FROM resource_samples r
JOIN (SELECT account_id, max(ts) AS ts FROM resource_samples GROUP BY account_id) m
  ON r.account_id = m.account_id AND r.ts = m.ts
JOIN accounts a ON a.account_id = r.account_id
ORDER BY a.login, r.account_id
"""


def current_sizes_frame(size_samples: DataFrame) -> DataFrame:
    return latest_per_key(size_samples, ["service_id"], ["ts"], ["ts", "size_mb"])


def current_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest size of every service that has size samples."""
    return current_sizes_frame(Tables(spark, data_dir).size_samples)


CURRENT_SIZES_SQL = """
SELECT service_id, max(ts) AS ts, arg_max(size_mb, ts) AS size_mb
FROM size_samples GROUP BY service_id
"""


def current_disk_limits_frame(samples: DataFrame) -> DataFrame:
    """Disk limit of the newest sample per account; a NULL there stays NULL."""
    return latest_per_key(samples, ["account_id"], ["ts"], ["ts", "disk_limit_mb"])


def current_disk_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disk limit of every account as its newest resource sample gives it."""
    return current_disk_limits_frame(Tables(spark, data_dir).resource_samples)


CURRENT_DISK_LIMITS_SQL = """
SELECT r.account_id, r.ts, r.disk_limit_mb
FROM resource_samples r
JOIN (SELECT account_id, max(ts) AS ts FROM resource_samples GROUP BY account_id) m
  ON r.account_id = m.account_id AND r.ts = m.ts
"""


def technology_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated, sorted catalog technologies per linked service."""
    t = Tables(spark, data_dir)
    return technology_list(t.service_technologies, t.technologies)


TECHNOLOGY_LIST_SQL = """
SELECT service_id, string_agg(technology, ', ' ORDER BY technology COLLATE "C") AS technologies
FROM (SELECT DISTINCT st.service_id, st.technology FROM service_technologies st
      WHERE st.technology IN (SELECT technology FROM technologies))
GROUP BY service_id
"""


def samples_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every size sample with its service and account (inner joins)."""
    t = Tables(spark, data_dir)
    return with_owner(t.size_samples, t.services, t.accounts).select(
        "service_id", "ts", "size_mb", "name", "kind", "db_engine", "account_id", "login", "server"
    )


SAMPLES_WITH_OWNER_SQL = """
SELECT z.service_id, z.ts, z.size_mb, s.name, s.kind, s.db_engine, a.account_id, a.login, a.server
FROM size_samples z JOIN services s ON s.service_id = z.service_id
JOIN accounts a ON a.account_id = s.account_id
"""


def count_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored services of each kind."""
    return Tables(spark, data_dir).services.groupBy("kind").agg(F.count(F.lit(1)).alias("services"))


COUNT_SERVICES_SQL = "SELECT kind, count(*) AS services FROM services GROUP BY kind"


def site_status_frame(t: Tables) -> DataFrame:
    """Newest check of every www service of a known account, with its technologies."""
    sites = t.services.where(F.col("kind") == "www").select("service_id", "account_id", "name")
    latest = latest_per_key(t.status_samples, ["service_id"], ["ts"])
    techs = technology_list(t.service_technologies, t.technologies)
    return (
        latest.join(sites, "service_id", "inner")
        .join(t.accounts.select("account_id", "login"), "account_id", "inner")
        .join(techs, "service_id", "left")
        .select("service_id", "name", "account_id", "login", "technologies", "ts", "status", "ping_ms", "error")
    )


def site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reachability of every web site with owner and technologies, by login and name."""
    return site_status_frame(Tables(spark, data_dir)).orderBy("login", "name", "service_id")


TECH_LIST_CTE = """
techs AS (
  SELECT service_id, string_agg(technology, ', ' ORDER BY technology COLLATE "C") AS technologies
  FROM (SELECT DISTINCT service_id, technology FROM service_technologies
        WHERE technology IN (SELECT technology FROM technologies))
  GROUP BY service_id)"""

SITE_STATUS_SQL = f"""
WITH {TECH_LIST_CTE},
latest AS (
  SELECT s.* FROM status_samples s
  JOIN (SELECT service_id, max(ts) AS ts FROM status_samples GROUP BY service_id) m
    ON s.service_id = m.service_id AND s.ts = m.ts)
SELECT l.service_id, v.name, v.account_id, a.login, t.technologies, l.ts, l.status, l.ping_ms, l.error
FROM latest l
JOIN services v ON v.service_id = l.service_id AND v.kind = 'www'
JOIN accounts a ON a.account_id = v.account_id
LEFT JOIN techs t ON t.service_id = l.service_id
ORDER BY a.login, v.name, l.service_id
"""


def last_n_size_samples(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Newest ``n`` size samples of every service, rank 1 = newest."""
    top = newest_n_per_key(Tables(spark, data_dir).size_samples, ["service_id"], "ts", n)
    return top.select("service_id", "ts", "size_mb", F.col("rank").cast("int").alias("rank"))


LAST_N_SIZE_SAMPLES_SQL = """
SELECT service_id, ts, size_mb, CAST(rank AS INTEGER) AS rank FROM (
  SELECT service_id, ts, size_mb, row_number() OVER (PARTITION BY service_id ORDER BY ts DESC) AS rank
  FROM size_samples) WHERE rank <= 200
"""


def latest_status_checks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` newest reachability checks across all sites (ties: smaller service first)."""
    checks = Tables(spark, data_dir).status_samples
    top = newest_n(checks, [F.col("ts").desc(), F.col("service_id").asc()], n)
    return top.select(F.col("rank").cast("int").alias("rank"), "service_id", "ts", "status", "ping_ms", "error")


LATEST_STATUS_CHECKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, service_id) AS INTEGER) AS rank,
       service_id, ts, status, ping_ms, error
FROM status_samples ORDER BY ts DESC, service_id LIMIT 10
"""
