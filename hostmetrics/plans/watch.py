"""Reports that show where someone has to act: filling disks, silent agents, time spent in alarm."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostmetrics.functions.times import DAY, ts_lit, utc
from hostmetrics.operators.alarms import alarm_episodes
from hostmetrics.operators.timeseries import trailing_window
from hostmetrics.plans.forecasts import resource_summary_frame
from hostmetrics.plans.history import REPORT_AS_OF
from hostmetrics.sources.tables import Tables

PERIOD_START = utc(datetime(2026, 12, 1))


def _micros_between(later, earlier):
    return F.unix_micros(later) - F.unix_micros(earlier)


def capacity_watchlist(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, days: int = 90) -> DataFrame:
    """Accounts whose disk is predicted to fill within ``days`` days, or should be full by now, soonest first."""
    t = Tables(spark, data_dir)
    full = resource_summary_frame(t, as_of).where(F.col("full_at") <= ts_lit(utc(as_of) + timedelta(days=days)))
    left = F.floor(_micros_between(F.col("full_at"), ts_lit(as_of)) / (DAY * 1_000_000)).alias("days_left")
    return (
        full.join(t.accounts, "account_id")
        .select("account_id", "login", "server", "disk_mb", "disk_limit_mb", "growth_per_day", "full_at", left)
        .orderBy("full_at", "account_id")
    )


def alarm_episode_durations(
    spark: SparkSession, data_dir: str, start: datetime = PERIOD_START, end: datetime = REPORT_AS_OF
) -> DataFrame:
    """Number of alarm episodes and seconds in alarm between ``start`` and ``end``, per account and alarm type."""
    episodes = alarm_episodes(Tables(spark, data_dir).resource_samples)
    lo, hi = ts_lit(start), ts_lit(end)
    inside = episodes.where((F.col("opened_at") < hi) & (F.col("closed_at").isNull() | (F.col("closed_at") > lo)))
    micros = _micros_between(F.least(F.coalesce("closed_at", hi), hi), F.greatest("opened_at", lo))
    return inside.groupBy("account_id", "alarm_type").agg(
        F.count("*").alias("episodes"), (F.sum(micros) / 1_000_000).alias("open_seconds")
    )


ALARM_EPISODE_DURATIONS_SQL = """
WITH b AS (
  SELECT account_id, ts, unnest(['cpu', 'ram', 'disk', 'processes']) AS alarm_type,
    unnest([coalesce(cpu_pct >= 90, false), coalesce(ram_pct >= 90, false), coalesce(disk_pct >= 90, false),
            coalesce(process_limit > 0 AND processes::BIGINT * 10 >= process_limit::BIGINT * 9, false)]) AS breach
  FROM resource_samples),
f AS (SELECT *, lag(breach, 1, false) OVER (PARTITION BY account_id, alarm_type ORDER BY ts) AS before FROM b),
e AS (SELECT *, lead(ts) OVER (PARTITION BY account_id, alarm_type ORDER BY ts) AS closed_at FROM f WHERE breach <> before)
SELECT account_id, alarm_type, count(*) AS episodes,
  sum(epoch_us(least(coalesce(closed_at, TIMESTAMPTZ '2027-01-01 00:00:00+00'), TIMESTAMPTZ '2027-01-01 00:00:00+00'))
      - epoch_us(greatest(ts, TIMESTAMPTZ '2026-12-01 00:00:00+00'))) / 1e6 AS open_seconds
FROM e WHERE breach AND ts < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  AND (closed_at IS NULL OR closed_at > TIMESTAMPTZ '2026-12-01 00:00:00+00')
GROUP BY ALL
"""


def stale_reporters(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, interval_hours: int = 24
) -> DataFrame:
    """Accounts and services whose newest sample up to ``as_of`` is more than ``interval_hours`` old."""
    t = Tables(spark, data_dir)

    def silent(samples: DataFrame, key: str) -> DataFrame:
        newest = samples.where(F.col("ts") <= ts_lit(as_of)).groupBy(key).agg(F.max("ts").alias("last_ts"))
        return newest.where(F.col("last_ts") < ts_lit(utc(as_of) - timedelta(hours=interval_hours)))

    checks = t.size_samples.select("service_id", "ts").unionByName(t.status_samples.select("service_id", "ts"))
    accounts = t.accounts.join(silent(t.resource_samples, "account_id"), "account_id").withColumn("level", F.lit("account"))
    services = t.services.join(silent(checks, "service_id"), "service_id").join(t.accounts, "account_id", "left")
    both = accounts.unionByName(services.withColumn("level", F.lit("service")), allowMissingColumns=True)
    hours = F.floor(_micros_between(ts_lit(as_of), F.col("last_ts")) / 3_600_000_000).alias("silent_hours")
    return both.select("level", "account_id", "service_id", "login", "server", "name", "kind", "last_ts", hours)


STALE_REPORTERS_SQL = """
WITH s AS (
  SELECT 'account' AS level, account_id, NULL::BIGINT AS service_id, NULL AS name, NULL AS kind, max(ts) AS last_ts
  FROM accounts JOIN resource_samples USING (account_id) WHERE ts <= TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY ALL
  UNION ALL
  SELECT 'service', account_id, service_id, name, kind, max(ts)
  FROM services JOIN (SELECT service_id, ts FROM size_samples UNION ALL SELECT service_id, ts FROM status_samples) USING (service_id)
  WHERE ts <= TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY ALL)
SELECT level, s.account_id, service_id, login, server, name, kind, last_ts,
  (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_ts)) // 3600000000 AS silent_hours
FROM s LEFT JOIN accounts a ON a.account_id = s.account_id
WHERE last_ts < TIMESTAMPTZ '2026-12-31 00:00:00+00'
"""


def disk_growth_breakdown(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Disk growth of every account over the last 30 days, split over its sites, mailboxes and databases.

    The row of kind 'other' holds what the services don't explain, so the changes of an account add up to its own.
    """
    t = Tables(spark, data_dir)

    def change(samples: DataFrame, key: str, value: str, name: str) -> DataFrame:
        recent = trailing_window(samples, as_of).where(F.col(value).isNotNull())
        moved = (F.max_by(value, "ts") - F.min_by(value, "ts")).cast("decimal(18,2)").alias(name)
        return recent.groupBy(key).agg(moved, F.count("*").alias("n")).where("n >= 2").drop("n")

    of_account = change(t.resource_samples, "account_id", "disk_mb", "account_change_mb")
    kinds = t.services.where(F.col("kind").isin("www", "mail", "database"))
    of_service = kinds.join(change(t.size_samples, "service_id", "size_mb", "change_mb"), "service_id")
    largest = Window.partitionBy("account_id").orderBy(F.desc("change_mb"), "service_id")  # one narrow row per service
    services = of_service.withColumn("position", F.row_number().over(largest)).join(of_account, "account_id", "left")
    explained = of_service.groupBy("account_id").agg(F.sum("change_mb").alias("explained"))
    rest = (F.col("account_change_mb") - F.coalesce("explained", F.lit(0))).cast("decimal(18,2)")
    other = of_account.join(explained, "account_id", "left").select(
        "account_id", F.lit("other").alias("kind"), rest.alias("change_mb"), "account_change_mb"
    )
    return services.unionByName(other, allowMissingColumns=True).select(
        "account_id", "service_id", "kind", "name", "change_mb", "account_change_mb", "position"
    )


DISK_GROWTH_BREAKDOWN_SQL = """
WITH a AS (
  SELECT account_id, arg_max(disk_mb, ts) - arg_min(disk_mb, ts) AS account_change_mb FROM resource_samples
  WHERE ts >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND disk_mb IS NOT NULL GROUP BY account_id HAVING count(*) >= 2),
s AS (
  SELECT account_id, service_id, kind, name, arg_max(size_mb, ts) - arg_min(size_mb, ts) AS change_mb
  FROM size_samples JOIN services USING (service_id)
  WHERE ts >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND kind IN ('www', 'mail', 'database') GROUP BY ALL HAVING count(*) >= 2)
SELECT account_id, service_id, kind, name, change_mb, account_change_mb,
  row_number() OVER (PARTITION BY account_id ORDER BY change_mb DESC, service_id) AS position
FROM s LEFT JOIN a USING (account_id)
UNION ALL
SELECT account_id, NULL, 'other', NULL, account_change_mb - coalesce((SELECT sum(change_mb) FROM s WHERE s.account_id = a.account_id), 0),
  account_change_mb, NULL FROM a
"""
