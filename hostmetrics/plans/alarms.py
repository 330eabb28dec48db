"""Alarm reports: breaches and episodes of the whole usage history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hostmetrics.functions.times import utc
from hostmetrics.operators import alarms as al
from hostmetrics.sources.tables import Tables

# Samples after this instant continue the stored alarm state by default.
CONTINUE_SINCE = utc(datetime(2026, 12, 31))


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four alarm conditions evaluated on every resource sample."""
    return al.threshold_breaches(Tables(spark, data_dir).resource_samples)


THRESHOLD_BREACHES_SQL = """
SELECT account_id, ts, alarm_type, breach FROM (
  SELECT account_id, ts, 'cpu' AS alarm_type, coalesce(cpu_pct >= 90, false) AS breach FROM resource_samples
  UNION ALL SELECT account_id, ts, 'ram', coalesce(ram_pct >= 90, false) FROM resource_samples
  UNION ALL SELECT account_id, ts, 'disk', coalesce(disk_pct >= 90, false) FROM resource_samples
  UNION ALL SELECT account_id, ts, 'processes',
    coalesce(process_limit > 0 AND processes * 10 >= process_limit * 9, false) FROM resource_samples)
"""


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm episodes rebuilt from the whole usage history."""
    return al.alarm_episodes(Tables(spark, data_dir).resource_samples)


_BREACH_CTE = f"""
b AS ({THRESHOLD_BREACHES_SQL}),
f AS (SELECT *, lag(breach) OVER (PARTITION BY account_id, alarm_type ORDER BY ts) AS prev FROM b),
e AS (SELECT account_id, alarm_type, ts, breach FROM f WHERE breach <> coalesce(prev, false)),
p AS (SELECT *, lead(ts) OVER (PARTITION BY account_id, alarm_type ORDER BY ts) AS next_ts FROM e)"""

ALARM_EPISODES_SQL = f"""
WITH {_BREACH_CTE}
SELECT account_id, alarm_type, ts AS opened_at, next_ts AS closed_at FROM p WHERE breach
"""


EVALUATE_ALARMS_SQL = f"""
WITH b0 AS ({THRESHOLD_BREACHES_SQL}),
b AS (SELECT * FROM b0 WHERE ts > TIMESTAMPTZ '2026-12-31 00:00:00+00'),
o AS (SELECT DISTINCT account_id, alarm_type FROM alarms WHERE active),
f AS (SELECT b.*, coalesce(lag(breach) OVER (PARTITION BY b.account_id, b.alarm_type ORDER BY ts),
                           o.account_id IS NOT NULL) AS prev
      FROM b LEFT JOIN o ON o.account_id = b.account_id AND o.alarm_type = b.alarm_type)
SELECT account_id, alarm_type, CASE WHEN breach THEN 'open' ELSE 'close' END AS action, ts AS at
FROM f WHERE breach <> prev
"""
