from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hostmetrics.operators import alarms as al
from hostmetrics.plans import alarms as pa
from hostmetrics.plans import stored
from tests.oracle import assert_same

UTC = timezone.utc
SCHEMA = ("account_id long, ts timestamp, cpu_pct decimal(5,2), ram_mb decimal(10,2), ram_limit_mb decimal(10,2), "
          "ram_pct decimal(5,2), disk_mb decimal(10,2), disk_limit_mb decimal(10,2), disk_pct decimal(5,2), "
          "processes int, process_limit int")


def sample(minute, cpu):
    ts = datetime(2024, 1, 30, 10, 0, tzinfo=UTC) + timedelta(minutes=minute)
    cpu = None if cpu is None else Decimal(cpu)
    return (1, ts, cpu, None, None, None, None, None, None, 0, 0)


def test_cpu_episodes(spark):
    values = ["50", "90", "95", "89.99", "91", None, "99"]
    df = spark.createDataFrame([sample(i, v) for i, v in enumerate(values)], SCHEMA)
    eps = al.alarm_episodes(df).where("alarm_type = 'cpu'").orderBy("opened_at").collect()
    got = [(e.opened_at.strftime("%H:%M"), e.closed_at.strftime("%H:%M") if e.closed_at else None) for e in eps]
    assert got == [("10:01", "10:03"), ("10:04", "10:05"), ("10:06", None)]
    # A zero process limit never breaches.
    assert al.alarm_episodes(df).where("alarm_type = 'processes'").count() == 0


def test_notification_text(spark):
    df = spark.createDataFrame([sample(0, "95.5")], SCHEMA)
    acc = spark.createDataFrame([(1, "abc", "h01.panelhost.example")], "account_id long, login string, server string")
    n = al.alarm_notifications(df, acc).first()
    assert n.text == "Wysokie użycie CPU\nSerwer: h01.panelhost.example\nLogin: abc\nCPU: 95.50%"


def test_next_alarm_table_closes_duplicates(spark):
    t0 = datetime(2026, 12, 31, 1, tzinfo=UTC)
    alarms = spark.createDataFrame(
        [(1, 1, "cpu", True, t0, None), (2, 1, "cpu", True, t0 + timedelta(seconds=2), None)],
        "alarm_id long, account_id long, alarm_type string, active boolean, opened_at timestamp, closed_at timestamp",
    )
    samples = spark.createDataFrame([sample(0, "10"), sample(1, "95")], SCHEMA).withColumn(
        "ts", F.col("ts") + F.expr("INTERVAL 400 DAYS"))
    actions = al.continue_alarms(alarms, samples)
    acts = sorted((a.alarm_type, a.action) for a in actions.collect())
    assert acts == [("cpu", "close"), ("cpu", "open")]
    table = al.newest_alarms(alarms.unionByName(al.alarm_changes(alarms, actions))).collect()
    assert sum(1 for r in table if r.active) == 1 and len(table) == 3


@pytest.mark.parametrize("job,sql", [
    (pa.threshold_breaches, pa.THRESHOLD_BREACHES_SQL),
    (pa.alarm_episodes, pa.ALARM_EPISODES_SQL),
    (stored.evaluate_alarms, pa.EVALUATE_ALARMS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_every_opening_of_a_known_account_has_a_message(spark, sf001):
    known = {r.account_id for r in spark.read.parquet(f"{sf001}/accounts.parquet").collect()}
    rows = stored.alarm_notifications(spark, sf001).collect()
    want = {(r.account_id, r.alarm_type, r.opened_at) for r in pa.alarm_episodes(spark, sf001).collect() if r.account_id in known}
    assert len(rows) == len(want) and {(r.account_id, r.alarm_type, r.opened_at) for r in rows} == want


def test_copied_sample_gives_one_message(spark):
    rows = [sample(0, "95"), sample(0, "95"), sample(1, "10")]
    df = spark.createDataFrame(rows, SCHEMA)
    acc = spark.createDataFrame([(1, "abc", "h01.panelhost.example")], "account_id long, login string, server string")
    eps = al.alarm_episodes(df).where("alarm_type = 'cpu'").collect()
    assert len(eps) == 1 and eps[0].closed_at is not None
    assert al.alarm_notifications(df, acc).count() == 1
