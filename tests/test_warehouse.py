"""Stored tables over a folder of earlier rows.  All rows are made up for the tests."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hostmetrics.sources.warehouse import Warehouse
from tests.test_watch import write


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


SIZES = [(1, at("2024-01-01"), Decimal(1)), (1, at("2024-12-01"), Decimal(2)), (1, at("2024-12-31"), Decimal(3)), (1, at("2026-06-15"), Decimal(4))]


def test_a_commit_replaces_its_first_attempt_and_days_limit_the_read(spark, tmp_path):
    folder = write(spark, tmp_path / "d", size_samples=SIZES)
    store = Warehouse(spark, f"{tmp_path}/tables", folder)
    new = spark.createDataFrame([(2, at("2026-06-15 10:00"), Decimal(5))], "service_id long, ts timestamp, size_mb decimal(10,2)")
    for _ in range(2):
        store.put("size_samples", new, "a")
    assert store.read("size_samples").count() == 5 and store.read("size_samples", without="a").count() == 4
    one_day = store.read("size_samples", days=[date(2026, 6, 15)])
    assert sorted(r.size_mb for r in one_day.collect()) == [4, 5]
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [period" in plan or "PartitionFilters: [isnotnull(period" in plan
