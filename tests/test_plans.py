"""Physical-plan checks: batch jobs stay in the JVM and never funnel a fact table into one task."""

from datetime import datetime, timezone

import pytest

from hostmetrics.plans import alarms, feeds, forecasts, history, snapshots, stored, views
from hostmetrics.sources.tables import SCHEMAS

JOBS = [
    snapshots.current_usage, snapshots.site_status, snapshots.last_n_size_samples,
    history.service_overview, history.service_detail_history, history.resource_history, history.status_history,
    history.filled_sizes, forecasts.service_detail_summary, forecasts.resource_summary,
    forecasts.service_detail_forecast, alarms.alarm_episodes,
    views.carry_forward_resources, views.paginate_resource_history, views.resource_history_page,
    views.status_history_page, feeds.parse_database_reports,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_jvm_only_and_partitioned(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    # One partition is only allowed to merge partial results of a global aggregate.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "Aggregate" in lines[i + 1], lines[i + 1]


@pytest.mark.parametrize("job", [history.status_history, alarms.alarm_episodes, stored.ingest_resource_reports,
                                 views.resource_history_page], ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_status_history_does_not_broadcast_filled_rows(spark, tmp_path):
    """The rows are made up: two checks of one site half a day apart, with 719 placeholders between them."""
    day = datetime(2026, 12, 31, tzinfo=timezone.utc)
    tables = {
        "accounts": [(1, "ann", "s1")],
        "services": [(10, 1, "a.example", "www", None), (11, 2, "b.example", "www", None)],
        "technologies": [("PHP",)],
        "service_technologies": [(10, "PHP")],
        "status_samples": [(service, day.replace(hour=hour), "online", 5, None) for service in (10, 11) for hour in (0, 12)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    result = history.status_history(spark, str(tmp_path))
    lines = result._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    filling = next(i for i, line in enumerate(lines) if "Generate explode" in line)
    above = [lines[i] for i in range(filling) if all(depth[i] < d for d in depth[i + 1 : filling + 1])]
    assert not [line for line in above if "BroadcastExchange" in line]
    got = result.collect()
    assert len(got) == 721 and sum(r.is_gap for r in got) == 719
    assert {(r.service_id, r.account_id, r.login, r.name, r.technologies) for r in got} == {(10, 1, "ann", "a.example", "PHP")}
