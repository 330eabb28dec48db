from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from hostmetrics.operators.outages import outages
from hostmetrics.plans import forecasts, merging, stored, watch
from hostmetrics.sources.tables import SCHEMAS
from hostmetrics.sources.warehouse import work_warehouse
from tests.oracle import assert_same

UTC = timezone.utc


def t(s):
    return datetime.fromisoformat(s).replace(tzinfo=UTC)


def write(spark, folder, **tables):
    """A data folder with the given rows; tables that are not given are empty."""
    for name, schema in SCHEMAS.items():
        rows = [r + (None,) * (len(schema) - len(r)) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job,sql", [
    (watch.alarm_episode_durations, watch.ALARM_EPISODE_DURATIONS_SQL),
    (watch.stale_reporters, watch.STALE_REPORTERS_SQL),
    (watch.disk_growth_breakdown, watch.DISK_GROWTH_BREAKDOWN_SQL),
    (stored.daily_usage_summary, stored.DAILY_USAGE_SQL),
])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_watchlist_grows_with_days(spark, sf001):
    few = {r.account_id for r in watch.capacity_watchlist(spark, sf001, days=30).collect()}
    many = watch.capacity_watchlist(spark, sf001, days=300).collect()
    assert few <= {r.account_id for r in many}
    assert [r.full_at for r in many] == sorted(r.full_at for r in many) and all(r.days_left <= 300 for r in many)


def test_outages_end_with_the_next_online_or_last_check(spark):
    rows = [(1, t("2026-01-31 23:00:00"), "offline", "a"), (1, t("2026-02-01 01:00:00"), "offline", "b"), (1, t("2026-02-02"), "online", None),
            (1, t("2026-02-03"), "offline", "c"), (2, t("2026-02-03"), "online", None), (3, t("2026-02-03"), "offline", "d"), (3, t("2026-02-05"), "offline", "e")]
    found = outages(spark.createDataFrame(rows, "service_id long, ts timestamp, status string, error string")).collect()
    assert sorted((r.service_id, r.began_at.day, r.ended_at.day, r.first_error) for r in found) == [(1, 3, 3, "c"), (1, 31, 2, "a"), (3, 3, 5, "d")]


def test_uptime_counts_an_outage_where_it_began(spark, tmp_path):
    checks = [(1, t("2026-01-31 23:00:00"), "offline"), (1, t("2026-02-01 01:00:00"), "offline"), (1, t("2026-02-02 23:00:00"), "online"), (1, t("2026-02-03"), "paused")]
    folder = write(spark, tmp_path / "d", accounts=[(7, "ann", "s")], services=[(1, 7, "x.org", "www")], status_samples=checks)
    rows = {r.month.month: r for r in stored.site_uptime_report(spark, folder).collect()}
    assert (rows[1].checks, rows[1].outages, rows[1].longest_outage_seconds) == (1, 1, 48 * 3600.0)
    assert (rows[2].checks, rows[2].online_checks, rows[2].uptime_pct, rows[2].outages, rows[2].longest_outage_seconds) == (2, 1, 50.0, 0, None)


def test_backtest_uses_only_samples_before_the_cutoff(spark, tmp_path):
    sizes = [(1, t("2026-05-02"), 10.0), (1, t("2026-05-12"), 20.0), (1, t("2026-06-01"), 900.0), (1, t("2026-07-02"), 77.0), (1, t("2026-07-03"), 78.0)]
    from decimal import Decimal

    folder = write(spark, tmp_path / "d", size_samples=[(s, at, Decimal(v)) for s, at, v in sizes])
    june = forecasts.forecast_backtest(spark, folder).where(F.month("cutoff") == 6).collect()
    assert [(r.points, r.actual_ts.day, float(r.actual_mb)) for r in june] == [(2, 2, 77.0)]
    assert june[0].predicted_mb == pytest.approx(71.0)


def test_duplicates_merge_once(spark, tmp_path):
    from decimal import Decimal

    at = [t("2026-01-01"), t("2026-01-02")]
    folder = write(
        spark, tmp_path / "d",
        accounts=[(1, "Ann", "s"), (2, "ann", "s"), (3, "bob", "s")],
        services=[(10, 2, "X.org", "www"), (11, 1, "x.org", "www"), (12, 3, "x.org", "www"), (13, 2, "db", "database", "pg")],
        service_technologies=[(10, "PHP"), (11, "PHP"), (11, "Nginx")],
        resource_samples=[(1, at[0]), (2, at[0]), (2, at[1]), (9, at[0])],
        size_samples=[(11, at[0], Decimal(5)), (12, at[0], Decimal(5))],
        alarms=[(1, 2, "cpu", True, at[0])],
    )
    store = work_warehouse(spark, folder)
    counts = {r.table_name: tuple(r)[1:] for r in merging.merge_stored_duplicates(store, "one").collect()}
    assert counts == {
        "accounts": (3, 0, 1), "services": (4, 2, 1), "service_technologies": (3, 1, 1), "resource_samples": (4, 1, 1),
        "size_samples": (2, 1, 0), "status_samples": (0, 0, 0), "alarms": (1, 1, 0),
    }
    assert {(r.service_id, r.account_id) for r in store.read("services").collect()} == {(10, 1), (12, 3), (13, 1)}
    assert {(r.account_id, r.ts.day) for r in store.read("resource_samples").collect()} == {(1, 1), (1, 2), (9, 1)}
    assert store.read("accounts_removed").first().account_id == 2
    again = merging.merge_stored_duplicates(store, "two").collect()
    assert {(r.rows_moved, r.rows_removed) for r in again} == {(0, 0)}


def test_merging_marks_rows_once_and_keeps_odd_ones(spark, tmp_path):
    at = [t("2026-01-01"), t("2026-01-02")]
    folder = write(
        spark, tmp_path / "d",
        accounts=[(1, "ann", "s"), (2, "Ann", "s"), (3, None, "s"), (4, "bob", "s")],
        resource_samples=[(1, at[0]), (2, at[0]), (2, at[1]), (2, at[1]), (4, at[0]), (4, at[0]), (None, at[0]), (None, at[0]), (3, None)],
    )
    store = work_warehouse(spark, folder)
    store.load("resource_samples")
    ids = spark.createDataFrame([("account_id", 1, 1), ("account_id", 2, 1)], "id_column string, old_id long, kept_id long")
    marked = merging.mark_moves(store.rows("resource_samples"), ids, "account_id", ["ts"])
    leaves = marked.where("not stays")._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert [leaves.apply(i).nodeName() for i in range(leaves.size())] == ["LogicalRDD"]  # not the table again
    counts = {r.table_name: tuple(r)[1:] for r in merging.merge_stored_duplicates(store, "one").collect()}
    assert counts["accounts"] == (4, 0, 1) and counts["resource_samples"] == (9, 1, 2)
    kept = [(r.account_id, r.ts and r.ts.day) for r in store.read("resource_samples").collect()]
    assert sorted(kept, key=repr) == sorted([(1, 1), (1, 2), (4, 1), (4, 1), (None, 1), (None, 1), (3, None)], key=repr)
