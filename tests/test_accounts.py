"""The detail of one account against the reports over all accounts."""

import pytest

from hostmetrics.plans import accounts, forecasts, history, snapshots


def rows_of(job, spark, folder, key, value):
    return [r for r in job(spark, folder).collect() if r[key] == value and r.ts is not None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detail_holds_the_points_of_the_reports(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = {r.service_id: r for r in accounts.account_detail(spark, d).collect()}
    account = rows[None].account_id
    assert (rows[None].kind, rows[None].name, rows[None].checks) == ("account", None, [])
    usage = sorted(rows_of(history.resource_history, spark, d, "account_id", account), key=lambda r: (r.ts, r.source_ts), reverse=True)
    assert [(p.ts, p.source_ts, p.is_gap, p.size_mb, p.cpu_pct, p.disk_limit_mb) for p in rows[None].history] == [
        (r.ts, r.source_ts, r.is_gap, r.disk_mb, r.cpu_pct, r.disk_limit_mb) for r in usage
    ]
    summary = {r.service_id: r for r in forecasts.service_detail_summary(spark, d).collect() if r.account_id == account}
    assert set(rows) == {None, *summary}
    sizes, ahead, checks = history.service_detail_history(spark, d).collect(), forecasts.service_detail_forecast(spark, d).collect(), history.status_history(spark, d).collect()
    for service, want in summary.items():
        got = rows[service]
        assert (got.growth_per_day, got.disk_limit_mb, got.full_at, got.name, got.kind) == (want.growth_per_day, want.disk_limit_mb, want.full_at, want.name, want.kind)
        assert [(p.ts, p.size_mb) for p in got.history] == sorted(((r.ts, r.size_mb) for r in sizes if r.service_id == service and r.ts), key=lambda p: p[0], reverse=True)
        assert [p.ts for p in got.forecast] == sorted(r.ts for r in ahead if r.service_id == service)
        assert [p.ts for p in got.checks] == sorted((r.ts for r in checks if r.service_id == service), reverse=True)


def test_filters_and_unknown_accounts(spark, sf001):
    sites = snapshots.site_status(spark, sf001).where("technologies is not null").collect()
    site = sites[0]
    rows = accounts.account_detail(spark, sf001, site.account_id, status=site.status, technologies=site.technologies).collect()
    want = {s.service_id for s in sites if (s.account_id, s.status, s.technologies) == (site.account_id, site.status, site.technologies)}
    assert {r.service_id for r in rows} == {None, *want}
    rows = accounts.account_detail(spark, sf001, site.account_id, kind="www", name_part=site.name[:4].upper()).collect()
    assert site.service_id in {r.service_id for r in rows} and {r.kind for r in rows} == {"account", "www"}
    assert accounts.account_detail(spark, sf001, 12345).collect() == []


def test_the_account_reaches_the_scans(spark, sf001):
    account = snapshots.current_usage(spark, sf001).first().account_id
    plan = accounts.account_detail(spark, sf001, account)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "resource_samples" in line]
    assert scans and all(f"EqualTo(account_id,{account})" in line for line in scans)
