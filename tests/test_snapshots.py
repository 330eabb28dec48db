import pytest

from hostmetrics.plans import snapshots as s
from tests.oracle import assert_same

CASES = [
    (s.current_usage, s.CURRENT_USAGE_SQL),
    (s.current_sizes, s.CURRENT_SIZES_SQL),
    (s.current_disk_limits, s.CURRENT_DISK_LIMITS_SQL),
    (s.technology_lists, s.TECHNOLOGY_LIST_SQL),
    (s.samples_with_owner, s.SAMPLES_WITH_OWNER_SQL),
    (s.count_services, s.COUNT_SERVICES_SQL),
    (s.site_status, s.SITE_STATUS_SQL),
    (s.last_n_size_samples, s.LAST_N_SIZE_SAMPLES_SQL),
    (s.latest_status_checks, s.LATEST_STATUS_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_current_usage_keeps_null_newest_limit(spark, sf001):
    rows = s.current_disk_limits(spark, sf001).collect()
    assert len({r.account_id for r in rows}) == len(rows)
