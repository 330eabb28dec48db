from datetime import datetime, timezone

import pytest
from hostmetrics.plans import forecasts as fc
from tests.oracle import assert_same

UTC = timezone.utc
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)


def t(s):
    return datetime.fromisoformat(s).replace(tzinfo=UTC)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_average_growth_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(fc.average_growth(spark, d), d, fc.AVERAGE_GROWTH_SQL)


def test_store_report_one_row(spark, sf001):
    rows = fc.store_report(spark, sf001).collect()
    assert len(rows) == 1 and rows[0].growth_per_day is not None


def test_summaries_cover_series(spark, sf001):
    s = fc.service_detail_summary(spark, sf001)
    assert s.count() == s.select("service_id").distinct().count()
    r = fc.resource_summary(spark, sf001)
    assert r.count() == r.select("account_id").distinct().count()
    hf = fc.history_with_forecast(spark, sf001)
    assert set(x.row_kind for x in hf.select("row_kind").distinct().collect()) <= {"history", "forecast"}


def test_select_series_and_write_result(spark, sf001, tmp_path):
    from hostmetrics.sources.tables import Tables, select_series, write_result

    tb = Tables(spark, sf001)
    www = select_series(tb.services, ["service_id", "name"], kind="www", account_id=None)
    assert www.count() == tb.services.where("kind = 'www'").count()
    write_result(www, str(tmp_path / "out"), "json")
    assert spark.read.json(str(tmp_path / "out")).count() == www.count()
