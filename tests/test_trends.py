"""Trends from stored daily figures against those from all samples.  Invented rows are marked as such."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from hostmetrics.plans import forecasts, trends
from tests.test_watch import write


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trends_equal_those_of_all_samples(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    rows = {r.service_id: r for r in trends.size_trends(spark, data).collect()}
    lines = {r.service_id: r for r in forecasts.linear_trend(spark, data).collect()}
    assert lines and {i for i, r in rows.items() if r.slope_mb_per_day is not None} == set(lines)
    for i, line in lines.items():
        assert rows[i].points == line.points
        assert rows[i].slope_mb_per_day == pytest.approx(line.slope_mb_per_day, rel=1e-6, abs=1e-6)
        assert rows[i].fitted_at_as_of == pytest.approx(line.fitted_at_as_of, rel=1e-6, abs=1e-4)
    growth = {r.service_id: r.growth_per_day for r in forecasts.average_growth(spark, data).collect()}
    assert {i: r.growth_per_day for i, r in rows.items() if i in growth} == growth
