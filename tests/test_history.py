import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hostmetrics.operators.timeseries import (
    downsample_by_age,
    fill_gaps,
    fill_range,
    filter_date_range,
    gap_point,
    latest_gap_start,
    with_gap_counts,
)
from hostmetrics.plans import history as h
from tests.oracle import assert_same

UTC = timezone.utc
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)


def t(s):
    return datetime.fromisoformat(s).replace(tzinfo=UTC)


@pytest.mark.parametrize(
    "job,sql",
    [
        (h.downsampled_resources, h.DOWNSAMPLE_BY_AGE_SQL),
        (h.recent_size_samples, h.TRAILING_WINDOW_SQL),
        (h.resources_in_date_range, h.FILTER_DATE_RANGE_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filters_match_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_age_tiers_keep_and_drop(spark):
    kept = ["2024-01-30 13:37:00", "2024-01-30 00:00:00", "2024-01-29 23:50:45", "2024-01-20 05:00:00",
            "2023-12-01 12:00:00", "2023-01-02 00:00:00"]
    dropped = ["2024-01-29 23:59:00", "2024-01-20 05:10:00", "2023-12-01 06:00:00", "2023-01-03 00:00:00"]
    df = spark.createDataFrame([(1, t(x)) for x in kept + dropped], "account_id long, ts timestamp")
    got = sorted(r.ts.replace(tzinfo=UTC) for r in downsample_by_age(df, AS_OF).collect())
    assert got == sorted(t(x) for x in kept)


def _fill(spark, stamps, as_of=AS_OF):
    df = spark.createDataFrame([(1, t(x), 1.0) for x in stamps], "service_id long, ts timestamp, size_mb double")
    return fill_gaps(df, ["service_id"], ["size_mb"], as_of).orderBy(F.col("ts").desc()).collect()


def test_gap_across_tier_boundary(spark):
    rows = _fill(spark, ["2024-01-30 00:02:30", "2024-01-29 23:30:00"])
    real = [r.ts.strftime("%H:%M") for r in rows if not r.is_gap]
    gaps = [r.ts.strftime("%H:%M") for r in rows if r.is_gap]
    assert real == ["00:02", "23:30"]
    assert gaps == ["00:01", "00:00", "23:59", "23:49", "23:39"]
    assert all(r.size_mb is None for r in rows if r.is_gap)


def test_gap_is_capped(spark):
    rows = _fill(spark, ["2024-01-31 00:00:00", "2024-01-30 00:00:00"])
    gaps = [r for r in rows if r.is_gap]
    assert len(gaps) == 1000
    assert min(r.ts for r in gaps).replace(tzinfo=UTC) == t("2024-01-30 07:20:00")


def _loop(newer, older, as_of, cap=1000):
    """Plain cursor walk: step back by the spacing expected at the cursor's age."""
    out, c = [], newer
    while len(out) < cap:
        age = as_of - c
        step = 60 if age <= 86400 else 600 if age <= 7 * 86400 else 3600 if age <= 30 * 86400 else (
            43200 if age <= 365 * 86400 else 172800)
        c -= step
        if c <= older:
            break
        out.append(c)
    return out


def test_closed_form_equals_loop(spark):
    rnd = random.Random(7)
    as_of = int(AS_OF.timestamp())
    pairs = []
    for _ in range(1500):
        newer = as_of - rnd.randint(-3 * 86400, 500 * 86400) // 60 * 60
        older = newer - rnd.choice([0, 60, rnd.randint(1, 400) * 60, rnd.randint(1, 200) * 86400])
        pairs.append((newer, older))
    df = spark.createDataFrame(pairs, "newer long, older long")
    shaped = with_gap_counts(df, F.col("newer"), F.col("older"), AS_OF)
    n = F.col("_ge5")
    points = F.when(n > 0, F.transform(F.sequence(F.lit(0).cast("long"), n - 1), gap_point)).otherwise(F.array())
    got = shaped.select("newer", "older", points.alias("p"), n.alias("n")).collect()
    for r in got:
        assert list(r.p) == _loop(r.newer, r.older, as_of), (r.newer, r.older)
        assert r.n == len(r.p)


def test_every_real_sample_once(spark, sf001):
    filled = h.filled_sizes(spark, sf001)
    real = filled.where(~F.col("is_gap"))
    assert real.count() == spark.read.parquet(f"{sf001}/size_samples.parquet").count()
    assert filled.groupBy("service_id", "ts", "source_ts").count().where("count > 1").count() == 0


def test_overview_keeps_200_points_and_empty_services(spark, sf001):
    ov = h.service_overview(spark, sf001)
    per = ov.groupBy("service_id").count()
    assert per.agg(F.max("count")).first()[0] <= 200
    services = spark.read.parquet(f"{sf001}/services.parquet")
    accounts = spark.read.parquet(f"{sf001}/accounts.parquet")
    assert per.count() == services.join(accounts, "account_id", "left_semi").count()


def test_overview_equals_full_fill_then_cut(spark, sf001):
    """The per-gap cap used for the overview does not change its rows."""
    from hostmetrics.operators.latest import newest_n_per_key
    from hostmetrics.sources.tables import Tables

    tb = Tables(spark, sf001)
    newest = newest_n_per_key(tb.size_samples, ["service_id"], "ts", 200).drop("rank")
    full = fill_gaps(newest, ["service_id"], ["size_mb"], h.REPORT_AS_OF)
    cut = newest_n_per_key(full, ["service_id"], "ts", 200, tiebreak=["source_ts"]).drop("rank")
    ov = h.service_overview(spark, sf001).where(F.col("ts").isNotNull()).select("service_id", "ts", "source_ts", "is_gap", "size_mb")
    assert sorted(cut.collect()) == sorted(ov.collect())


@pytest.mark.parametrize("start,end", [("2024-01-20", "2024-01-22"), ("2023-11-01", "2023-12-31"), (None, "2022-06-30"), ("2024-01-30", None)])
def test_range_is_filled_like_the_whole_series(spark, start, end):
    rng = random.Random(str(start))
    rows = [(key, AS_OF - timedelta(seconds=int(900 * 86400 * rng.random() ** (1 + key))), 1.5) for key in range(9) for _ in range(4 * key + 1)]
    df = spark.createDataFrame(rows, "service_id long, ts timestamp, size_mb double")
    bounds = [x and date.fromisoformat(x) for x in (start, end)]
    whole = filter_date_range(fill_gaps(df, ["service_id"], ["size_mb"], AS_OF), *bounds)
    part = fill_range(df, ["service_id"], ["size_mb"], AS_OF, *bounds)
    assert whole.count() > 0 and part.columns == whole.columns
    assert sorted(map(str, part.collect())) == sorted(map(str, whole.collect()))


def test_gaps_of_later_samples_end_after_the_range():
    rng = random.Random(8)
    for _ in range(300):
        end = AS_OF - timedelta(minutes=int(10 ** rng.uniform(0, 6.3)))
        limit = latest_gap_start(end, AS_OF, cap := rng.choice([3, 40, 1000]))
        for later in (1, 7, 100, 9999):
            newer, as_of = (int(x.timestamp()) for x in (limit + timedelta(minutes=later), AS_OF))
            assert _loop(newer, -(10**12), as_of, cap)[-1] >= end.timestamp()
