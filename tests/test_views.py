from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hostmetrics.functions.labels import compact_number, human_size
from hostmetrics.operators.series import carry_forward, rank_descending, with_previous
from hostmetrics.plans import views as v
from tests.oracle import assert_same

UTC = timezone.utc


def test_size_and_number_labels(spark):
    sizes = spark.createDataFrame([(Decimal(x),) for x in ["0", "100", "1536", "1048576", "1023.999"]], "mb decimal(12,3)")
    assert [r[0] for r in sizes.select(human_size(F.col("mb"))).collect()] == ["0 MB", "100 MB", "1.5 GB", "1 TB", "1024 MB"]
    nums = spark.createDataFrame([(12.0,), (12.5,), (99.999,), (None,)], "x double")
    assert [r[0] for r in nums.select(compact_number(F.col("x"))).collect()] == ["12", "12.50", "100", None]


def _series(spark, values):
    base = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(1, base + timedelta(hours=i), base, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k long, ts timestamp, source_ts timestamp, x int")


def test_carry_forward_examples(spark):
    df = _series(spark, [None, 5, None, None, 7])
    plain = carry_forward(df, ["k"], ["ts", "source_ts"], ["x"]).orderBy("ts").collect()
    seeded = carry_forward(df, ["k"], ["ts", "source_ts"], ["x"], seed_first=True).orderBy("ts").collect()
    assert [r.x_carried for r in plain] == [None, None, 5, 5, None]
    assert [r.x_carried for r in seeded] == [5, None, 5, 5, None]


def test_series_scans_equal_pandas_across_buckets(spark):
    """Bucketed scans agree with a whole-series pandas computation, bucket edges included."""
    import random

    rnd = random.Random(3)
    base = datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for k in range(4):
        t = base
        for _ in range(300):
            t += timedelta(minutes=rnd.choice([1, 30, 600, 2000, 5000]))
            rows.append((k, t, t, rnd.choice([None, None, rnd.randint(0, 9)])))
    df = spark.createDataFrame(rows, "k long, ts timestamp, source_ts timestamp, x int")
    got = carry_forward(with_previous(df, ["k"], ["ts"], ["x"]), ["k"], ["ts", "source_ts"], ["x"], seed_first=True)
    got = rank_descending(got, ["k"], ["ts", "source_ts"], "r").toPandas().sort_values(["k", "ts"])
    pdf = pd.DataFrame(rows, columns=["k", "ts", "source_ts", "x"]).sort_values(["k", "ts"])
    pdf["prev"] = pdf.groupby("k")["x"].shift(1)
    last = pdf.groupby("k")["x"].transform(lambda s: s.ffill().shift(1))
    first = pdf.groupby("k")["x"].transform(lambda s: s.dropna().iloc[0] if s.notna().any() else None)
    pdf["carry"] = last.where(last.notna(), first).where(pdf["x"].isna())
    pdf["r"] = pdf.groupby("k").cumcount(ascending=False) + 1
    for col_got, col_want in [("prev_x", "prev"), ("x_carried", "carry"), ("r", "r")]:
        a = got[col_got].astype("float").fillna(-1).tolist()
        b = pdf[col_want].astype("float").fillna(-1).tolist()
        assert a == b, col_got


@pytest.mark.parametrize("job,sql", [
    (v.utilisation_bands_report, v.UTILISATION_BANDS_SQL),
    (v.filter_sites, v.FILTER_SITES_SQL),
    (v.facet_values, v.FACET_VALUES_SQL),
    (v.last_update, v.LAST_UPDATE_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


def test_pages(spark, sf001):
    p = v.paginate_resource_history(spark, sf001).toPandas()
    for _, g in p.groupby("account_id"):
        g = g.sort_values(["ts", "source_ts"], ascending=False)
        r = pd.Series(range(1, len(g) + 1), index=g.index)
        assert (g["page"] == (r - 1) // 200 + 1).all()
        assert (g["position"] == r - 200 * (g["page"] - 1)).all()
        assert (g["page_count"] == max(1, -(-len(g) // 200))).all()


def test_boards_and_pages_run(spark, sf001):
    board = v.site_status_board(spark, sf001).collect()
    for row in board:
        assert row.site_count == len(row.sites) > 0
        names = [(s.name, s.service_id) for s in row.sites]
        assert names == sorted(names)
        assert all(s.status == "online" and "sklep" in s.name for s in row.sites)
    cards = v.dashboard_usage_cards(spark, sf001)
    assert cards.count() == 4 * v.compact_number_labels(spark, sf001).count()
    for job in (v.service_list_board, v.resource_history_page, v.service_detail_page, v.status_history_page,
                v.encode_status_report, v.limit_thresholds, v.carry_forward_resources, v.carry_forward_sizes,
                v.filter_services, v.nest_sites_report, v.human_size_labels):
        df = job(spark, sf001)
        assert df.count() >= 0
    rp = v.resource_history_page(spark, sf001).where("row_kind = 'forecast'")
    assert rp.where(F.col("page").isNotNull() | F.col("disk_carried").isNotNull()).count() == 0


def test_nested_service_history(spark, sf001):
    nested = v.service_history_nested(spark, sf001)
    flat = v.filter_services(spark, sf001, kind=None, name_part=None)
    rows = nested.collect()
    assert len(rows) == flat.select("service_id").distinct().count()
    for r in rows[:50]:
        stamps = [(p.ts, p.source_ts) for p in r.points]
        assert stamps == sorted(stamps, reverse=True) and len(stamps) <= 200
        sized = [p.size_mb for p in r.points if p.size_mb is not None]
        assert r.headline_size_mb == (sized[0] if sized else None)


def test_format_ts(spark):
    from hostmetrics.functions.times import format_ts

    df = spark.createDataFrame([(datetime(2026, 12, 31, 23, 59, 7, tzinfo=UTC),)], "ts timestamp")
    r = df.select(format_ts("ts").alias("a"), format_ts("ts", "date").alias("b"), format_ts("ts", "minute").alias("c")).first()
    assert (r.a, r.b, r.c) == ("2026-12-31 23:59:07", "2026-12-31", "2026-12-31 23:59")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compact_labels_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(v.compact_number_labels(spark, d), d, v.COMPACT_NUMBER_LABELS_SQL)
