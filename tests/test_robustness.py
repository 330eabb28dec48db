"""Inputs at the edge of their ranges, late samples and retries.  All rows are made up for the tests."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from hostmetrics.functions.times import parse_report_time
from hostmetrics.operators.alarms import threshold_breaches
from hostmetrics.sources.tables import SCHEMAS, stream_source
from hostmetrics.streaming.ingest import feed_stream

UTC = timezone.utc


def test_impossible_report_times_are_null(spark):
    good = ["2026-12-01 10:00:59", "2026-12-01T10:00:00.5Z", "2026-12-01T10:00:00"]
    bad = ["2026-12-01 10:00:60", "2026-12-01 10:00:00Z", "2026-12-01 10:00:00\n", "x2026-12-01 10:00:00"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r.t: r.at for r in rows.select("t", parse_report_time(F.col("t")).alias("at")).collect()}
    assert all(got[t] is not None for t in good) and all(got[t] is None for t in bad)


def test_many_processes_do_not_overflow(spark):
    row = (1, datetime(2027, 1, 1, tzinfo=UTC), *[None] * 7, 300_000_000, 310_000_000)
    breaches = threshold_breaches(spark.createDataFrame([row], SCHEMAS["resource_samples"]))
    assert {r.alarm_type: r.breach for r in breaches.collect()}["processes"]


def test_feed_folder_streams_like_a_file(spark, sf001, tmp_path):
    feed = spark.read.schema(SCHEMAS["feed_reports"]).parquet(f"{sf001}/feed_reports.parquet")
    feed.repartition(3).write.parquet(f"{tmp_path}/data/feed_reports.parquet")
    counts = []
    for number, folder in enumerate((sf001, f"{tmp_path}/data")):
        stream = feed_stream(spark, *stream_source(spark, folder, "feed_reports"))
        run = stream.writeStream.format("memory").queryName(f"feed_{number}").trigger(availableNow=True).start()
        run.awaitTermination(120)
        counts.append(spark.table(f"feed_{number}").count())
    assert counts == [feed.count()] * 2
