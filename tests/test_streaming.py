"""Ingestion in one batch, in many and across restarts.  Report bodies are made up for the tests."""

import json
import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from hostmetrics.plans.ingestion import ingest_batch, read_alarms, rows_added
from hostmetrics.sources import feeds as fd
from hostmetrics.sources.tables import SCHEMAS, read_table
from hostmetrics.sources.warehouse import Warehouse, work_warehouse
from hostmetrics.streaming import ingest as si
from tests.test_watch import write

UTC = timezone.utc
T0 = datetime(2026, 12, 31, 10, tzinfo=UTC)
FIELDS = [field for field, *_ in fd.RESOURCE_FIELDS]


def usage(nick, minute, cpu, ram=10):
    values = dict.fromkeys(FIELDS, 1) | {"zuzycie_cpu_procent": cpu, "zuzycie_ramu_procent": ram, "limit_procesow": 90}
    at = (T0 + timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")
    return json.dumps({"nick": nick, "panel": "h1", "dane": {"data_i_czas": at} | values})


def some_reports(count=120):
    """Reports out of order, repeated and from an account that was created twice."""
    rng = random.Random(7)
    return [(rng.choice(["ann", "ANN", "bob", "new"]), i // 3 + rng.randint(-4, 4), rng.choice([50, 95]), rng.choice([50, 95])) for i in range(count)]


def feed(spark, reports, first=0):
    rows = [(first + i, T0 + timedelta(seconds=first + i), fd.RESOURCE_ROUTE, usage(*r)) for i, r in enumerate(reports)]
    return spark.createDataFrame(rows, SCHEMAS["feed_reports"]).coalesce(1)


STORED = {
    "accounts": [(1, "Ann", "h1"), (2, "ann", "h1"), (3, "bob", "h1")],
    "resource_samples": [(2, T0 + timedelta(minutes=3)), (3, T0 + timedelta(minutes=5))],
    "alarms": [(1, 2, "cpu", True, T0 - timedelta(days=1), None), (2, 3, "ram", False, T0 - timedelta(days=2), T0 - timedelta(days=1))],
}


def by_plain_loop(reports):
    """Events of the alarms, taking samples one by one as they arrive."""
    stored = {("ann", 3), ("bob", 5)}
    is_open, newest, events = {("ann", "cpu")}, {}, []
    for nick, minute, cpu, ram in reports:
        who = nick.lower()
        if (who, minute) in stored or minute <= newest.get(who, -99):
            continue
        newest[who] = minute
        for kind, value in (("cpu", cpu), ("ram", ram)):
            if (value >= 90) != ((who, kind) in is_open):
                is_open ^= {(who, kind)}
                name = {"ann": "Ann"}.get(who, who)
                events.append((name, "h1", kind, "open" if value >= 90 else "close", T0 + timedelta(minutes=minute)))
    return sorted(events)


def events_of(store):
    return sorted((r.login, r.server, r.alarm_type, r.action, r.at.replace(tzinfo=UTC)) for r in si.alarm_events(store).collect())


@pytest.mark.parametrize("cuts", [[120], [1, 40, 41, 120]])
def test_alarms_follow_the_order_of_arrival_whatever_the_batches(spark, tmp_path, cuts):
    """Every file is a batch; the second half arrives after a restart."""
    reports, folder = some_reports(), write(spark, tmp_path / "d", **STORED)
    landing, begin = f"{tmp_path}/landing", 0
    os.mkdir(landing)
    store = None
    for number, end in enumerate(cuts):
        feed(spark, reports[begin:end], begin).write.mode("append").parquet(landing)
        begin = end
        if number in (1, len(cuts) - 1):
            store = Warehouse(spark, f"{tmp_path}/tables", archive=folder)
            stream = si.feed_stream(spark, landing)
            empty = read_table(spark, folder, "probes"), read_table(spark, folder, "fetched_pages")
            si.ingest_stream(store, stream, *empty, f"{tmp_path}/checkpoint", [fd.RESOURCE_ROUTE]).awaitTermination()
    want = by_plain_loop(reports)
    assert len(want) > 20 and events_of(store) == want
    openings = [e for e in want if e[3] == "open"]
    assert store.rows("outbox").count() == len(openings)
    closed = {(r.alarm_type, r.closed_at is None) for r in read_alarms(store).where("alarm_id = 1").collect()}
    assert closed == {("cpu", False)} and read_alarms(store).count() == 2 + len(openings)
    newest = {r.login: r.ts.replace(tzinfo=UTC) for r in si.latest_usage(store).collect()}
    minutes = {"Ann": 3, "bob": 5, "new": -9}
    for nick, minute, *_ in reports:
        name = {"ann": "Ann"}.get(nick.lower(), nick.lower())
        minutes[name] = max(minutes[name], minute)
    assert newest == {name: T0 + timedelta(minutes=m) for name, m in minutes.items()}


def test_a_repeated_batch_changes_nothing_and_a_replay_adds_nothing(spark, tmp_path):
    folder = write(spark, tmp_path / "d", **STORED)
    store = Warehouse(spark, f"{tmp_path}/tables", archive=folder, period="month")
    empty = read_table(spark, folder, "probes"), read_table(spark, folder, "fetched_pages")

    def state():
        return [sorted(map(repr, store.rows(name).collect())) for name in ("accounts", "resource_samples", "size_samples", "alarms", "outbox", "alarm_log")]

    ingest_batch(store, feed(spark, some_reports(40)), *empty, "a")
    first = state()
    ingest_batch(store, feed(spark, some_reports(40)), *empty, "a")
    assert state() == first and store.rows("outbox").count() > 0
    ingest_batch(store, feed(spark, some_reports(40), 500), *empty, "b")
    assert {r.rows_added for r in rows_added(store, "b").collect()} == {0}
    assert store.added("outbox", "b").count() == 0


def test_only_changed_accounts_are_written_to_the_latest_usage(spark, tmp_path):
    folder = write(spark, tmp_path / "d", **STORED)
    store = Warehouse(spark, f"{tmp_path}/tables", archive=folder)
    empty = read_table(spark, folder, "probes"), read_table(spark, folder, "fetched_pages")
    si.start_latest(store)
    for commit, minute, changed in (("a", 9, 1), ("b", 8, 0)):
        ingest_batch(store, feed(spark, [("bob", minute, 5)], minute), *empty, commit)
        si.update_latest(store, commit)
        assert store.added("latest_usage", commit).count() == changed


def test_streamed_tables_equal_the_batch_jobs(spark, data_root):
    """All four feeds of a data folder, streamed, add the rows that one batch adds."""
    d = f"{data_root}/sf0.001"
    streamed = {r.table_name: r.rows_added for r in si.stream_ingest_feeds(spark, d).collect()}
    store = work_warehouse(spark, d)
    ingest_batch(store, *[read_table(spark, d, name) for name in ("feed_reports", "probes", "fetched_pages")], "once")
    assert streamed == {r.table_name: r.rows_added for r in rows_added(store, "once").collect()}
    assert streamed["resource_samples"] > 0 and streamed["status_samples"] > 0
