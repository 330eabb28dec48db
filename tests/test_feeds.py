import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from hostmetrics.plans import feeds as pf
from hostmetrics.plans import stored
from hostmetrics.plans.ingestion import ingest_batch, read_alarms
from hostmetrics.sources import feeds as fd
from hostmetrics.sources.warehouse import work_warehouse
from tests.oracle import assert_same
from tests.test_watch import write

UTC = timezone.utc
FEED = "seq long, received_at timestamp, route string, payload string"
T0 = datetime(2027, 1, 1, 12, tzinfo=UTC)


def feed(spark, rows):
    return spark.createDataFrame([(i + 1, T0, r, p) for i, (r, p) in enumerate(rows)], FEED)


def test_resource_parsing_rules(spark):
    # Made-up report bodies for the test.
    body = ('{"nick":"Ab","panel":"h1","extra":1,"dane":{"data_i_czas":"2026-12-19T02:45:10.500Z",'
            '"zuzycie_cpu_procent":"15.3773","zuzycie_ramu_mb":1.005,"limit_ramu_mb":true,'
            '"zuzycie_ramu_procent":1000,"zuzycie_procesow":2.5,"limit_procesow":"-2.5"}}')
    rows = fd.parse_resource_reports(feed(spark, [(fd.RESOURCE_ROUTE, body), (fd.RESOURCE_ROUTE, "{bad"),
                                                  (fd.RESOURCE_ROUTE, "")])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.ts.replace(tzinfo=UTC) == datetime(2026, 12, 19, 2, 45, 10, tzinfo=UTC)
    assert str(r.cpu_pct) == "15.38" and str(r.ram_mb) == "1.01"
    assert r.ram_limit_mb is None and r.ram_pct is None
    assert r.processes == 3 and r.process_limit == -3


def test_bad_times_are_null(spark):
    df = spark.createDataFrame([("0000-00-00 00:00:00",), ("2026-02-30 10:00:00",), ("2026-12-01 10:00:00",)], "s string")
    from hostmetrics.functions.times import parse_report_time

    got = [r[0] for r in df.select(parse_report_time(F.col("s"))).collect()]
    assert got[0] is None and got[1] is None and got[2] is not None


@pytest.mark.parametrize("job,sql", [
    (pf.detect_header_technologies, pf.DETECT_HEADER_TECHNOLOGIES_SQL),
    (pf.classify_probes, pf.CLASSIFY_PROBES_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), d, sql)


MAILBOX = [{"mail": "a@x.test", "rozmiar_bajty": 1572864, "data": "2026-12-31 10:00:00"}]
BODIES = [
    (fd.MAILBOX_ROUTE, "newbie", MAILBOX),
    (fd.MAILBOX_ROUTE, "NEWBIE", [MAILBOX[0] | {"mail": "A@x.test", "rozmiar_bajty": 2097152}, {"mail": ""}]),
    (fd.DATABASE_ROUTE, "Ann", [
        {"nazwa": "shop", "rodzaj": "mysql", "rozmiar": "1.005", "data": "2026-12-31T10:00:00.5Z"},
        {"nazwa": "Shop", "rodzaj": "MySQL", "rozmiar": 9, "data": "2026-12-31 10:00:00"},
        {"nazwa": "shop", "rodzaj": None, "rozmiar": 2, "data": "2026-12-31 10:00:00"},
        {"nazwa": "shop", "rodzaj": "oracle", "rozmiar": 2, "data": "2026-12-31 10:00:00"},
    ]),
    (fd.SITE_ROUTE, "ann", [{"domena": "X.org", "rozmiar_bajty": 1048576}, {"domena": "new.org"}, {"rozmiar_bajty": 5}]),
    (fd.RESOURCE_ROUTE, "ann", {"data_i_czas": "2026-12-31 10:00:00", "zuzycie_dysku_mb": 7, "zuzycie_cpu_procent": 95.5}),
    (fd.RESOURCE_ROUTE, "ann", {"data_i_czas": "today"}),
    ("/other", "ann", []),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up reports, probes and pages over two stored accounts, a site and a database."""
    reports = [(i, T0, route, json.dumps({"nick": nick, "panel": "h1", "dane": dane})) for i, (route, nick, dane) in enumerate(BODIES)]
    return write(
        spark, tmp_path_factory.mktemp("feed") / "d",
        accounts=[(1, "Ann", "h1"), (2, "ann", "h1")],
        services=[(10, 1, "x.org", "www"), (11, 2, "shop", "database", "MySQL")],
        technologies=[("PHP",), ("Nginx",)], service_technologies=[(10, "PHP")],
        feed_reports=reports,
        probes=[(3, 0, "X.org", True, 12.5, "ok"), (3, 1, "new.org", False, None, "x" * 300)],
        fetched_pages=[(3, 0, "X.org", 200, "nginx", "PHP/8", "<p>vue</p>")],
    )


def found(job, spark, folder, *columns):
    return sorted((tuple(str(r[c]) for c in columns) for r in job(spark, folder).collect()))


def test_ingested_values(spark, folder):
    sizes = ("login", "name", "size_mb", "seq")
    assert found(stored.ingest_mailbox_reports, spark, folder, *sizes) == [("newbie", "a@x.test", "1.50", "0")]
    assert found(stored.ingest_database_reports, spark, folder, *sizes, "db_engine") == [("Ann", "shop", "1.01", "2", "MySQL"), ("Ann", "shop", "2.00", "2", "None")]
    assert found(stored.ingest_site_reports, spark, folder, "login", "domain", "status", "ping_ms", "error") == [
        ("Ann", "new.org", "offline", "None", "x" * 255), ("Ann", "x.org", "online", "13", "None")
    ]
    assert found(stored.ingest_resource_reports, spark, folder, "login", "cpu_pct", "disk_mb", "seq") == [("Ann", "95.50", "7.00", "4")]


def test_new_dimensions_and_links(spark, folder):
    assert found(stored.upsert_accounts, spark, folder, "login", "is_new") == [("Ann", "False"), ("ann", "False"), ("newbie", "True")]
    assert found(stored.upsert_services, spark, folder, "login", "kind", "name", "db_engine", "is_new") == [
        ("Ann", "database", "shop", "None", "True"), ("Ann", "server", "h1", "None", "True"), ("Ann", "www", "new.org", "None", "True"),
        ("Ann", "www", "x.org", "None", "False"), ("ann", "database", "shop", "MySQL", "False"), ("newbie", "mail", "a@x.test", "None", "True"),
    ]
    assert found(stored.technology_fingerprinting, spark, folder, "service_id", "technology") == [("10", "Nginx")]
    assert found(stored.link_technologies, spark, folder, "technology", "is_new") == [("Nginx", "True"), ("PHP", "False")]


def test_ingestion_keeps_rejects_alarms_and_messages(spark, folder):
    store = work_warehouse(spark, folder)
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("feed_reports", "probes", "fetched_pages")]
    ingest_batch(store, *tables, "a")
    refused = [("1", "1"), ("2", "3"), ("3", "2"), ("5", "None"), ("6", "None")]
    assert sorted((str(r.seq), str(r["item"])) for r in store.read("feed_rejects").collect()) == refused
    assert found(stored.feed_rejects, spark, folder, "seq", "item") == refused
    assert [(r.account_id, r.alarm_type, r.active) for r in read_alarms(store).collect()] == [(1, "cpu", True)]
    assert [r.text for r in store.rows("outbox").collect()] == ["Wysokie użycie CPU\nSerwer: h1\nLogin: Ann\nCPU: 95.50%"]


def test_parsed_values(spark, folder):
    assert found(pf.parse_database_reports, spark, folder, "item", "name", "engine", "size_mb") == [
        ("0", "shop", "MySQL", "1.01"), ("1", "Shop", "MySQL", "9.00"), ("2", "shop", "None", "2.00"), ("3", "shop", "None", "2.00")
    ]
    assert found(pf.parse_site_reports, spark, folder, "item", "domain", "size_mb") == [("0", "X.org", "1.00"), ("1", "new.org", "None"), ("2", "None", "0.00")]
    assert found(pf.server_size_samples, spark, folder, "service_name", "size_mb") == [("h1", "7.00")]


def test_typed_units_agree_with_the_single_parsers(spark, data_root):
    """The one pass over all routes refuses and accepts the same units as the parsers of each route."""
    feed = spark.read.parquet(f"{data_root}/odd/feed_reports.parquet")
    units = fd.feed_units(feed).cache()
    refused = units.where("reason is not null").select("seq", "item", "route", "reason")
    assert sorted(map(repr, refused.collect())) == sorted(map(repr, fd.feed_rejects(feed).collect()))
    mail = fd.parse_mailbox_reports(feed).join(units.where("reason is null"), ["seq", "item"], "left_semi").select("seq", "item", "mail", "ts", "size_mb")
    typed = units.where((F.col("route") == fd.MAILBOX_ROUTE) & F.col("reason").isNull() & F.col("item").isNotNull()).select("seq", "item", "name", "ts", "size_mb")
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, mail.collect())) and typed.count() > 0
