"""Jobs that write stored tables: each opens a warehouse over a data folder, works on it and returns what it did.

The data folder itself never changes.  To run a job on tables of your own, call the function that takes the warehouse.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.functions.times import ts_lit, utc_date
from hostmetrics.operators import alarms as al
from hostmetrics.operators import ingest as ing
from hostmetrics.operators.outages import outages
from hostmetrics.plans.alarms import CONTINUE_SINCE
from hostmetrics.plans.ingestion import ingest_batch, read_alarms, take_units, update_alarms, with_further_tables
from hostmetrics.sources import feeds as fd
from hostmetrics.sources.tables import RESOURCE_MEASURE_NAMES, Tables
from hostmetrics.sources.warehouse import COMMIT, Warehouse, work_warehouse

JOB = "job"
DAILY_USAGE = (
    "account_id bigint, day date, samples bigint, cpu_avg double, cpu_max decimal(5,2), cpu_p95 decimal(5,2), ram_avg_mb double, "
    "ram_max_mb decimal(10,2), disk_avg_mb double, disk_max_mb decimal(10,2), processes_avg double, processes_max int"
)


def daily_usage(samples: DataFrame) -> DataFrame:
    """Mean and greatest CPU, RAM, disk and processes of every account and UTC day, and the 95th CPU percentile."""
    p95 = F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY cpu_pct)").cast("decimal(5,2)")

    def mean(column: str, name: str):
        return (F.sum(column).cast("double") / F.count(column)).alias(name)  # exact sums: the order of rows doesn't matter

    return samples.groupBy("account_id", utc_date("ts").alias("day")).agg(
        F.count("*").alias("samples"),
        mean("cpu_pct", "cpu_avg"), F.max("cpu_pct").alias("cpu_max"), p95.alias("cpu_p95"),
        mean("ram_mb", "ram_avg_mb"), F.max("ram_mb").alias("ram_max_mb"),
        mean("disk_mb", "disk_avg_mb"), F.max("disk_mb").alias("disk_max_mb"),
        mean("processes", "processes_avg"), F.max("processes").alias("processes_max"),
    )


DAILY_USAGE_SQL = """
SELECT account_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS samples,
  sum(cpu_pct)::DOUBLE / count(cpu_pct), max(cpu_pct), quantile_disc(cpu_pct, 0.95), sum(ram_mb)::DOUBLE / count(ram_mb), max(ram_mb),
  sum(disk_mb)::DOUBLE / count(disk_mb), max(disk_mb), sum(processes)::DOUBLE / count(processes), max(processes)
FROM resource_samples GROUP BY ALL
"""


def update_daily(
    store: Warehouse, commit: str, name: str, columns: str, source: str, key: str, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Bring a stored table of daily figures up to date and return it.

    ``summarise`` turns rows of the table of samples ``source`` into one row per ``key`` and ``day``, with their number as
    ``samples``.  Only days of series that gained samples since the last run are computed, from all their samples.  Where
    fewer are left than were counted before, because old samples were removed, the earlier figures stay.
    """
    store.define(name, columns)
    store.define(f"{name}_sources", "source string")
    samples = store.read(source)
    known = store.read(f"{name}_sources", without=commit)
    if not known.isEmpty():
        new = store.rows(source).join(known, F.col(COMMIT) == F.col("source"), "left_anti")
        changed = new.select(key, utc_date("ts").alias("day")).distinct()
        days = [row.day for row in changed.select("day").distinct().collect()]
        samples = store.read(source, days=days).withColumn("day", utc_date("ts")).join(changed, [key, "day"], "left_semi")
    store.put(name, summarise(samples), commit)
    sources = store.rows(source).select(F.col(COMMIT).alias("source")).distinct()
    store.put(f"{name}_sources", sources.unionByName(store.spark.createDataFrame([("archive",)], "source string")), commit)
    both = store.read(name)
    fullest = F.max_by(F.struct(*[c for c in both.columns if c not in (key, "day")]), "samples").alias("row")
    return both.groupBy(key, "day").agg(fullest).select(key, "day", "row.*")


def update_daily_usage(store: Warehouse, commit: str) -> DataFrame:
    """Bring the stored daily usage up to date and return it."""
    return update_daily(store, commit, "daily_usage", DAILY_USAGE, "resource_samples", "account_id", daily_usage)


def daily_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily usage figures of every account, stored apart from the samples so that they outlive them."""
    return update_daily_usage(work_warehouse(spark, data_dir), JOB)


def update_site_uptime(store: Warehouse, commit: str) -> DataFrame:
    """Store all outages of web sites as ``site_outages``, and return the availability of every site and month."""
    store.define("site_outages", "service_id bigint, began_at timestamp, ended_at timestamp, first_error string")
    sites = store.read("services").where("kind = 'www'").join(store.read("accounts"), "account_id")
    sites = sites.select("service_id", "account_id", "login", "name")
    checks = store.read("status_samples").where("status in ('online', 'offline')").join(sites.select("service_id"), "service_id", "left_semi")
    found = store.put("site_outages", outages(checks), commit)

    def month(column: str):
        return F.trunc(utc_date(column), "month").alias("month")

    online = F.count_if(F.col("status") == "online")
    monthly = checks.groupBy("service_id", month("ts")).agg(
        F.count("*").alias("checks"), online.alias("online_checks"), (online / F.count("*") * 100).alias("uptime_pct")
    )
    seconds = (F.unix_micros("ended_at") - F.unix_micros("began_at")) / 1_000_000
    down = found.groupBy("service_id", month("began_at")).agg(
        F.count("*").alias("outages"), F.max(seconds).alias("longest_outage_seconds")
    )
    return monthly.join(down, ["service_id", "month"], "left").join(sites, "service_id").select(
        "service_id", "account_id", "login", "name", "month", "checks", "online_checks", "uptime_pct",
        F.coalesce("outages", F.lit(0)).alias("outages"), "longest_outage_seconds",
    )


def site_uptime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly availability of every web site: share of checks online, outages and the longest one."""
    return update_site_uptime(work_warehouse(spark, data_dir), JOB)


# --- alarms ------------------------------------------------------------------


def evaluate_stored_alarms(store: Warehouse, commit: str, since: datetime = CONTINUE_SINCE) -> DataFrame:
    """Continue the stored alarms with samples newer than ``since``; updates ``alarms`` and the outbox."""
    with_further_tables(store)
    newer = store.read("resource_samples").where(F.col("ts") > ts_lit(since))
    events = update_alarms(store, read_alarms(store, without=commit), newer, store.read("accounts"), commit)
    return events.select("account_id", "alarm_type", "action", "at")


def evaluate_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and close actions of the newest samples, applied to the alarms table, with one message per opening."""
    return evaluate_stored_alarms(work_warehouse(spark, data_dir), JOB)


def alarm_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per alarm opening of the whole usage history, written to the outbox."""
    store = with_further_tables(work_warehouse(spark, data_dir))
    store.define("messages", "account_id bigint, alarm_type string, opened_at timestamp, text string")
    messages = store.put("messages", al.alarm_notifications(store.read("resource_samples"), store.read("accounts")), JOB)
    store.put("outbox", messages, JOB)
    return messages.drop(COMMIT)


# --- feeds -------------------------------------------------------------------


def _typed_feed(spark: SparkSession, data_dir: str) -> tuple[Warehouse, DataFrame]:
    """A warehouse over a data folder, and the typed units of the folder's feed in it."""
    store = with_further_tables(work_warehouse(spark, data_dir))
    return store, store.put("feed_units", fd.feed_units(Tables(spark, data_dir).feed_reports), JOB)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refused report or element with the reason, as kept in the quarantine table."""
    store, units = _typed_feed(spark, data_dir)
    return store.put("feed_rejects", units.where("reason is not null"), JOB).drop(COMMIT)


def _ingested(spark: SparkSession, data_dir: str, route: str) -> Warehouse:
    store, t = work_warehouse(spark, data_dir), Tables(spark, data_dir)
    ingest_batch(store, t.feed_reports, t.probes, t.fetched_pages, JOB, [route])
    return store


def added_usage(store: Warehouse, commit_prefix: str) -> DataFrame:
    """Resource samples of all commits with this prefix, with login and server as kept."""
    named = ing.account_ids(store.read("accounts")).select("account_id", F.col("kept_login").alias("login"), "server")
    added = store.rows("resource_samples").where(F.col(COMMIT).startswith(commit_prefix))
    return added.join(named, "account_id").select("login", "server", "ts", *RESOURCE_MEASURE_NAMES, "seq")


def added_service_samples(store: Warehouse, name: str, kind: str, commit: str) -> DataFrame:
    """Samples that a commit added for services of one kind, with login, server and service name as kept."""
    named = ing.account_ids(store.read("accounts")).select("account_id", F.col("kept_login").alias("login"), "server")
    services = store.read("services").where(F.col("kind") == kind).join(named, "account_id").select("service_id", "login", "server", "name", "db_engine")
    return store.added(name, commit).join(services, "service_id")


def ingest_resource_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the resource feed into the stored tables; the usage rows it adds."""
    return added_usage(_ingested(spark, data_dir, fd.RESOURCE_ROUTE), JOB)


def ingest_mailbox_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mailbox feed into the stored tables; the size rows it adds."""
    added = added_service_samples(_ingested(spark, data_dir, fd.MAILBOX_ROUTE), "size_samples", "mail", JOB)
    return added.select("login", "server", "name", "ts", "size_mb", "seq")


def ingest_database_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the database feed into the stored tables; the size rows it adds."""
    added = added_service_samples(_ingested(spark, data_dir, fd.DATABASE_ROUTE), "size_samples", "database", JOB)
    return added.select("login", "server", "name", "db_engine", "ts", "size_mb", "seq")


def ingest_site_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the site feed with its probes and pages into the stored tables; the status rows it adds."""
    added = added_service_samples(_ingested(spark, data_dir, fd.SITE_ROUTE), "status_samples", "www", JOB)
    return added.select("login", "server", F.col("name").alias("domain"), "ts", "status", "ping_ms", "error", "seq")


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the accounts that the feed introduces to the accounts table; all accounts, new ones marked."""
    (store, units), t = _typed_feed(spark, data_dir), Tables(spark, data_dir)
    new = store.put("accounts", ing.new_accounts(t.accounts, units), JOB).drop(COMMIT)
    return t.accounts.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))


def upsert_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the services that the four feeds introduce, and their accounts; all services, new ones marked."""
    store, t = work_warehouse(spark, data_dir), Tables(spark, data_dir)
    accounts = take_units(store, t.feed_reports, JOB).accounts
    new = store.added("services", JOB).drop(COMMIT).withColumn("is_new", F.lit(True))
    every = t.services.withColumn("is_new", F.lit(False)).unionByName(new)
    return every.join(accounts, "account_id", "left").select("service_id", "login", "server", "kind", "name", "db_engine", "is_new")


def append_new_resource_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's first sample of every new time of a stored account; the whole table afterwards."""
    (store, units), t = _typed_feed(spark, data_dir), Tables(spark, data_dir)
    store.put("resource_samples", ing.new_usage(t.resource_samples, t.accounts, units), JOB)
    return store.read("resource_samples")


def _linked(spark: SparkSession, data_dir: str) -> tuple[Tables, DataFrame]:
    """The stored tables and the links that this run added to them."""
    (store, units), t = _typed_feed(spark, data_dir), Tables(spark, data_dir)
    pairs = ing.site_links(units, t.fetched_pages, t.services, t.accounts)
    return t, store.put("service_technologies", ing.new_links(pairs, t.technologies, t.service_technologies), JOB).drop(COMMIT)


def technology_fingerprinting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect technologies on the fetched pages of stored sites and add the missing links; the links added."""
    return _linked(spark, data_dir)[1]


def link_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge detected technologies into the stored links; all links, new ones marked."""
    t, new = _linked(spark, data_dir)
    return t.service_technologies.distinct().withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
