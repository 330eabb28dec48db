"""Apply a batch of raw reports to the stored tables.

The reports are parsed once into ``feed_units``; accounts, services, samples, links, rejects and alarms are all derived
from there.  State is read without this commit's own rows and every output is written as this commit, so a batch that is
repeated after a failure leaves the same tables as one that ran once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.times import utc_date
from hostmetrics.operators import alarms as al
from hostmetrics.operators import ingest as ing
from hostmetrics.operators.latest import latest_per_key
from hostmetrics.session import run_together
from hostmetrics.sources import feeds as fd
from hostmetrics.sources.tables import RESOURCE_MEASURE_NAMES, SCHEMAS
from hostmetrics.sources.warehouse import COMMIT, Warehouse

MEASURES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["resource_samples"] if f.name in RESOURCE_MEASURE_NAMES)
INGESTED_TABLES = ["accounts", "services", "service_technologies", "resource_samples", "size_samples", "status_samples"]
#: Further tables: what they hold beside their commit.
FURTHER_TABLES = {
    "feed_units": "seq bigint, received_at timestamp, route string, nick string, panel string, name string, engine string, ts timestamp, "
    f"size_mb decimal(10,2), {MEASURES}, reason string, item int",
    "feed_rejects": "seq bigint, item int, route string, reason string",
    "alarm_log": "account_id bigint, alarm_type string, action string, at timestamp, login string, server string, text string",
    "latest_usage": f"account_id bigint, ts timestamp, {MEASURES}",
    "latest_site_status": "service_id bigint, ts timestamp, status string, ping_ms int, error string",
}
#: Entry of the alarm log for the newest sample of an account that was taken.
TAKEN = "taken"


def with_further_tables(store: Warehouse) -> Warehouse:
    for name, columns in FURTHER_TABLES.items():
        store.define(name, columns)
    store.define("outbox", "text string", form="json")
    return store


@dataclass(frozen=True)
class Batch:
    """What a batch says and names: its typed units, the ``days`` and ``seqs`` they span, and the dimensions with its new rows."""

    commit: str
    units: DataFrame
    found: DataFrame
    days: list[date]
    seqs: tuple[int, int]
    accounts: DataFrame
    services: DataFrame


def take_units(store: Warehouse, feed: DataFrame, commit: str, routes: Sequence[str] = fd.ROUTES) -> Batch:
    """Parse a batch, set refused units aside, and add the accounts and services that it names for the first time."""
    with_further_tables(store)
    units = store.put("feed_units", fd.feed_units(feed), commit)
    low, high, days = units.agg(F.coalesce(F.min("seq"), F.lit(0)), F.coalesce(F.max("seq"), F.lit(0)), F.collect_set(F.when(F.col("reason").isNull(), utc_date("ts")))).first()
    route = F.col("route")
    store.put("feed_rejects", units.where(F.col("reason").isNotNull() & (route.isin(*routes) | ~route.isin(*fd.ROUTES))), commit)
    store.put("accounts", ing.new_accounts(store.read("accounts", without=commit), units), commit)
    accounts, found = store.read("accounts"), ing.service_units(units, routes)
    store.put("services", ing.new_services(store.read("services", without=commit), accounts, found), commit)
    return Batch(commit, units, found, list(days), (low, high), accounts, store.read("services"))


def ingest_batch(store: Warehouse, feed: DataFrame, probes: DataFrame, pages: DataFrame, commit: str, routes: Sequence[str] = fd.ROUTES) -> None:
    """Take the accepted reports of ``routes`` into the stored tables; refused ones go to ``feed_rejects``.

    ``probes`` and ``pages`` may hold those of other batches.  Messages of alarms that open go to ``outbox``.
    """
    b = take_units(store, feed, commit, routes)

    def sizes() -> None:
        store.put("size_samples", ing.new_sizes(store.read("size_samples", commit, b.days), b.services, b.accounts, b.found), commit)

    def usage() -> None:
        added = store.put("resource_samples", ing.new_usage(store.read("resource_samples", commit, b.days), b.accounts, b.units), commit)
        alarms = under_kept_accounts(read_alarms(store, without=commit), b.accounts)
        in_order = al.in_time_order(added, newest_taken(store, commit), bucket=(b.seqs[1] - b.seqs[0]) // 1000 + 1)
        update_alarms(store, alarms, in_order, b.accounts, commit)

    def statuses() -> None:
        checks = probes.where(F.col("seq").between(*b.seqs))
        store.put("status_samples", ing.new_statuses(store.read("status_samples", commit, b.days), b.services, b.accounts, b.units, checks), commit)

    def links() -> None:
        pairs = ing.site_links(b.units, pages.where(F.col("seq").between(*b.seqs)), b.services, b.accounts)
        store.put("service_technologies", ing.new_links(pairs, store.read("technologies"), store.read("service_technologies", commit)), commit)

    steps = [sizes] + [usage] * (fd.RESOURCE_ROUTE in routes) + [statuses, links] * (fd.SITE_ROUTE in routes)
    run_together(*steps)


def read_alarms(store: Warehouse, without: str | None = None) -> DataFrame:
    """The alarms table: openings and closings are written as rows of their own, of which the last counts."""
    return al.newest_alarms(store.read("alarms", without))


def newest_taken(store: Warehouse, without: str) -> DataFrame:
    """Time of the newest sample that changed or confirmed the alarms of each account in earlier batches."""
    log = store.read("alarm_log", without).where(F.col("action") == TAKEN)
    return log.groupBy("account_id").agg(F.max("at").alias("last_ts"))


def under_kept_accounts(alarms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Alarms under the id that stands for their account, where it was created twice."""
    ids = ing.account_ids(accounts).select("account_id", "kept_account")
    return alarms.join(ids, "account_id", "left").select(
        "alarm_id", F.coalesce("kept_account", "account_id").alias("account_id"), "alarm_type", "active", "opened_at", "closed_at"
    )


def update_alarms(store: Warehouse, alarms: DataFrame, samples: DataFrame, accounts: DataFrame, commit: str) -> DataFrame:
    """Open and close alarms by samples in time order; returns the events of this commit.

    Events go to the alarm log, their effect to the alarms table, and one message per opening to the outbox.
    """
    named = ing.account_ids(accounts).select("account_id", F.col("kept_login").alias("login"), "server")
    actions = al.continue_alarms(alarms, samples, keep=al.READING).join(named, "account_id", "left")
    text = F.when((F.col("action") == "open") & F.col("login").isNotNull(), al.notification_text())
    actions = actions.select("account_id", "alarm_type", "action", "at", "login", "server", text.alias("text"))
    taken = samples.groupBy("account_id").agg(F.max("ts").alias("at")).withColumn("action", F.lit(TAKEN))
    events = store.put("alarm_log", actions.unionByName(taken, allowMissingColumns=True), commit).where(F.col("action") != TAKEN)
    store.put("alarms", al.alarm_changes(alarms, events), commit)
    store.put("outbox", events.where("text is not null"), commit)
    return events


def start_latest(store: Warehouse) -> None:
    """Fill the tables of latest states from the stored samples, once."""
    with_further_tables(store)
    accounts = store.read("accounts")
    if store.rows("latest_usage").isEmpty():
        ids = ing.account_ids(accounts).select("account_id", "kept_account")
        samples = store.read("resource_samples").join(ids, "account_id").withColumn("account_id", F.col("kept_account")).drop("kept_account")
        store.put("latest_usage", latest_per_key(samples, ["account_id"], ["ts"]), "start")
    if store.rows("latest_site_status").isEmpty():
        ids = ing.service_ids(store.read("services").where("kind = 'www'"), accounts).select("service_id", "kept_service")
        samples = store.read("status_samples").join(ids, "service_id").withColumn("service_id", F.col("kept_service")).drop("kept_service")
        store.put("latest_site_status", latest_per_key(samples, ["service_id"], ["ts"]), "start")


def update_latest(store: Warehouse, commit: str) -> None:
    """Write the accounts and sites whose latest state this commit's samples changed, and no others."""
    for name, samples, key in (("latest_usage", "resource_samples", "account_id"), ("latest_site_status", "status_samples", "service_id")):
        newest = latest_per_key(store.added(samples, commit).drop("seq", "period", COMMIT), [key], ["ts"])
        known = store.read(name, without=commit).join(newest.select(key), key, "left_semi").groupBy(key).agg(F.max("ts").alias("known"))
        store.put(name, newest.join(known, key, "left").where("known is null or ts > known").drop("known"), commit)


def rows_added(store: Warehouse, commit_prefix: str) -> DataFrame:
    """Rows that each stored table gained from commits whose id starts with ``commit_prefix``."""
    counts = [
        store.rows(name).where(F.col(COMMIT).startswith(commit_prefix)).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_added"))
        for name in INGESTED_TABLES
    ]
    first, *others = counts
    for other in others:
        first = first.unionByName(other)
    return first
