"""Idempotent ingestion: get-or-create dimensions and first-wins appends of samples.

Natural keys decide identity: an account is (login ignoring case, server); a service is (account, kind, name ignoring
case, engine with NULLs equal).  New ids are hashes of the natural key, so reruns, replays and parallel batches agree
on them without coordination.  Rows that were created twice count as one: the smallest id stands for all.  All
functions take ``units``, the typed form of a batch of reports (``sources.feeds.feed_units``); within it the lowest
(seq, item) wins, and keys already stored are never added again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.operators.fingerprint import detect_header_technologies, detect_html_technologies
from hostmetrics.sources import feeds as fd
from hostmetrics.sources.tables import RESOURCE_MEASURE_NAMES

ACCOUNT_KEY = ["lk", "server"]
SERVICE_KEY = ["lk", "server", "kind", "ln", "engine_key"]
KINDS = {fd.RESOURCE_ROUTE: "server", fd.MAILBOX_ROUTE: "mail", fd.DATABASE_ROUTE: "database", fd.SITE_ROUTE: "www"}


def first_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` per key (one partial aggregate, skew-safe)."""
    cols = [c for c in df.columns if c not in keys]
    pick = F.min_by(F.struct(*cols), F.struct(*order))
    return df.groupBy(*keys).agg(pick.alias("_w")).select(*keys, *[F.col("_w." + c).alias(c) for c in cols])


def engine_key(engine: str) -> Column:
    return F.coalesce(engine, F.lit(""))


def account_ids(accounts: DataFrame) -> DataFrame:
    """Every stored account with its natural key, and the id and login that stand for it."""
    keyed = accounts.select("account_id", "login", F.lower("login").alias("lk"), "server")
    same = Window.partitionBy(*ACCOUNT_KEY)
    return keyed.select("*", F.min("account_id").over(same).alias("kept_account"), F.min_by("login", "account_id").over(same).alias("kept_login"))


def service_ids(services: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every stored service of a known account with its natural key and ``kept_service``, the id that stands for it."""
    owned = services.join(account_ids(accounts).select("account_id", *ACCOUNT_KEY), "account_id")
    keyed = owned.select("service_id", *ACCOUNT_KEY, "kind", F.lower("name").alias("ln"), engine_key("db_engine").alias("engine_key"), "name", "db_engine")
    return keyed.withColumn("kept_service", F.min("service_id").over(Window.partitionBy(*SERVICE_KEY)))


def kept_accounts(accounts: DataFrame) -> DataFrame:
    """Natural key, id and login as kept of every account, once."""
    return account_ids(accounts).where("account_id = kept_account").select(*ACCOUNT_KEY, "account_id", "login")


def kept_services(services: DataFrame, accounts: DataFrame) -> DataFrame:
    """Natural key, id and name as kept of every service, once."""
    return service_ids(services, accounts).where("service_id = kept_service").select(*SERVICE_KEY, "service_id", "name", "db_engine")


def new_accounts(accounts: DataFrame, units: DataFrame) -> DataFrame:
    """Accounts that reports of any kind, refused ones too, name for the first time, spelled as in the lowest seq."""
    seen = units.where("nick is not null and panel is not null").select(F.lower("nick").alias("lk"), F.col("panel").alias("server"), "seq", F.col("nick").alias("login"))
    known = accounts.select(F.lower("login").alias("lk"), "server")
    return first_wins(seen, ACCOUNT_KEY, ["seq"]).join(known, ACCOUNT_KEY, "left_anti").select(
        F.xxhash64(F.lit("account"), *ACCOUNT_KEY).alias("account_id"), "login", "server"
    )


def service_units(units: DataFrame, routes: Sequence[str] = fd.ROUTES) -> DataFrame:
    """The accepted units of the given routes with the natural key of their service, and its size if they tell it."""
    route = F.col("route")
    of_server = route == fd.RESOURCE_ROUTE
    kind = F.create_map(*[F.lit(part) for pair in KINDS.items() for part in pair])[route]
    name = F.when(of_server, F.col("panel")).otherwise(F.col("name"))
    accepted = units.where(route.isin(*routes) & F.col("reason").isNull() & (of_server | F.col("item").isNotNull()))
    return accepted.select(
        F.lower("nick").alias("lk"), F.col("panel").alias("server"), kind.alias("kind"), F.lower(name).alias("ln"), engine_key("engine").alias("engine_key"),
        name.alias("name"), F.col("engine").alias("db_engine"), "seq", F.coalesce("item", F.lit(0)).alias("item"), "ts",
        F.when(of_server, F.col("disk_mb")).otherwise(F.col("size_mb")).alias("size_mb"), *RESOURCE_MEASURE_NAMES,
    )


def new_services(services: DataFrame, accounts: DataFrame, found: DataFrame) -> DataFrame:
    """Services among ``found`` (from ``service_units``) not stored yet; ``accounts`` already has all their accounts."""
    firsts = first_wins(found.select(*SERVICE_KEY, "name", "db_engine", "seq", "item"), SERVICE_KEY, ["seq", "item"])
    known = service_ids(services, accounts).select(*SERVICE_KEY)
    return firsts.join(known, SERVICE_KEY, "left_anti").join(kept_accounts(accounts), ACCOUNT_KEY).select(
        F.xxhash64(F.lit("service"), *SERVICE_KEY).alias("service_id"), "account_id", "name", "kind", "db_engine"
    )


def _new_rows(found: DataFrame, stored: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """The first row per id and time that is not among the stored samples; ``ids`` maps each id to the one that stands for it."""
    keys = stored.select(id_column, "ts").join(ids, id_column).select(F.col("kept").alias(id_column), "ts")
    return first_wins(found, [id_column, "ts"], ["seq", "item"]).join(keys, [id_column, "ts"], "left_anti")


def new_usage(samples: DataFrame, accounts: DataFrame, units: DataFrame) -> DataFrame:
    """Resource samples that accepted reports add to the stored ones: the first report per account and time."""
    found = service_units(units, [fd.RESOURCE_ROUTE]).join(kept_accounts(accounts), ACCOUNT_KEY)
    found = found.select("account_id", "ts", *RESOURCE_MEASURE_NAMES, "seq", "item")
    return _new_rows(found, samples, account_ids(accounts).select("account_id", F.col("kept_account").alias("kept")), "account_id").drop("item")


def new_sizes(samples: DataFrame, services: DataFrame, accounts: DataFrame, found: DataFrame) -> DataFrame:
    """Size samples that ``found`` (from ``service_units``) adds to the stored ones."""
    sized = found.where("size_mb is not null").select(*SERVICE_KEY, "ts", "size_mb", "seq", "item")
    sized = sized.join(kept_services(services, accounts).select(*SERVICE_KEY, "service_id"), SERVICE_KEY).drop(*SERVICE_KEY)
    return _new_rows(sized, samples, service_ids(services, accounts).select("service_id", F.col("kept_service").alias("kept")), "service_id").drop("item")


def new_statuses(samples: DataFrame, services: DataFrame, accounts: DataFrame, units: DataFrame, probes: DataFrame) -> DataFrame:
    """Status samples that the probes of accepted site reports add to the stored ones."""
    sites = service_units(units, [fd.SITE_ROUTE]).select(*SERVICE_KEY, "ts", "seq", "item")
    checks = fd.classify_probes(probes, units.select("seq", "received_at").distinct()).select("seq", "item", "status", "ping_ms", "error")
    checked = sites.join(checks, ["seq", "item"]).join(kept_services(services, accounts).select(*SERVICE_KEY, "service_id"), SERVICE_KEY).drop(*SERVICE_KEY)
    return _new_rows(checked, samples, service_ids(services, accounts).select("service_id", F.col("kept_service").alias("kept")), "service_id").drop("item")


def site_links(units: DataFrame, pages: DataFrame, services: DataFrame, accounts: DataFrame) -> DataFrame:
    """(service_id, technology) pairs detected on pages of known sites, before any catalog filter.

    A site stored under several ids gets its links for each of them.
    """
    sent = units.where((F.col("route") == fd.SITE_ROUTE) & F.col("nick").isNotNull() & F.col("panel").isNotNull())
    owners = sent.select("seq", F.lower("nick").alias("lk"), F.col("panel").alias("server")).distinct()
    found = detect_html_technologies(pages).unionByName(detect_header_technologies(pages))
    domains = pages.select("seq", "item", F.lower("domain").alias("ln")).dropDuplicates(["seq", "item"])
    sites = service_ids(services.where("kind = 'www'"), accounts).select("lk", "server", "ln", "service_id")
    return found.join(domains, ["seq", "item"]).join(owners, "seq").join(sites, ["lk", "server", "ln"]).select("service_id", "technology").distinct()


def new_links(pairs: DataFrame, catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Detected pairs whose technology is in the catalog and which are not linked yet."""
    return pairs.join(catalog, "technology", "left_semi").join(links, ["service_id", "technology"], "left_anti").select("service_id", "technology")
