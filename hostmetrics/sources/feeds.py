"""Raw report feeds: JSON bodies to typed rows, with the reason a unit is refused.

Each payload is parsed once into a VARIANT (``try_parse_json``); fields are
read with ``try_variant_get`` and their JSON type checked with
``schema_of_variant``, so a number sent as text is accepted while a boolean or
an object is not.  Nothing here touches stored state.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.functions.numbers import bytes_to_mb, round_to_type
from hostmetrics.functions.times import parse_report_time

# Routes the four report kinds arrive on.
RESOURCE_ROUTE = "/api/zasoby/post"
MAILBOX_ROUTE = "/api/poczta/post"
DATABASE_ROUTE = "/api/bazy/post"
SITE_ROUTE = "/api/status/post"
ROUTES = [RESOURCE_ROUTE, MAILBOX_ROUTE, DATABASE_ROUTE, SITE_ROUTE]

# Database engines, in their stored spelling.
DB_ENGINES = ["MySQL", "PostgreSQL", "MongoDB"]

# Resource report field -> (stored column, decimal places, stored type).
RESOURCE_FIELDS = [
    ("zuzycie_cpu_procent", "cpu_pct", 2, "decimal(5,2)"),
    ("zuzycie_ramu_mb", "ram_mb", 2, "decimal(10,2)"),
    ("limit_ramu_mb", "ram_limit_mb", 2, "decimal(10,2)"),
    ("zuzycie_ramu_procent", "ram_pct", 2, "decimal(5,2)"),
    ("zuzycie_dysku_mb", "disk_mb", 2, "decimal(10,2)"),
    ("limit_dysku_mb", "disk_limit_mb", 2, "decimal(10,2)"),
    ("zuzycie_dysku_procent", "disk_pct", 2, "decimal(5,2)"),
    ("zuzycie_procesow", "processes", 0, "int"),
    ("limit_procesow", "process_limit", 0, "int"),
]

_NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def json_type(v: Column, path: str) -> Column:
    """JSON type name at ``path`` ('STRING', 'BIGINT', 'OBJECT<...>', ...); NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_number(v: Column, path: str) -> Column:
    """A JSON number or numeric string at ``path`` as DECIMAL(38,18), else NULL."""
    t = json_type(v, path)
    numeric = t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")
    as_text = F.try_variant_get(v, path, "string").try_cast("decimal(38,18)")
    return F.when(numeric, F.try_variant_get(v, path, "decimal(38,18)")).when(t == "STRING", as_text)


def envelopes(feed: DataFrame) -> DataFrame:
    """Every report with its parsed body: ``v`` (VARIANT or NULL), ``is_object``,
    ``nick``, ``panel`` (strings or NULL) and ``dane_type``."""
    parsed = feed.select("seq", "received_at", "route", F.try_parse_json(F.col("payload")).alias("v"))
    return parsed.select("seq", "received_at", "route", "v", *_envelope_columns())


@lru_cache(maxsize=None)
def _envelope_columns() -> tuple[Column, ...]:
    v = F.col("v")
    return (
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)).alias("is_object"),
        json_string(v, "$.nick").alias("nick"),
        json_string(v, "$.panel").alias("panel"),
        json_type(v, "$.dane").alias("dane_type"),
    )


@lru_cache(maxsize=None)
def report_refusal() -> Column:
    """Why a whole report is refused (NULL when it is accepted), on ``envelopes`` rows.

    Column expressions are unresolved trees that any DataFrame can use, so the
    larger ones are built once per process.
    """
    dane_array = F.coalesce(F.col("dane_type").startswith("ARRAY"), F.lit(False))
    dane_object = F.coalesce(F.col("dane_type").startswith("OBJECT"), F.lit(False))
    resource_time = parse_report_time(json_string(F.col("v"), "$.dane.data_i_czas"))
    route = F.col("route")
    return (
        F.when(~route.isin(*ROUTES) | route.isNull(), F.lit("unknown route"))
        .when(F.col("v").isNull(), F.lit("payload is empty or not JSON"))
        .when(~F.col("is_object"), F.lit("payload is not a JSON object"))
        .when(F.col("nick").isNull(), F.lit("nick is missing or not a string"))
        .when(F.col("panel").isNull(), F.lit("panel is missing or not a string"))
        .when((route == RESOURCE_ROUTE) & ~dane_object, F.lit("dane is not an object"))
        .when((route != RESOURCE_ROUTE) & ~dane_array, F.lit("dane is not an array"))
        .when((route == RESOURCE_ROUTE) & resource_time.isNull(), F.lit("data_i_czas is not a valid time"))
    )


def resource_rows(feed: DataFrame) -> DataFrame:
    """Typed usage rows of every resource report plus ``reason`` (NULL when accepted).

    One projection over the feed with no join, so it also runs on a stream.
    """
    env = envelopes(feed.where(F.col("route") == RESOURCE_ROUTE))
    return env.select(
        "seq", "received_at", "nick", "panel", "is_object", report_refusal().alias("reason"), *_resource_columns()
    )


@lru_cache(maxsize=None)
def _resource_columns() -> tuple[Column, ...]:
    v = F.col("v")
    measures = [
        round_to_type(json_number(v, f"$.dane.{field}"), places, dtype).alias(col)
        for field, col, places, dtype in RESOURCE_FIELDS
    ]
    return (parse_report_time(json_string(v, "$.dane.data_i_czas")).alias("ts"), *measures)


def parse_resource_reports(feed: DataFrame) -> DataFrame:
    """One typed usage row per resource report that is a JSON object (replays included)."""
    rows = resource_rows(feed).where(F.col("is_object"))
    return rows.select("seq", "received_at", "nick", "panel", "ts", *[col for _, col, _, _ in RESOURCE_FIELDS])


def _elements(feed: DataFrame, route: str) -> DataFrame:
    env = envelopes(feed.where(F.col("route") == route)).where(F.col("is_object"))
    items = F.try_variant_get(F.col("v"), "$.dane", "array<variant>")
    return env.select("seq", "received_at", "route", "nick", "panel", F.posexplode(items).alias("item", "e")).withColumn(
        "item", F.col("item").cast("int")
    )


def parse_mailbox_reports(feed: DataFrame) -> DataFrame:
    """One typed size row per mailbox element, bytes converted to MB."""
    e = F.col("e")
    size = json_number(e, "$.rozmiar_bajty")
    return _elements(feed, MAILBOX_ROUTE).select(
        "seq", "item", "nick", "panel",
        json_string(e, "$.mail").alias("mail"),
        parse_report_time(json_string(e, "$.data")).alias("ts"),
        size.try_cast("bigint").alias("size_bytes"),
        bytes_to_mb(size).alias("size_mb"),
    )


def engine_of(raw_type: Column, raw: Column) -> tuple[Column, Column]:
    """(engine in stored spelling or NULL, whether the sent value is acceptable)."""
    canonical = None
    for name in DB_ENGINES:
        hit = F.lower(raw) == name.lower()
        canonical = F.when(hit, F.lit(name)) if canonical is None else canonical.when(hit, F.lit(name))
    absent = raw_type.isNull() | (raw_type == "VOID")
    valid = absent | ((raw_type == "STRING") & canonical.isNotNull())
    return F.when(raw_type == "STRING", canonical), valid


def parse_database_reports(feed: DataFrame) -> DataFrame:
    """One typed size row per database element; the engine is part of the identity."""
    e = F.col("e")
    engine, valid = engine_of(json_type(e, "$.rodzaj"), F.try_variant_get(e, "$.rodzaj", "string"))
    return _elements(feed, DATABASE_ROUTE).select(
        "seq", "item", "nick", "panel",
        json_string(e, "$.nazwa").alias("name"),
        engine.alias("engine"),
        valid.alias("engine_valid"),
        parse_report_time(json_string(e, "$.data")).alias("ts"),
        round_to_type(json_number(e, "$.rozmiar"), 2, "decimal(10,2)").alias("size_mb"),
    )


def parse_site_reports(feed: DataFrame) -> DataFrame:
    """One row per listed domain, stamped with the receipt time and sized in MB."""
    e = F.col("e")
    return _elements(feed, SITE_ROUTE).select(
        "seq", "item", "nick", "panel",
        json_string(e, "$.domena").alias("domain"),
        F.col("received_at").alias("ts"),
        bytes_to_mb(json_number(e, "$.rozmiar_bajty")).alias("size_mb"),
    )


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


@lru_cache(maxsize=None)
def mailbox_refusal() -> Column:
    return (
        F.when(~_nonempty(F.col("mail")), F.lit("mail is missing or empty"))
        .when(F.col("ts").isNull(), F.lit("data is not a valid time"))
        .when(F.col("size_mb").isNull(), F.lit("rozmiar_bajty is not a number in range"))
    )


@lru_cache(maxsize=None)
def database_refusal() -> Column:
    return (
        F.when(~_nonempty(F.col("name")), F.lit("nazwa is missing or empty"))
        .when(~F.col("engine_valid"), F.lit("rodzaj is not a known engine"))
        .when(F.col("ts").isNull(), F.lit("data is not a valid time"))
        .when(F.col("size_mb").isNull(), F.lit("rozmiar is not a number in range"))
    )


@lru_cache(maxsize=None)
def site_refusal() -> Column:
    return F.when(~_nonempty(F.col("domain")), F.lit("domena is missing or empty"))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Every refused unit once: whole reports (item NULL) and single elements of accepted reports."""
    env = envelopes(feed).withColumn("reason", report_refusal())
    whole = env.where(F.col("reason").isNotNull()).select(
        "seq", F.lit(None).cast("int").alias("item"), "route", "reason"
    )
    accepted = env.where(F.col("reason").isNull()).select("seq")
    parts = [
        (parse_mailbox_reports(feed), mailbox_refusal(), MAILBOX_ROUTE),
        (parse_database_reports(feed), database_refusal(), DATABASE_ROUTE),
        (parse_site_reports(feed), site_refusal(), SITE_ROUTE),
    ]
    out = whole
    for rows, refusal, route in parts:
        refused = rows.withColumn("reason", refusal).where(F.col("reason").isNotNull())
        refused = refused.join(accepted, "seq", "left_semi")
        out = out.unionByName(refused.select("seq", "item", F.lit(route).alias("route"), "reason"))
    return out


def feed_units(feed: DataFrame) -> DataFrame:
    """All reports of all four routes in typed form, each body parsed once.

    One row per resource report and per element of the others, with ``reason`` if it is refused.  A refused
    report, or one without elements, has one row with a null ``item``.  ``name`` is the mailbox, database or domain.
    """
    route, v, e = F.col("route"), F.col("v"), F.col("e")
    env = envelopes(feed).withColumn("refusal", report_refusal())
    listed = F.col("refusal").isNull() & (route != RESOURCE_ROUTE)
    items = F.when(listed, F.try_variant_get(v, "$.dane", "array<variant>"))
    rows = env.select("*", F.posexplode_outer(items).alias("item", "e"))
    engine, valid = engine_of(json_type(e, "$.rodzaj"), F.try_variant_get(e, "$.rodzaj", "string"))
    name = F.when(route == MAILBOX_ROUTE, json_string(e, "$.mail")).when(route == DATABASE_ROUTE, json_string(e, "$.nazwa"))
    sent = F.when(route == RESOURCE_ROUTE, json_string(v, "$.dane.data_i_czas")).otherwise(json_string(e, "$.data"))
    measures = _resource_columns()[1:]
    typed = rows.select(
        "seq", "received_at", "route", "nick", "panel", "item", "refusal",
        F.when(route == SITE_ROUTE, json_string(e, "$.domena")).otherwise(name).alias("name"),
        F.when(route == DATABASE_ROUTE, engine).alias("engine"),
        valid.alias("engine_valid"),
        F.when(route == SITE_ROUTE, F.col("received_at")).otherwise(parse_report_time(sent)).alias("ts"),
        F.when(route == DATABASE_ROUTE, round_to_type(json_number(e, "$.rozmiar"), 2, "decimal(10,2)"))
        .otherwise(bytes_to_mb(json_number(e, "$.rozmiar_bajty"))).alias("size_mb"),
        *measures,
    ).select("*", F.col("name").alias("mail"), F.col("name").alias("domain"))
    refused = F.when(route == MAILBOX_ROUTE, mailbox_refusal()).when(route == DATABASE_ROUTE, database_refusal()).when(route == SITE_ROUTE, site_refusal())
    reason = F.coalesce("refusal", F.when(F.col("item").isNotNull(), refused))
    return typed.select(*UNIT_COLUMNS[:7], "ts", "size_mb", *[c for _, c, _, _ in RESOURCE_FIELDS], reason.alias("reason"), "item")


UNIT_COLUMNS = ["seq", "received_at", "route", "nick", "panel", "name", "engine"]


def classify_probes(probes: DataFrame, feed: DataFrame) -> DataFrame:
    """Probe results as status samples at the report's receipt time: online with the
    latency rounded half away from zero, or offline with the first 255 characters of output."""
    p = probes.dropDuplicates(["seq", "item"])
    received = feed.select("seq", F.col("received_at").alias("ts"))
    ping = F.round(F.col("time_ms"), 0).try_cast("int")
    return p.join(received, "seq", "inner").select(
        "seq", "item", "domain", "ts",
        F.when(F.col("alive"), "online").otherwise("offline").alias("status"),
        F.when(F.col("alive"), ping).alias("ping_ms"),
        F.when(~F.col("alive"), F.substring(F.col("output"), 1, 255)).alias("error"),
    )


def server_size_samples(resource_rows: DataFrame) -> DataFrame:
    """A size sample of the account's server service (named after the panel) per resource report."""
    ok = F.col("nick").isNotNull() & F.col("panel").isNotNull() & F.col("ts").isNotNull() & F.col("disk_mb").isNotNull()
    return resource_rows.where(ok).select(
        "seq", "nick", "panel",
        F.lit("server").alias("service_kind"),
        F.col("panel").alias("service_name"),
        "ts",
        F.col("disk_mb").alias("size_mb"),
    )
