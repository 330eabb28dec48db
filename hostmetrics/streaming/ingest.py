"""Continuous ingestion of the report feeds into the stored tables.

The feed is a file stream: new Parquet files of raw reports in a landing folder.  Every micro-batch runs the batch
ingest with the batch id as its commit, so a batch repeated after a failure replaces its partial output, and the tables end
up as if it ran once.  The checkpoint records which files were taken; a later run with the same folder goes on
from there.  There is no watermark: samples are accepted however late they arrive, as the stored tables
themselves say what is known.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostmetrics.operators import ingest as ing
from hostmetrics.operators.latest import latest_per_key
from hostmetrics.plans.ingestion import TAKEN, ingest_batch, rows_added, start_latest, update_latest
from hostmetrics.plans.stored import added_usage
from hostmetrics.session import shared_work_dir
from hostmetrics.sources import feeds as fd
from hostmetrics.sources.tables import RESOURCE_MEASURE_NAMES, SCHEMAS, read_table, stream_source
from hostmetrics.sources.warehouse import COMMIT, Warehouse

# Files of a stored feed table taken into one micro-batch: each batch reads the stored keys once.
FILES_PER_BATCH = 1000
STREAM_PREFIX = "stream-"


def feed_stream(spark: SparkSession, landing: str, name_filter: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Raw reports as a stream of Parquet files, oldest files first, with an explicit schema."""
    reader = spark.readStream.schema(SCHEMAS["feed_reports"]).option("maxFilesPerTrigger", files_per_batch)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(landing)


def ingest_stream(
    store: Warehouse, feed: DataFrame, probes: DataFrame, pages: DataFrame, checkpoint: str, routes: Sequence[str] = fd.ROUTES
) -> StreamingQuery:
    """Start ingestion of a stream of raw reports; it stops once the files present at the start are taken."""
    start_latest(store)

    def each(batch: DataFrame, batch_id: int) -> None:
        commit = f"{STREAM_PREFIX}{batch_id:010d}"
        ingest_batch(store, batch, probes, pages, commit, routes)
        update_latest(store, commit)

    return feed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_feed_stream(spark: SparkSession, data_dir: str, folder: str | None = None, routes: Sequence[str] = fd.ROUTES) -> Warehouse:
    """Stream the report feed of ``data_dir`` into a warehouse over its tables, and wait.

    ``folder`` holds the warehouse and the checkpoint; naming it again takes only reports that arrived since.
    """
    folder = folder or f"{shared_work_dir(spark)}/stream-{uuid.uuid4().hex[:12]}"
    store = Warehouse(spark, f"{folder}/tables", archive=data_dir, period="month")
    feed = feed_stream(spark, *stream_source(spark, data_dir, "feed_reports"), FILES_PER_BATCH)
    probes, pages = read_table(spark, data_dir, "probes"), read_table(spark, data_dir, "fetched_pages")
    ingest_stream(store, feed, probes, pages, f"{folder}/checkpoint", routes).awaitTermination()
    return store


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the streamed feed added to each stored table."""
    return rows_added(run_feed_stream(spark, data_dir), STREAM_PREFIX)


def stream_append_new_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource samples the streamed feed appended: first arrival per account and time."""
    store = run_feed_stream(spark, data_dir, routes=[fd.RESOURCE_ROUTE])
    return added_usage(store, STREAM_PREFIX).select("login", "server", "ts", "seq")


def latest_usage(store: Warehouse) -> DataFrame:
    """Every account's current usage, from the table that ingestion keeps fresh."""
    named = ing.account_ids(store.read("accounts")).select("account_id", F.col("kept_login").alias("login"), "server")
    newest = latest_per_key(store.read("latest_usage"), ["account_id"], ["ts"])
    return newest.join(named, "account_id").select("login", "server", "ts", *RESOURCE_MEASURE_NAMES)


def stream_latest_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's current usage after streaming the feed over the stored samples."""
    return latest_usage(run_feed_stream(spark, data_dir, routes=[fd.RESOURCE_ROUTE]))


def latest_site_status(store: Warehouse) -> DataFrame:
    """Every site's latest status, from the table that ingestion keeps fresh."""
    named = ing.account_ids(store.read("accounts")).select("account_id", F.col("kept_login").alias("login"), "server")
    sites = store.read("services").join(named, "account_id").select("service_id", "login", "server", F.col("name").alias("domain"))
    newest = latest_per_key(store.read("latest_site_status"), ["service_id"], ["ts"])
    return newest.join(sites, "service_id").select("login", "server", "domain", "ts", "status", "ping_ms", "error")


def stream_latest_site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site's latest status after streaming the site feed and its probes."""
    return latest_site_status(run_feed_stream(spark, data_dir, routes=[fd.SITE_ROUTE]))


def alarm_events(store: Warehouse) -> DataFrame:
    """All openings and closings of alarms by streamed samples, openings with their message."""
    log = store.rows("alarm_log").where(F.col(COMMIT).startswith(STREAM_PREFIX) & (F.col("action") != TAKEN))
    return log.select("login", "server", "alarm_type", "action", "at", "text")


def stream_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and close events of the streamed usage reports, per account and alarm type, in order of arrival."""
    return alarm_events(run_feed_stream(spark, data_dir, routes=[fd.RESOURCE_ROUTE])).drop("text")


def stream_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chat message per alarm opening in the streamed usage reports, as written to the outbox."""
    events = alarm_events(run_feed_stream(spark, data_dir, routes=[fd.RESOURCE_ROUTE])).where("action = 'open'")
    return events.select("login", "server", "alarm_type", F.col("at").alias("opened_at"), "text")
