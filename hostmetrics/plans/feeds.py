"""Reports parsed and validated without touching stored state, and technologies found on fetched pages.

``hostmetrics.plans.stored`` has the jobs that take reports into the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostmetrics.operators import fingerprint as fp
from hostmetrics.sources import feeds as fd
from hostmetrics.sources.tables import Tables


def parse_resource_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed usage rows, one per resource report that is a JSON object."""
    return fd.parse_resource_reports(Tables(spark, data_dir).feed_reports)


def parse_mailbox_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed mailbox size rows, one per element."""
    return fd.parse_mailbox_reports(Tables(spark, data_dir).feed_reports)


def parse_database_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed database size rows, one per element, with the engine."""
    return fd.parse_database_reports(Tables(spark, data_dir).feed_reports)


def parse_site_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed domain, stamped with the receipt time."""
    return fd.parse_site_reports(Tables(spark, data_dir).feed_reports)


def classify_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe results as online/offline status samples."""
    t = Tables(spark, data_dir)
    return fd.classify_probes(t.probes, t.feed_reports)


def server_size_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server-service size samples derived from resource reports."""
    return fd.server_size_samples(fd.parse_resource_reports(Tables(spark, data_dir).feed_reports))


def detect_html_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technologies revealed by page bodies."""
    return fp.detect_html_technologies(Tables(spark, data_dir).fetched_pages)


def detect_header_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technologies revealed by response headers."""
    return fp.detect_header_technologies(Tables(spark, data_dir).fetched_pages)


def detect_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted set of detected technologies per fetched page."""
    return fp.detect_technologies(Tables(spark, data_dir).fetched_pages)


DETECT_HEADER_TECHNOLOGIES_SQL = """
WITH p AS (SELECT DISTINCT ON (seq, item) * FROM fetched_pages WHERE http_status BETWEEN 200 AND 299)
SELECT seq, item, 'PHP' AS technology FROM p WHERE strpos(lower(x_powered_by), 'php') > 0
UNION ALL SELECT seq, item, 'Express.js' FROM p WHERE strpos(lower(x_powered_by), 'express') > 0
UNION ALL SELECT seq, item, 'Nginx' FROM p WHERE strpos(lower(server), 'nginx') > 0
UNION ALL SELECT seq, item, 'Apache' FROM p WHERE strpos(lower(server), 'apache') > 0
"""

CLASSIFY_PROBES_SQL = """
WITH p AS (SELECT DISTINCT ON (seq, item) * FROM probes)
SELECT p.seq, p.item, p.domain, f.received_at AS ts,
  CASE WHEN p.alive THEN 'online' ELSE 'offline' END AS status,
  CASE WHEN p.alive THEN CAST(round(CAST(p.time_ms AS DECIMAL(38,6)), 0) AS INTEGER) END AS ping_ms,
  CASE WHEN NOT p.alive THEN substring(p.output, 1, 255) END AS error
FROM p JOIN feed_reports f ON f.seq = p.seq
"""
