"""hostmetrics: hosting telemetry analytics on Spark.

Ingests resource, mailbox, database and site reports, keeps the stored
time series tidy, and answers the dashboard reports (current usage, site
status, size and resource history with gap filling and forecasts, alarms,
technology fingerprints and retention) for every account and service at once.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and the work is partitioned across the
cluster.  ``hostmetrics.plans`` composes the operators into ready-made jobs
that read a folder of Parquet tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
