"""Session settings the library relies on."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Render and parse zoneless times as UTC.

    All stored times are UTC instants.  The operators compute calendar parts
    from epoch seconds, so results never depend on the session zone; this only
    makes displayed values and collected rows read as UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_work_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (as the cluster configures it).  Only
    a local-mode session without that setting gets a fresh local folder, which
    is then registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="hostmetrics-")
    sc.setCheckpointDir(folder)
    return folder


def run_together(*steps: Callable[[], object]) -> list:
    """Run steps that do not depend on each other at the same time, so that small jobs fill the cluster together."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]
