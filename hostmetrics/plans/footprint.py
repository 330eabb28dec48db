"""Size of the monitoring store itself, measured from its files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.functions.numbers import bytes_to_mb
from hostmetrics.functions.times import ts_lit
from hostmetrics.sources.warehouse import Warehouse, work_warehouse


def measure_footprint(spark: SparkSession, folders: list[str], at: datetime | None = None) -> DataFrame:
    """Total size of the Parquet files under the folders as one store-size sample: ``ts``, ``size_mb``.

    Lists files with the ``binaryFile`` source and reads only their lengths, never their content.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    ts = ts_lit(at) if at is not None else F.date_trunc("second", F.current_timestamp())
    return reader.load(folders).select("length").agg(ts.alias("ts"), bytes_to_mb(F.coalesce(F.sum("length"), F.lit(0))).alias("size_mb"))


def record_footprint(store: Warehouse, run: str, at: datetime | None = None) -> DataFrame:
    """Measure a warehouse and its archive, and append the sample to ``store_sizes``; returns that table."""
    folders = [store.location] + ([store.archive] if store.archive else [])
    store.put("store_sizes", measure_footprint(store.spark, folders, at), run)
    return store.read("store_sizes")


def store_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the monitoring store so far, with the present size of its files as the newest sample."""
    return record_footprint(work_warehouse(spark, data_dir), "footprint")
