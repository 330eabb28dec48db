"""Readers for the tables of corpus preparation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hostmetrics.session import shared_work_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a folder not used before, in the storage that all executors share."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """The same rows from shared storage: later steps start from files, not from the steps that made them."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint()
