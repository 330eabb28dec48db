"""Merge accounts and services that were created twice, and move their rows to the id that stays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostmetrics.sources.warehouse import Warehouse, saved, work_warehouse

#: Merged table: the column whose id may change and, with it, the key that no two rows may share.
MERGED_TABLES = {
    "accounts": ("account_id", []),
    "services": ("service_id", []),
    "service_technologies": ("service_id", ["technology"]),
    "resource_samples": ("account_id", ["ts"]),
    "size_samples": ("service_id", ["ts"]),
    "status_samples": ("service_id", ["ts"]),
    "alarms": ("account_id", ["alarm_id"]),
}

def shared_ids(rows: DataFrame, id_column: str, keys: list) -> DataFrame:
    """``old_id`` and ``kept_id``, the smallest one, for all ids that share their natural key with another id."""
    keyed = rows.select(F.col(id_column).alias("old_id"), F.struct(*keys).alias("key"))
    groups = keyed.groupBy("key").agg(F.min("old_id").alias("kept_id"), F.max("old_id").alias("last_id"))
    return keyed.join(groups.where("kept_id < last_id"), "key").select("old_id", "kept_id")


def duplicate_ids(accounts: DataFrame, services: DataFrame) -> DataFrame:
    """Ids of duplicate accounts and, with those merged, of duplicate services: ``id_column, old_id, kept_id``."""
    of_accounts = shared_ids(accounts, "account_id", [F.lower("login").alias("login"), F.col("server")])
    merged = services.join(of_accounts.withColumnRenamed("old_id", "account_id"), "account_id", "left")
    owner = F.coalesce("kept_id", "account_id").alias("owner")
    engine = [F.col("db_engine").isNull().alias("no_engine"), F.coalesce("db_engine", F.lit("")).alias("engine")]
    of_services = shared_ids(merged, "service_id", [owner, F.col("kind"), F.lower("name").alias("name"), *engine])
    return of_accounts.select(F.lit("account_id").alias("id_column"), "*").unionByName(
        of_services.select(F.lit("service_id").alias("id_column"), "*")
    )


def mark_moves(rows: DataFrame, ids: DataFrame, id_column: str, key: list[str]) -> DataFrame:
    """The rows with ``kept_id`` (null if their id is not merged) and ``stays``, false where a smaller old id has the key."""
    known = ids.where(F.col("id_column") == id_column).select(F.col("old_id").alias(id_column), "kept_id")
    joined = rows.join(known, id_column, "left")
    first = F.row_number().over(Window.partitionBy("kept_id", *key).orderBy(id_column)) == 1
    clashing = saved(joined.where("kept_id is not null").withColumn("stays", first))  # only merged ids are sorted, and once
    return joined.where("kept_id is null").withColumn("stays", F.lit(True)).unionByName(clashing)


def merge_stored_duplicates(store: Warehouse, run: str) -> DataFrame:
    """Give merged ids to the rows of the stored tables; returns rows before, moved and removed per table.

    ``merged_ids`` keeps every merged id, ``<table>_removed`` the removed rows as they were.  The ids are stored
    before any table changes, so a run that failed half-way goes on with the same ids when it is repeated.
    """
    store.load(*MERGED_TABLES)
    store.define("merged_ids", "id_column string, old_id bigint, kept_id bigint")
    ids = store.added("merged_ids", run)
    if ids.isEmpty():
        ids = store.put("merged_ids", duplicate_ids(store.read("accounts"), store.read("services")), run)
    counts = []
    for name, (id_column, key) in MERGED_TABLES.items():
        marked = mark_moves(store.rows(name), ids, id_column, key)
        changes = {id_column: F.coalesce("kept_id", id_column)}
        moved = changes[id_column] != F.col(id_column)
        if name == "services":  # a service that stays can still change its account
            owners = ids.where("id_column = 'account_id'").select(F.col("old_id").alias("account_id"), F.col("kept_id").alias("owner"))
            marked = marked.join(owners, "account_id", "left")
            changes["account_id"] = F.coalesce("owner", "account_id")
            moved = changes["account_id"] != F.col("account_id")
        marked = marked.withColumn("moved", F.col("stays") & F.coalesce(moved, F.lit(False)))
        counts.append(store.revise(name, marked, run, changes).select(F.lit(name).alias("table_name"), "rows_before", "rows_moved", "rows_removed"))
    return reduce(DataFrame.unionByName, counts)


def merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the duplicates of a data folder's tables in a new warehouse; rows before, moved and removed per table."""
    return merge_stored_duplicates(work_warehouse(spark, data_dir), "merge")
