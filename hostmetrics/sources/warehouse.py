"""Stored tables as Spark catalogue tables that jobs append to and rewrite in part.

Every table is partitioned by the commit (a batch or a job run) that wrote its rows; tables of samples also by the
period, a day or a month, that the samples fall in.  All writes replace whole partitions.  A commit that is
repeated after a failure therefore takes the place of its first attempt, and a rewrite touches only periods that change.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone
from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostmetrics.functions.times import utc_date
from hostmetrics.session import shared_work_dir
from hostmetrics.sources.tables import SCHEMAS, read_table

COMMIT, PERIOD = "commit", "period"
SAMPLES = ("resource_samples", "size_samples", "status_samples")
#: Commit of the rows that came from files.
LOADED = "load"


class Warehouse:
    """A database of stored tables in a shared folder.

    ``archive`` is a folder with Parquet tables of earlier rows, which are read along and never change; ``load`` takes a
    table over from there, so that it can be rewritten.  ``period`` is ``day`` for tables that gain
    gigabytes a day, ``month`` for small ones.  Any session that opens the same folder finds the same tables.
    """

    def __init__(self, spark: SparkSession, location: str, archive: str | None = None, period: str = "day"):
        self.spark, self.location, self.archive, self.period = spark, location.rstrip("/"), archive, period
        self.database = "hostmetrics_" + md5(self.location.encode()).hexdigest()[:16]
        self.archived = set(SCHEMAS) if archive else set()
        self.schemas: dict[str, str] = {name: _columns(schema) for name, schema in SCHEMAS.items()}
        for name in SAMPLES:
            self.schemas[name] += ", seq bigint"  # the report that brought the row
        self.partitions = dict.fromkeys(SAMPLES, f"{PERIOD} date, {COMMIT} string")
        self.formats: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")
        self.define("loaded_tables", "name string")
        if archive:
            self.archived -= {row.name for row in self.read("loaded_tables").collect()}

    def _table(self, name: str) -> str:
        table = f"{self.database}.{name}"
        if not self.spark.catalog.tableExists(table):
            parts = self.partitions.get(name, f"{COMMIT} string")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({self.schemas[name]}, {parts}) USING {self.formats.get(name, 'parquet')} "
                f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(_names(parts))}) "
                f"LOCATION '{self.location}/{name}'"
            )
        return table

    def _period(self, day) -> object:
        return F.trunc(day, "month") if self.period == "month" else day

    def define(self, name: str, columns: str, partitions: str | None = None, form: str = "parquet") -> None:
        """Declare a further table; without ``partitions`` it is partitioned by commit."""
        self.schemas[name], self.formats[name] = columns, form
        if partitions:
            self.partitions[name] = partitions

    def rows(self, name: str) -> DataFrame:
        """The table's own rows with all columns, those of the partitions included."""
        return self.spark.table(self._table(name))

    def added(self, name: str, commit: str) -> DataFrame:
        """Rows that one commit wrote."""
        return self.rows(name).where(F.col(COMMIT) == commit)

    def read(self, name: str, without: str | None = None, days: Sequence[date] | None = None) -> DataFrame:
        """The whole table, without the rows of one commit if it is named.

        With ``days``, a table of samples gives at least the rows of these days: partitions and row groups
        without any of them are not read.
        """
        own = self.rows(name)
        if without is not None:
            own = own.where(F.col(COMMIT) != without)
        columns = SCHEMAS[name].fieldNames() if name in SCHEMAS else [c for c in own.columns if c != COMMIT]
        if days is not None and name in SAMPLES:
            own = own.where(F.col(PERIOD).isin(sorted({d.replace(day=1) if self.period == "month" else d for d in days})))
        if name not in self.archived:
            return own.select(columns)
        own = own.where(F.col(COMMIT) != LOADED)  # of a load that broke off
        old = read_table(self.spark, self.archive, name)
        if days is not None and name in SAMPLES:
            begin, end = min(days, default=date(1970, 1, 1)), max(days, default=date(1970, 1, 1)) + timedelta(1)
            old = old.where(F.col("ts").between(_midnight(begin), _midnight(end)))
        return old.select(columns).unionByName(own.select(columns))

    def put(self, name: str, df: DataFrame, commit: str) -> DataFrame:
        """Write rows as a commit; an earlier attempt of it is replaced.  Returns the stored rows."""
        if name in SAMPLES:
            df = df.withColumn(PERIOD, self._period(utc_date("ts")))
            df = df if "seq" in df.columns else df.withColumn("seq", F.lit(None).cast("long"))
        self.overwrite(name, df.withColumn(COMMIT, F.lit(commit)))
        return self.added(name, commit)

    def overwrite(self, name: str, rows: DataFrame) -> None:
        """Replace all partitions that occur in ``rows``, which have the columns of :meth:`rows`; others stay."""
        table = self._table(name)
        if PERIOD in rows.columns:
            rows = rows.hint("rebalance", PERIOD)  # few files a period; a large one goes to several tasks
        rows.select(self.spark.table(table).columns).write.insertInto(table, overwrite=True)

    def revise(self, name: str, marked: DataFrame, run: str, changes: dict[str, Column] | None = None) -> DataFrame:
        """Drop and change rows of a table, writing only the partitions that hold such rows.

        ``marked`` has the table's :meth:`rows` with ``stays`` and, if ``changes`` gives new values for columns, ``moved``
        for the rows that these alter.  Dropped rows are kept as they were in ``<name>_removed``, under this run.  A run that
        broke off is repeated by calling it again.  Returns ``rows_before``, ``rows_moved`` and ``rows_removed``.
        """
        keys = _names(self.partitions.get(name, f"{COMMIT} string"))
        moved = F.count_if("moved") if "moved" in marked.columns else F.lit(0).cast("long")
        counts = marked.groupBy(*keys).agg(F.count("*").alias("rows_before"), moved.alias("rows_moved"), F.count_if(~F.col("stays")).alias("rows_removed"))
        counts = saved(counts)
        touched = counts.where("rows_moved + rows_removed > 0").collect()  # one row per period and commit
        if touched:
            within = F.struct(*keys).isin([F.struct(*[F.lit(row[key]) for key in keys]) for row in touched])
            for key in keys:  # each on its own, too, as only such filters reach the folders
                within = within & F.col(key).isin(sorted({row[key] for row in touched}))
            marked = marked.where(within)
            removed = f"{name}_removed"
            self.define(removed, self.schemas[name], ", ".join([self.partitions.get(name, f"{COMMIT} string"), "run string"]))
            self.overwrite(removed, marked.where("not stays").withColumn("run", F.lit(run)))
            self.overwrite(name, marked.where("stays").withColumns(changes or {}))
            for row in touched:
                if row.rows_removed == row.rows_before:
                    self._clear(name, {key: row[key] for key in keys})
        return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_before", "rows_moved", "rows_removed")])

    def _clear(self, name: str, partition: dict[str, object]) -> None:
        """Empty one partition, as a write of rows only replaces partitions that it has rows for."""
        table = self._table(name)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.spark.table(table).schema if f.name not in partition)
        where = ", ".join(f"{key} = '{value}'" for key, value in partition.items())
        self.spark.sql(f"INSERT OVERWRITE {table} PARTITION ({where}) SELECT {nothing} WHERE false")

    def load(self, *names: str) -> None:
        """Take tables over from the archive."""
        for name in names:
            if name in self.archived:
                self.put(name, read_table(self.spark, self.archive, name), LOADED)
                self.put("loaded_tables", self.spark.createDataFrame([(name,)], "name string"), name)
                self.archived.remove(name)


def _names(columns: str) -> list[str]:
    return [column.split()[0] for column in columns.split(", ")]


def _columns(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)


def _midnight(day: date):
    return F.lit(datetime.combine(day, time(), timezone.utc))


def saved(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared work folder so that no later use computes them again."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint()


def work_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A new warehouse in the shared work folder over the tables of a data folder, which stay as they are."""
    return Warehouse(spark, f"{shared_work_dir(spark)}/tables-{uuid.uuid4().hex}", archive=data_dir, period="month")
