"""Stored table schemas and the Parquet reader.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Every read passes an explicit schema, so no file footers are sampled for
inference and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from hostmetrics.session import use_utc

PCT = DecimalType(5, 2)
MB = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RESOURCE_MEASURES = [
    ("cpu_pct", PCT),
    ("ram_mb", MB),
    ("ram_limit_mb", MB),
    ("ram_pct", PCT),
    ("disk_mb", MB),
    ("disk_limit_mb", MB),
    ("disk_pct", PCT),
    ("processes", IntegerType()),
    ("process_limit", IntegerType()),
]
RESOURCE_MEASURE_NAMES = [name for name, _ in RESOURCE_MEASURES]

SCHEMAS: dict[str, StructType] = {
    "accounts": _schema(("account_id", LongType()), ("login", StringType()), ("server", StringType())),
    "services": _schema(
        ("service_id", LongType()),
        ("account_id", LongType()),
        ("name", StringType()),
        ("kind", StringType()),
        ("db_engine", StringType()),
    ),
    "technologies": _schema(("technology", StringType())),
    "service_technologies": _schema(("service_id", LongType()), ("technology", StringType())),
    "resource_samples": _schema(("account_id", LongType()), ("ts", TimestampType()), *RESOURCE_MEASURES),
    "size_samples": _schema(("service_id", LongType()), ("ts", TimestampType()), ("size_mb", MB)),
    "status_samples": _schema(
        ("service_id", LongType()),
        ("ts", TimestampType()),
        ("status", StringType()),
        ("ping_ms", IntegerType()),
        ("error", StringType()),
    ),
    "alarms": _schema(
        ("alarm_id", LongType()),
        ("account_id", LongType()),
        ("alarm_type", StringType()),
        ("active", BooleanType()),
        ("opened_at", TimestampType()),
        ("closed_at", TimestampType()),
    ),
    "store_sizes": _schema(("ts", TimestampType()), ("size_mb", MB)),
    "feed_reports": _schema(
        ("seq", LongType()), ("received_at", TimestampType()), ("route", StringType()), ("payload", StringType())
    ),
    "probes": _schema(
        ("seq", LongType()),
        ("item", IntegerType()),
        ("domain", StringType()),
        ("alive", BooleanType()),
        ("time_ms", DoubleType()),
        ("output", StringType()),
    ),
    "fetched_pages": _schema(
        ("seq", LongType()),
        ("item", IntegerType()),
        ("domain", StringType()),
        ("http_status", IntegerType()),
        ("server", StringType()),
        ("x_powered_by", StringType()),
        ("html", StringType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to stream a table from, and the file name to look for there if the table is a single file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(data_dir, name), None
    return data_dir, f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Accessor for the tables of one data folder: ``Tables(spark, d).size_samples``.

    Each table is read once per accessor, so every use within a job shares
    one scan relation (one file listing, and identical subplans that Spark
    can reuse).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]


def write_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a report: Parquet for further processing, JSON rows for an API or a browser."""
    if fmt not in ("parquet", "json"):
        raise ValueError("fmt must be 'parquet' or 'json'")
    df.write.mode(mode).format(fmt).save(path)


def select_series(df: DataFrame, columns: list[str] | None = None, **equals: object) -> DataFrame:
    """Equality filters (``account_id=5, kind="www"``) and an optional projection.

    ``None`` values do not filter, so optional report arguments pass straight through.
    """
    for name, value in equals.items():
        if value is not None:
            df = df.where(F.col(name) == F.lit(value))
    return df.select(*columns) if columns else df


class SeriesTables(Tables):
    """The tables of a data folder with the rows of one account alone.

    ``services`` limits them further to some of its services, an account's own number of which it lists.  The ids are
    plain comparisons on every table, so they reach the scans below any window or gap filling.
    """

    def __init__(self, spark: SparkSession, data_dir: str, account_id: int, services: list[int] | None = None):
        super().__init__(spark, data_dir)
        self.account_id = account_id
        if services is None:
            services = [row.service_id for row in self._of_account("services").select("service_id").collect()]
        self.service_ids = services

    def _of_account(self, name: str) -> DataFrame:
        return select_series(read_table(self.spark, self.data_dir, name), account_id=self.account_id)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        columns = SCHEMAS[name].fieldNames()
        rows = self._of_account(name) if "account_id" in columns else read_table(self.spark, self.data_dir, name)
        return rows.where(F.col("service_id").isin(self.service_ids)) if "service_id" in columns else rows
