"""The statistics store: Parquet tables partitioned by ``year_month``.

Tables:

* ``calendar``: series keys, year, month, year_month, days_in_month, stored_at.
  Its largest month per series is that series' checkpoint.
* ``temp_stats_monthly``, ``rain_stats_monthly``, ``sun_stats_monthly``.
* ``daily_stats``: series keys, year, month, day, seven statistics, loaded_at.

Updates rewrite only the months they touch. The complete new contents of those
months are first written to ``update/`` inside the store, for all tables of the
update; a row in ``update_log`` then says that they are ready, and only then do
they replace the month partitions. A run that stops before that row has changed
nothing; one that stops after it is completed by :meth:`StatsStore.recover`,
which every job calls first. So no stop leaves a month half replaced.

A store can hold many series (``station_id``) or, with ``keys=()``, one series
whose tables have no key column besides the month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxroll.operators.merge import upsert_rows
from wxroll.operators.rollups import CLASS_COUNTS
from wxroll.session import materialize
from wxroll.sources.tables import STORED_DAILY_SCHEMA, STORED_MONTHS_SCHEMA

_MONTH_KEYS = STORED_MONTHS_SCHEMA.fields[:4]

STORE_SCHEMAS = {
    "calendar": STORED_MONTHS_SCHEMA,
    "temp_stats_monthly": T.StructType(
        _MONTH_KEYS
        + [T.StructField(c, T.DoubleType()) for c in ("max_temp_m", "min_temp_m", "med_temp_m", "avg_temp_m")]
        + [T.StructField(c, T.LongType()) for c in CLASS_COUNTS]
    ),
    "rain_stats_monthly": T.StructType(
        _MONTH_KEYS
        + [T.StructField("max_rain_m", T.DoubleType()), T.StructField("rainy_days", T.LongType())]
    ),
    "sun_stats_monthly": T.StructType(_MONTH_KEYS + [T.StructField("sunshine_hours_m", T.LongType())]),
    "daily_stats": T.StructType(
        STORED_DAILY_SCHEMA.fields + [T.StructField("year_month", T.IntegerType())]
    ),
}

KEYS = ("station_id",)
MONTH_KEY = ("station_id", "year_month")
DAY_KEY = ("station_id", "year", "month", "day")

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("state", T.StringType()),
    ]
)


class StatsStore:
    """A folder of statistics tables; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = KEYS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = tuple(keys)
        self.month_key = (*self.keys, "year_month")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> T.StructType:
        return T.StructType([f for f in STORE_SCHEMAS[name] if f.name not in KEYS or f.name in self.keys])

    def read(self, name: str) -> DataFrame:
        """The table, or an empty frame of its schema if it was never written."""
        return read_table(self.spark, self.path(name), self.schema(name))

    def _write(self, name: str, rows: DataFrame, mode: str, dynamic: bool) -> None:
        w = rows.select(*self.schema(name).fieldNames()).write.mode(mode)
        w = w.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        w.partitionBy("year_month").parquet(self.path(name))

    def replace(self, name: str, rows: DataFrame, reads_self: bool = True) -> None:
        """Replaces the whole table with ``rows``.

        When ``rows`` may be computed from this same table (``reads_self``),
        they are first materialized in the shared checkpoint folder, since the
        overwrite removes the files they are read from.
        """
        rows = rows.select(*self.schema(name).fieldNames())
        self._write(name, materialize(rows) if reads_self else rows, "overwrite", False)

    def append(self, name: str, rows: DataFrame) -> None:
        """Appends ``rows``; callers pass materialized rows."""
        self._write(name, rows, "append", False)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Inserts new keys and replaces existing ones, month by month."""
        self.update([(name, rows, key)])

    def update(self, changes: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> None:
        """Applies ``(table, rows, key)`` changes to several tables as one restartable update.

        In each table, stored rows whose ``key`` is among the new ones are replaced by ``rows``. The tables are
        written in the given order. Callers pass materialized rows, since these are read several times.
        """
        done = self.recover()
        for name, rows, key in changes:
            merged = merged_months(self.read(name), rows.select(*self.schema(name).fieldNames()), key)
            merged.hint("rebalance", "year_month").write.mode("overwrite").parquet(self.path(f"update/{name}"))
        tables = [name for name, _, _ in changes]
        self._log(done + 1, tables, "ready")
        self._apply(done + 1, tables)

    def recover(self) -> int:
        """Completes an update that a stopped run left ready; returns the number of the last update."""
        log = read_table(self.spark, self.path("update_log"), _LOG_SCHEMA)
        last = log.groupBy("number", "tables").agg(F.max(F.col("state") == "done").alias("done"))
        last = last.orderBy(F.desc("number")).first()
        if last is None:
            return 0
        if not last.done:
            self._apply(last.number, last.tables)
        return last.number

    def _apply(self, number: int, tables: Sequence[str]) -> None:
        for name in tables:
            staged = self.spark.read.schema(self.schema(name)).parquet(self.path(f"update/{name}"))
            self._write(name, staged, "overwrite", True)
        self._log(number, tables, "done")

    def _log(self, number: int, tables: Sequence[str], state: str) -> None:
        row = self.spark.createDataFrame([(number, list(tables), state)], _LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path("update_log"))


def _existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema
        return df.select(*schema.fieldNames())
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        return None


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with a declared schema, or an empty frame if it does not exist."""
    df = _existing(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def merged_months(stored: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The new contents of every month in ``rows``: its stored rows of other keys, and ``rows``.

    The months are collected (there is one per calendar month), so the stored table is pruned to their partitions.
    """
    months = [m for (m,) in rows.select("year_month").distinct().collect()]
    return upsert_rows(stored.where(F.col("year_month").isin(months)), rows, key)


def upsert_by_month(
    spark: SparkSession, path: str, rows: DataFrame, key: Sequence[str], schema: T.StructType
) -> None:
    """Upserts ``rows`` into a single table partitioned by ``year_month``.

    Only the months present in ``rows`` are rewritten (dynamic partition
    overwrite); stored rows of other keys in those months are carried over.
    """
    rows = materialize(rows.select(*schema.fieldNames()))
    existing = _existing(spark, path, schema)
    merged = rows if existing is None else materialize(merged_months(existing, rows, key))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year_month")
        .parquet(path)
    )


def create_store(
    spark: SparkSession,
    root: str,
    calendar: DataFrame | None = None,
    daily: DataFrame | None = None,
    keys: Sequence[str] = KEYS,
) -> StatsStore:
    """A new store at ``root``, seeded with an existing calendar and daily table.

    ``calendar`` has the stored-months columns, ``daily`` the stored-daily
    columns; repeated rows are stored once. A store of one series (``keys=()``)
    takes the months of all series in ``calendar``.
    """
    store = StatsStore(spark, root, keys)
    if calendar is not None:
        columns = store.schema("calendar").fieldNames()
        months = calendar.groupBy(*columns[:-1]).agg(F.max("stored_at").alias("stored_at"))
        store.replace("calendar", months if not store.keys else calendar.select(*columns).distinct(), reads_self=False)
    if daily is not None:
        store.replace(
            "daily_stats",
            daily.select(*STORED_DAILY_SCHEMA.fieldNames())
            .distinct()
            .withColumn("year_month", (F.col("year") * 100 + F.col("month")).cast("int")),
            reads_self=False,
        )
    return store
