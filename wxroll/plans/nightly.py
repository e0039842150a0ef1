"""The nightly job: brings stored days and months up to date with whatever readings arrived.

A month is due when the store has no calendar row for it, or when one of its
readings arrived after that row's ``stored_at``, however old the month is. Due
months are recomputed from all their readings; nothing else is read twice or
written. ``stored_at`` (and ``loaded_at`` of days) becomes the arrival time of
the newest reading included, so a reading that arrives while the job runs makes
its month due again, whatever the clocks of the machines say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxroll.config import DEFAULT_THRESHOLDS, Thresholds
from wxroll.operators.rollups import daily_stats, month_columns, monthly_stats
from wxroll.plans.monthly import MONTHLY_STATS_SQL, monthly_changes
from wxroll.plans.store import MONTH_KEY, StatsStore, create_store
from wxroll.session import bounded_broadcast, materialize, new_work_dir
from wxroll.sources.readings import read_readings
from wxroll.sources.tables import read_stored_daily, read_stored_months, table_path

# Due station-months up to this many are broadcast to the scan of the readings.
MAX_BROADCAST_MONTHS = 5_000_000


def due_months(r: DataFrame, calendar: DataFrame) -> DataFrame:
    """Station-months to recompute, each with the arrival time of its newest reading (``last_received``)."""
    arrived = r.groupBy(*MONTH_KEY).agg(F.max("received_at").alias("last_received"))
    stored = calendar.groupBy(*MONTH_KEY).agg(F.max("stored_at").alias("stored_at"))
    due = F.col("stored_at").isNull() | (F.col("last_received") > F.col("stored_at"))
    return arrived.join(stored, list(MONTH_KEY), "left").where(due).drop("stored_at")


def nightly_update(r: DataFrame, store: StatsStore, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Recomputes the due months and replaces their monthly and daily rows; returns the month rows it wrote.

    Daily rows of a due month are replaced as a whole, under true dates. All tables change in one restartable update
    of the store; an update left over from a stopped run is completed first. Without new readings nothing is written.
    """
    store.recover()
    key = list(MONTH_KEY)
    due = materialize(due_months(r, store.read("calendar")))
    months = [m for (m,) in due.select("year_month").distinct().collect()]
    selected = r.where(F.col("year_month").isin(months)).join(
        bounded_broadcast(due.select(*key), MAX_BROADCAST_MONTHS), key, "left_semi"
    )
    monthly = materialize(monthly_stats(selected, th=th).select(*month_columns()))
    if months:
        daily = materialize(daily_stats(selected, th=th).join(due.withColumnRenamed("last_received", "loaded_at"), key))
        calendar = monthly.join(due.withColumnRenamed("last_received", "stored_at"), key)
        store.update([("daily_stats", daily, MONTH_KEY), *monthly_changes(store, monthly, calendar)])
    return monthly


def run_nightly_update(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly job on a fresh store with the stored calendar and days of ``folder``."""
    store = create_store(
        spark,
        new_work_dir(spark, "nightly"),
        calendar=read_stored_months(spark, table_path(folder, "stored_months")),
        daily=read_stored_daily(spark, table_path(folder, "stored_daily")),
    )
    return nightly_update(read_readings(spark, table_path(folder, "readings")), store)


# ---------------------------------------------------------------- check SQL

# Rows of the due months in DuckDB SQL over ``readings`` and ``stored_months`` views.
NIGHTLY_UPDATE_SQL = (
    MONTHLY_STATS_SQL
    + """,
arrived AS (SELECT station_id, year_month, max(received_at) AS last_received FROM r GROUP BY ALL),
stored AS (SELECT station_id, year_month, max(stored_at) AS stored_at FROM stored_months GROUP BY ALL)
SELECT monthly.* FROM monthly JOIN arrived USING (station_id, year_month)
LEFT JOIN stored USING (station_id, year_month)
WHERE stored_at IS NULL OR last_received > stored_at"""
)
