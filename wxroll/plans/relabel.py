"""Repairs daily stores whose days were numbered 1..n instead of carrying their dates.

The numbering is in date order, so a stored month can be put right if it holds
exactly the days 1 to n and the station had readings on exactly n dates by the
time the month was loaded: the k-th day then belongs to the k-th of these dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxroll.plans.store import MONTH_KEY, StatsStore, create_store
from wxroll.session import materialize, new_work_dir
from wxroll.sources.readings import COUNTED_READINGS_SQL, read_readings
from wxroll.sources.tables import DAILY_STAT_COLUMNS, STORED_DAILY_SCHEMA, read_stored_daily, table_path

RELABELLED_COLUMNS = [*STORED_DAILY_SCHEMA.fieldNames(), "stored_day", "status"]


def relabelled_days(r: DataFrame, stored: DataFrame) -> DataFrame:
    """Every stored day under its repaired date, with its ``stored_day`` and what became of it.

    ``status`` is ``moved``, ``kept``, or ``unclear`` for a numbered month that
    has readings after its last number, but not on as many dates as it has
    days. Readings are reduced to the first arrival per station and date, and
    only the months in the store are read. All lists hold at most 31 days.
    """
    key = list(MONTH_KEY)
    days = stored.distinct()
    months = days.groupBy(*key).agg(F.sort_array(F.collect_set("day")).alias("days"), F.max("loaded_at").alias("last_load"))
    wanted = [m for (m,) in days.select("year_month").distinct().collect()]
    dates = (
        r.where(F.col("year_month").isin(wanted))
        .groupBy(*key, F.dayofmonth("ts").alias("date_day"))
        .agg(F.min("received_at").alias("first_received"))
    )
    seen = (
        dates.join(months.select(*key, "last_load"), key)
        .where("first_received <= last_load")
        .groupBy(*key)
        .agg(F.sort_array(F.collect_set("date_day")).alias("dates"))
    )
    numbered = F.col("days") == F.sequence(F.lit(1), F.size("days"))
    known = F.coalesce("dates", F.array().cast("array<int>"))
    matched = numbered & (F.size(known) == F.size("days"))
    plan = months.join(seen, key, "left").select(
        *key,
        F.when(matched, F.col("dates")).alias("moves"),
        (numbered & ~matched & F.coalesce(F.array_max(known) > F.size("days"), F.lit(False))).alias("unclear"),
    )
    day = F.coalesce(F.get("moves", F.col("stored_day") - 1), F.col("stored_day"))
    status = F.when(day != F.col("stored_day"), "moved").when(F.col("unclear"), "unclear").otherwise("kept")
    return (
        days.withColumnRenamed("day", "stored_day")
        .join(plan, key)
        .select("*", day.alias("day"), status.alias("status"))
        .select(*RELABELLED_COLUMNS, "year_month")
    )


def stored_daily_relabel(r: DataFrame, store: StatsStore) -> DataFrame:
    """Moves numbered days of the daily store to their dates; returns every stored day with its ``status``.

    Only station-months with a moved day are written, in one restartable
    update. A second run moves nothing, since repaired months no longer hold
    the days 1 to n, or hold them rightly.
    """
    store.recover()
    rows = materialize(relabelled_days(r, store.read("daily_stats")))
    moved = rows.where("status = 'moved'").select(*MONTH_KEY).distinct()
    if not moved.isEmpty():
        store.update([("daily_stats", rows.join(moved, list(MONTH_KEY), "left_semi"), MONTH_KEY)])
    return rows.select(*RELABELLED_COLUMNS)


def run_stored_daily_relabel(spark: SparkSession, folder: str) -> DataFrame:
    stored = read_stored_daily(spark, table_path(folder, "stored_daily"))
    store = create_store(spark, new_work_dir(spark, "relabel"), daily=stored)
    return stored_daily_relabel(read_readings(spark, table_path(folder, "readings")), store)


# Repaired days in DuckDB SQL over ``readings`` and ``stored_daily`` views.
STORED_DAILY_RELABEL_SQL = (
    "WITH "
    + COUNTED_READINGS_SQL
    + """,
s AS (SELECT DISTINCT *, year * 100 + month AS ym FROM stored_daily),
m AS (
    SELECT station_id, ym, count(DISTINCT day) AS n, max(loaded_at) AS last_load,
           min(day) = 1 AND max(day) = count(DISTINCT day) AS numbered
    FROM s GROUP BY ALL
),
d AS (
    SELECT DISTINCT m.station_id, ym, CAST(day(date) AS INTEGER) AS date_day
    FROM r JOIN m ON r.station_id = m.station_id AND r.year_month = m.ym AND received_at <= last_load
),
ranked AS (
    SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY station_id, ym) AS dates,
           max(date_day) OVER (PARTITION BY station_id, ym) AS last_day
    FROM d WINDOW w AS (PARTITION BY station_id, ym ORDER BY date_day)
),
totals AS (SELECT DISTINCT station_id, ym, dates, last_day FROM ranked)
SELECT s.station_id, year, month,
       CASE WHEN numbered AND totals.dates = n THEN date_day ELSE day END AS day, """
    + ", ".join(DAILY_STAT_COLUMNS)
    + """, loaded_at, day AS stored_day,
       CASE WHEN numbered AND totals.dates = n THEN if(date_day = day, 'kept', 'moved')
            WHEN numbered AND totals.last_day > n THEN 'unclear' ELSE 'kept' END AS status
FROM s JOIN m USING (station_id, ym) LEFT JOIN totals USING (station_id, ym)
LEFT JOIN ranked ON ranked.station_id = s.station_id AND ranked.ym = s.ym AND ranked.k = s.day"""
)
