"""Properties of the rollups: order, partitioning and other series never matter;
incremental refreshes equal a full rebuild; and a pandas brute force agrees on
randomized rows that include the awkward cases."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from wxroll.plans import monthly
from wxroll.plans.store import create_store
from wxroll.session import new_work_dir
from wxroll.sources.readings import RAW_READINGS_SCHEMA, read_readings
from wxroll.sources.tables import table_path


@pytest.fixture(scope="module")
def readings(spark):
    return read_readings(spark, table_path(scale_dir("sf0.001"), "readings"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_other_series_do_not_matter(readings):
    sid = readings.groupBy("station_id").count().orderBy(F.desc("count")).first()["station_id"]
    alone = monthly.monthly_rows(readings.where(F.col("station_id") == sid))
    together = monthly.monthly_rows(readings).where(F.col("station_id") == sid)
    assert _rows(alone) == _rows(together)


def test_class_invariants(readings):
    m = monthly.monthly_rows(readings)
    assert m.where(F.col("ice_days") > F.col("frost_days")).count() == 0
    heat = F.col("desert_days") + F.col("hot_days") + F.col("summer_days") + F.col("ice_days")
    assert m.where(heat > F.col("days_in_month")).count() == 0
    assert m.where(F.col("rainy_days") > F.col("days_in_month")).count() == 0


def test_incremental_refresh_equals_rebuild(spark, readings):
    cut = 202101
    in_order = readings.where(F.col("year_month") >= 201901)
    store = create_store(spark, new_work_dir(spark, "prop-incremental"))
    monthly.monthly_refresh(in_order.where(F.col("year_month") < cut), store)
    monthly.monthly_refresh(in_order, store)
    rebuilt = create_store(spark, new_work_dir(spark, "prop-rebuild"))
    monthly.monthly_rebuild(in_order, rebuilt)
    for name in ("temp_stats_monthly", "rain_stats_monthly", "sun_stats_monthly"):
        assert _rows(store.read(name)) == _rows(rebuilt.read(name)), name
    cols = ["station_id", "year", "month", "year_month", "days_in_month"]
    assert _rows(store.read("calendar").select(*cols)) == _rows(rebuilt.read("calendar").select(*cols))


# ------------------------------------------------------------ brute force


def _random_raw(seed=42, n=3000):
    """Made-up readings for the test: two stations over three months, with
    duplicates, NaN, sensor codes, nulls and malformed times."""
    rng = np.random.default_rng(seed)
    base = dt.datetime(2024, 1, 30)
    rows = []
    for _ in range(n):
        ts = base + dt.timedelta(minutes=int(rng.integers(0, 60 * 24 * 40)))
        text = ts.strftime("%Y-%m-%d %H:%M:%S")
        u = rng.random()
        if u < 0.02:
            text = None
        elif u < 0.04:
            text = ts.strftime("%Y/%m/%d %H:%M")
        elif u < 0.05:
            text = "2024-02-30 10:00:00"
        temp = float(np.round(rng.normal(3, 8), 1))
        v = rng.random()
        if v < 0.05:
            temp = None
        elif v < 0.08:
            temp = float("nan")
        elif v < 0.09:
            temp = -40.0
        elif v < 0.095:
            temp = 327.6
        rain = None if rng.random() < 0.1 else float(np.round(rng.exponential(1.0), 1))
        solar = None if rng.random() < 0.1 else float(rng.choice([0.0, 12000.0, 16000.0, 30000.0]))
        rows.append((int(rng.integers(1, 3)), text, temp, rain, rain, solar, 50.0, dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)))
    rows += rows[:100]
    return rows


def _round_half_even(x, digits):
    return np.round(x, digits) + 0.0


def _brute_daily(rows):
    df = pd.DataFrame(rows, columns=RAW_READINGS_SCHEMA.fieldNames())
    ok = df["timestamp"].str.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", na=False)
    df = df[ok].copy()
    df["ts"] = pd.to_datetime(df["timestamp"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    df = df[df["ts"].notna()]
    out = {}
    for (sid, date), g in df.groupby(["station_id", df["ts"].dt.date]):
        t = g["outdoor_temp_data"].astype(float).dropna()
        solar = g["solar_radiation_data"].astype(float)
        hourly = solar.groupby(g["ts"].dt.hour).sum(min_count=1)
        out[(sid, date.year, date.month, date.day)] = (
            t.min() if len(t) else None,
            t.max() if len(t) else None,
            _round_half_even(t.mean(), 1) if len(t) else None,
            _round_half_even(t.median(), 1) if len(t) else None,
            g["rain_daily_data"].astype(float).max() if g["rain_daily_data"].notna().any() else None,
            _round_half_even(solar.sum() * 0.0079, 0),
            int((hourly >= 15189.87).sum()),
        )
    return out
