"""Hand-derived results on eleven readings of one station.

The rows pin the class thresholds, the exclusive heat classes, both sunshine
rules, half-even rounding ties, an all-null day, a gap in the days, a
reading exactly on the checkpoint instant, and the two quirks of the
legacy monthly rules (strict cutoff and last-month day limit).
"""

import datetime as dt

import pytest

from wxroll.plans import monthly
from wxroll.plans.store import create_store
from wxroll.session import new_work_dir
from wxroll.sources.readings import RAW_READINGS_SCHEMA, clean_readings

RECEIVED = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
ROWS = [
    ("2021-01-01 00:00:00", -9.0, 0.0, 0.0, 0.0),
    ("2021-01-01 12:00:00", -1.0, 0.0, 0.0, 10000.0),
    ("2021-01-01 12:30:00", -2.0, 0.0, 0.0, 10000.0),
    ("2021-01-03 06:00:00", 0.0, 1.0, 1.0, 0.0),
    ("2021-01-03 13:00:00", 10.0, 2.5, 2.5, 15189.87),
    ("2021-01-15 12:00:00", None, None, None, None),
    ("2021-01-31 12:00:00", 0.25, 4.0, 6.5, 20000.0),
    ("2021-02-01 12:00:00", 35.0, 0.0, 0.0, 30000.0),
    ("2021-02-02 12:00:00", 30.0, 0.5, 0.5, 16000.0),
    ("2021-02-03 03:00:00", 20.0, 0.0, 0.5, 0.0),
    ("2021-02-03 12:00:00", 25.0, 0.0, 0.5, 15000.0),
]


@pytest.fixture(scope="module")
def readings(spark):
    raw = spark.createDataFrame(
        [(1, ts, t, rd, rm, s, None, RECEIVED) for ts, t, rd, rm, s in ROWS], RAW_READINGS_SCHEMA
    )
    return clean_readings(raw)


DAILY = {
    (2021, 1, 1): (-9.0, -1.0, -4.0, -2.0, 0.0, 158.0, 1),
    (2021, 1, 3): (0.0, 10.0, 5.0, 5.0, 2.5, 120.0, 1),
    (2021, 1, 15): (None, None, None, None, None, 0.0, 0),
    (2021, 1, 31): (0.25, 0.25, 0.2, 0.2, 4.0, 158.0, 1),
    (2021, 2, 1): (35.0, 35.0, 35.0, 35.0, 0.0, 237.0, 1),
    (2021, 2, 2): (30.0, 30.0, 30.0, 30.0, 0.5, 126.0, 1),
    (2021, 2, 3): (20.0, 25.0, 22.5, 22.5, 0.0, 119.0, 0),
}


COLS = [
    "max_temp_m", "min_temp_m", "med_temp_m", "avg_temp_m", "desert_days", "hot_days", "tropical_nights",
    "summer_days", "vegetation_days", "frost_days", "ice_days", "max_rain_m", "rainy_days", "sunshine_hours_m",
]
JAN_DEFAULT = (10.0, -9.0, -0.5, -0.3, 0, 0, 0, 0, 1, 1, 1, 6.5, 2, 1)
JAN_LEGACY = (10.0, -2.0, 0.0, 1.4, 0, 0, 0, 0, 1, 1, 1, 6.5, 1, 0)
FEB = (35.0, 20.0, 27.5, 27.5, 1, 1, 3, 1, 3, 0, 0, 0.5, 1, 2)


def _store(spark, name):
    calendar = spark.createDataFrame(
        [(1, 2021, 1, 202101, 31, RECEIVED)], "station_id long, year int, month int, year_month int, days_in_month int, stored_at timestamp"
    )
    return create_store(spark, new_work_dir(spark, name), calendar=calendar)


def _by_month(df):
    return {r.year_month: tuple(r[c] for c in COLS) for r in df.collect()}


def test_monthly_refresh_default(spark, readings):
    store = _store(spark, "golden-default")
    got = _by_month(monthly.monthly_refresh(readings, store))
    assert got == {202101: JAN_DEFAULT, 202102: FEB}
    cal = {r.year_month: r.days_in_month for r in store.read("calendar").collect()}
    assert cal == {202101: 31, 202102: 28}


def test_monthly_refresh_legacy_rules(spark, readings):
    store = _store(spark, "golden-legacy")
    got = _by_month(monthly.monthly_refresh(readings, store, inclusive=False, last_month_day_limit=True))
    assert got == {202101: JAN_LEGACY, 202102: FEB}


def test_refresh_twice_changes_nothing(spark, readings):
    store = _store(spark, "golden-twice")
    monthly.monthly_refresh(readings, store)
    first = {n: store.read(n).collect() for n in ("calendar", "temp_stats_monthly", "rain_stats_monthly", "sun_stats_monthly")}
    monthly.monthly_refresh(readings, store)
    for n, rows in first.items():
        assert sorted(map(tuple, store.read(n).collect())) == sorted(map(tuple, rows))


def test_late_older_month_gets_calendar_row_only(spark, readings):
    store = _store(spark, "golden-late")
    monthly.monthly_refresh(readings, store)
    late = spark.createDataFrame(
        [(1, "2020-12-20 12:00:00", 5.0, 0.0, 0.0, 0.0, None, RECEIVED)], RAW_READINGS_SCHEMA
    )
    monthly.monthly_refresh(readings.unionByName(clean_readings(late)), store)
    cal = {r.year_month for r in store.read("calendar").collect()}
    assert 202012 in cal
    assert 202012 not in {r.year_month for r in store.read("temp_stats_monthly").collect()}
    rows = monthly.monthly_backfill(readings.unionByName(clean_readings(late)), store, since=202012)
    assert 202012 in {r.year_month for r in rows.collect()}
    assert 202012 in {r.year_month for r in store.read("temp_stats_monthly").collect()}


def test_malformed_times_fail_or_drop(spark, tmp_path):
    from wxroll.sources.readings import MalformedTimestampError, read_readings

    # Made-up rows for the test: one valid time, one with a zone offset, one impossible date.
    raw = spark.createDataFrame(
        [
            (1, "2021-01-01 10:00:00", 1.0, 0.0, 0.0, 0.0, None, RECEIVED),
            (1, "2021-01-01T11:00:00+01:00", 2.0, 0.0, 0.0, 0.0, None, RECEIVED),
            (1, "2021-02-31 10:00:00", 3.0, 0.0, 0.0, 0.0, None, RECEIVED),
        ],
        RAW_READINGS_SCHEMA,
    )
    path = str(tmp_path / "readings")
    raw.write.parquet(path)
    assert read_readings(spark, path).count() == 1
    with pytest.raises(MalformedTimestampError):
        read_readings(spark, path, on_error="fail")
