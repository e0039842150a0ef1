"""Results do not depend on the session's time zone, and jobs keep what they must in unusual settings."""

import datetime as dt

import pytest

from wxroll.operators.calendar import calendar_months, checkpoints, since_checkpoint
from wxroll.plans import ingest, models
from wxroll.plans.store import create_store
from wxroll.sources.readings import clean_readings

MEASURES = "outdoor_temp_data double, rain_daily_data double, rain_monthly_data double, solar_radiation_data double, outdoor_humidity_data double"
SCHEMA = f"station_id long, timestamp string, {MEASURES}, received_at timestamp"


def raw_readings(spark, times, station=1):
    """Made-up readings at the given wall-clock times, received a minute later as if the clock were UTC."""
    rows = []
    for i, text in enumerate(times):
        at = dt.datetime.fromisoformat(text.strip()).replace(tzinfo=dt.timezone.utc) + dt.timedelta(minutes=1)
        rows.append((station, text, float(i), 0.0, 0.0, 10.0, 50.0, at))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(params=["UTC", "Europe/Berlin", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_text_with_a_line_end_is_no_time(spark):
    assert clean_readings(raw_readings(spark, ["2021-01-01 10:00:00\n", "2021-01-01 10:00:00"])).count() == 1


def test_series_without_a_key(spark, zone):
    r = clean_readings(raw_readings(spark, ["2021-01-31 23:00:00", "2021-02-01 00:00:00", "2021-02-02 00:00:00"])).drop("station_id")
    points = checkpoints(calendar_months(r, ()), ())
    assert since_checkpoint(r, points, ()).count() == 2
    assert since_checkpoint(r, points, (), inclusive=False).count() == 1
    assert since_checkpoint(r, points.limit(0), ()).count() == 3


def test_replacing_a_table_removes_old_months(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store = create_store(spark, str(tmp_path))
        rows = spark.createDataFrame([(1, 2020, 1, 202001, 31, None), (1, 2020, 2, 202002, 29, None)], store.schema("calendar"))
        store.replace("calendar", rows)
        store.replace("calendar", rows.where("month = 2"))
        assert [x.month for x in store.read("calendar").collect()] == [2]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_ingest_without_valid_times(spark, tmp_path):
    raw = raw_readings(spark, ["2021-01-01 10:00:00\n"])
    typed, quarantine = ingest.ingest_readings(raw, f"{tmp_path}/typed", f"{tmp_path}/quarantine")
    assert (typed.count(), quarantine.count()) == (0, 1)


def test_dates_on_two_days_of_the_year_have_a_mean(spark):
    times = [f"{year}-{day} 12:00:00" for year in range(1990, 2020) for day in ("01-01", "07-02")]
    found = models.seasonal_temp_model(clean_readings(raw_readings(spark, times))).collect()
    assert len(found) == 60 and all(abs(x.fitted - 29.5) < 16 for x in found)
