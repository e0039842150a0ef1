"""The nightly job, stops in the middle of a store update, and stores of a single series."""

import datetime as dt
import itertools
import shutil

import pytest
from pyspark.sql import DataFrameWriter

from tests.conftest import scale_dir
from tests.oracle import assert_matches
from wxroll.plans import monthly, nightly
from wxroll.plans.store import STORE_SCHEMAS, create_store
from wxroll.session import new_work_dir
from wxroll.sources.readings import RAW_READINGS_SCHEMA, clean_readings
from wxroll.sources.tables import STORED_DAILY_SCHEMA

DAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def readings(spark, extra=()):
    """Made-up readings of two stations in January to April 2024, all received by 1 May."""
    rows = [
        (station, f"2024-{month:02d}-{day:02d} {hour:02d}:00:00", float(month * day), 1.0 * hour, 2.0 * day, 20000.0, 50.0, DAY)
        for station, month, day, hour in itertools.product((1, 2), (1, 2, 3, 4), (3, 9), (0, 12))
    ]
    return clean_readings(spark.createDataFrame(rows + list(extra), RAW_READINGS_SCHEMA)).repartition(2)


def late(text, at):
    return (1, text, 30.0, 9.0, 9.0, 9.0, 9.0, at)


def store_of(spark, name, keys=("station_id",)):
    """A store in which station 1 has two months and two wrongly labelled days."""
    months = [(1, 2024, m, 202400 + m, 30, DAY) for m in (1, 2)]
    calendar = spark.createDataFrame(months, STORE_SCHEMAS["calendar"])
    days = [(s, 2024, m, 1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, DAY) for s, m in ((1, 1), (1, 2), (2, 1))]
    daily = spark.createDataFrame(days, STORED_DAILY_SCHEMA) if keys else None
    return create_store(spark, new_work_dir(spark, name), calendar=calendar, daily=daily, keys=keys)


def content(store):
    return {name: sorted(map(str, store.read(name).collect())) for name in STORE_SCHEMAS}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_rows_equal_sql(spark, sf):
    assert_matches(nightly.run_nightly_update(spark, scale_dir(sf)), scale_dir(sf), nightly.NIGHTLY_UPDATE_SQL, loose=("avg_temp_m",))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_single_series_equals_sql(spark, sf):
    got = monthly.run_single_series_refresh(spark, scale_dir(sf))
    assert_matches(got, scale_dir(sf), monthly.SINGLE_SERIES_REFRESH_SQL, loose=("avg_temp_m",))


def test_single_series_equals_one_station(spark):
    r = readings(spark)
    single = store_of(spark, "single", keys=())
    one = store_of(spark, "one")
    from pyspark.sql import functions as F

    rows = monthly.monthly_refresh(r, single)
    same = monthly.monthly_refresh(r.withColumn("station_id", F.lit(1).cast("long")), one)
    assert sorted(map(tuple, rows.collect())) == sorted(tuple(x)[1:] for x in same.collect())
    for name in ("calendar", *monthly.MONTHLY_TABLES):
        both = [store.read(name).drop("station_id", "stored_at").collect() for store in (single, one)]
        assert sorted(map(tuple, both[0])) == sorted(map(tuple, both[1]))


@pytest.mark.parametrize("writes", [3, 6, 8])
def test_stopped_runs_are_completed(spark, monkeypatch, writes):
    """A run that stops before any of its writes leaves nothing that the next run does not put right."""
    clean, stopped = (store_of(spark, f"nightly-{x}") for x in ("clean", "stopped"))
    r, parquet, done = readings(spark), DataFrameWriter.parquet, []

    def write(self, path, *args, **kwargs):
        if len(done) == writes:
            raise KeyboardInterrupt
        done.append(path)
        return parquet(self, path, *args, **kwargs)

    nightly.nightly_update(r, clean)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    with pytest.raises(KeyboardInterrupt):
        nightly.nightly_update(r, stopped)
    monkeypatch.undo()
    if writes >= 6:  # the update was ready, so even a month that was being replaced comes back
        shutil.rmtree(f"{stopped.root}/daily_stats/year_month=202401")
    nightly.nightly_update(r, stopped)
    assert content(stopped) == content(clean)
