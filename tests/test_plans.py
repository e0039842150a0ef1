"""Physical plans: filters and column pruning reach the scan, and no Python runs per row."""

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from wxroll.operators.calendar import checkpoints, since_checkpoint
from wxroll.plans import ingest, monthly, reports
from wxroll.sources import read_raw_readings, read_typed_readings
from wxroll.sources.readings import read_readings
from wxroll.sources.tables import table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def typed(spark):
    work = tempfile.mkdtemp(prefix="wxroll-plans-")
    raw = read_raw_readings(spark, table_path(scale_dir("sf0.001"), "readings"))
    ingest.ingest_readings(raw, f"{work}/typed", f"{work}/quarantine")
    return read_typed_readings(spark, f"{work}/typed")


def test_backfill_prunes_months(typed):
    plan = _plan(monthly.monthly_stats(typed.where("year_month >= 202401")))
    assert "(year_month" in plan and ">= 202401)" in plan


def test_refresh_reads_no_month_before_the_earliest_checkpoint(spark, typed):
    stations = typed.select("station_id").distinct()
    calendar = stations.selectExpr("station_id", "202405 as year_month")
    for keys in (("station_id",), ()):
        selected = since_checkpoint(typed, checkpoints(calendar, keys), keys)
        assert re.search(r"PartitionFilters: \[[^\]]*year_month#\d+ >= 202405", _plan(selected))
        assert selected.count() == typed.where("ts >= '2024-05-01'").count()
    # A series without a checkpoint needs its older months too.
    new = stations.agg({"station_id": "max"}).first()[0]
    known = checkpoints(calendar.where(F.col("station_id") != new))
    expected = typed.where((F.col("ts") >= "2024-05-01") | (F.col("station_id") == new))
    assert since_checkpoint(typed, known).count() == expected.count()


def test_monthly_statistics_share_a_histogram(spark):
    r = read_readings(spark, table_path(scale_dir("sf0.001"), "readings"))
    for df in (monthly.temp_stats_monthly(r), monthly.monthly_rows(r)):
        df.collect()
        plan = _plan(df).split("== Initial Plan ==")[0]
        assert plan.count("FileScan parquet") == 2 and plan.count("ReusedExchange") == 1


def test_temperature_statistics_read_only_their_columns(spark):
    r = read_readings(spark, table_path(scale_dir("sf0.001"), "readings"))
    plan = _plan(monthly.temp_stats_monthly(r))
    for line in plan.split("\n"):
        if "ReadSchema" in line:
            schema = line.split("ReadSchema:")[1]
            assert "rain_" not in schema and "solar" not in schema and "humidity" not in schema


@pytest.mark.parametrize(
    "build",
    [monthly.monthly_rows, reports.hourly_irradiance, reports.rolling_rain_7d],
)
def test_no_python_in_rollup_plans(spark, build):
    r = read_readings(spark, table_path(scale_dir("sf0.001"), "readings"))
    df = build(r)
    df.collect()
    plan = _plan(df)
    assert "isFinalPlan=true" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan
    assert "*(" in plan
