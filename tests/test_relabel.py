"""The repair of daily stores with numbered days."""

import datetime as dt

import pytest

from tests.conftest import scale_dir
from tests.oracle import assert_matches
from wxroll.plans import relabel
from wxroll.sources.readings import  read_readings
from wxroll.sources.tables import table_path


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rows_equal_sql(spark, sf):
    key = ["station_id", "year", "month", "stored_day"]
    assert_matches(relabel.run_stored_daily_relabel(spark, scale_dir(sf)), scale_dir(sf), relabel.STORED_DAILY_RELABEL_SQL, key)
