"""Readers with declared schemas for the raw readings and the stored tables."""

from wxroll.sources.readings import (
    MEASURES,
    RAW_READINGS_SCHEMA,
    clean_readings,
    quarantine_rows,
    read_raw_readings,
    read_readings,
    read_typed_readings,
)
from wxroll.sources.tables import (
    STATIONS_SCHEMA,
    STORED_DAILY_SCHEMA,
    STORED_MONTHS_SCHEMA,
    read_stations,
    read_stored_daily,
    read_stored_months,
    table_path,
)

__all__ = [
    "MEASURES",
    "RAW_READINGS_SCHEMA",
    "STATIONS_SCHEMA",
    "STORED_DAILY_SCHEMA",
    "STORED_MONTHS_SCHEMA",
    "clean_readings",
    "quarantine_rows",
    "read_raw_readings",
    "read_readings",
    "read_typed_readings",
    "read_stations",
    "read_stored_daily",
    "read_stored_months",
    "table_path",
]
