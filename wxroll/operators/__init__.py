"""Table-level operators: rollups, merges, calendars and runs of dates."""
