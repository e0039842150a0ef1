"""Key-based set operations behind upserts and insert-if-absent loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert_rows(stored: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in ``rows``, plus all of ``rows``.

    New keys are inserted, existing keys get every value replaced, and other
    stored rows are kept.
    """
    kept = stored.join(rows.select(*key).distinct(), list(key), "left_anti")
    return kept.unionByName(rows.select(*stored.columns))


def absent_rows(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key is not present in ``stored`` (stored values win)."""
    return rows.join(stored.select(*key).distinct(), list(key), "left_anti")
