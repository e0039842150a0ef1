"""Weather-station rollups on Spark.

Turns raw station readings into daily and monthly climate statistics
(temperature extremes, means and exact medians, threshold-day counts, rain
totals, rainy days, radiation and sunshine hours) and keeps stored statistics
tables current with repeatable incremental refreshes.
"""

from wxroll.config import Thresholds, DEFAULT_THRESHOLDS

__all__ = ["Thresholds", "DEFAULT_THRESHOLDS"]
