"""Thresholds and factors of the climate statistics, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Climatological day classes and sunshine rules.

    Temperatures in degrees Celsius. Light readings are lux; ``irradiance_factor``
    turns lux into W/m2. An hour is sunny by the mean rule when its mean light
    times the factor exceeds ``sunny_irradiance``; by the sum rule when the sum
    of its light readings reaches ``sunny_light_sum`` (about 120 / 0.0079).
    """

    desert_max: float = 35.0
    hot_max: float = 30.0
    summer_max: float = 25.0
    ice_max: float = 0.0
    tropical_min: float = 20.0
    frost_min: float = 0.0
    vegetation_median: float = 5.0
    irradiance_factor: float = 0.0079
    sunny_irradiance: float = 120.0
    sunny_light_sum: float = 15189.87


DEFAULT_THRESHOLDS = Thresholds()
