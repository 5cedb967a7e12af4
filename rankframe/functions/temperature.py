"""Temperature expressions.

Readings are integer tenths of a degree Celsius (tenths of a millimetre for
precipitation).  The index scores a station by its mean temperature in Fahrenheit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comfort target of the temperature feature, in degrees Fahrenheit.
COMFORT_TARGET_F = 75.0


def mean_tenths_c(total: Column | str, n_obs: Column | str) -> Column:
    """Mean reading from a total and a count; null when the count is zero."""
    total = F.col(total) if isinstance(total, str) else total
    n_obs = F.col(n_obs) if isinstance(n_obs, str) else n_obs
    return F.try_divide(total.cast("double"), n_obs.cast("double"))


def fahrenheit_from_tenths_c(tenths_c: Column | str) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit: c / 10 * 9 / 5 + 32, in that order."""
    c = F.col(tenths_c) if isinstance(tenths_c, str) else tenths_c
    return c.cast("double") / 10.0 * 9.0 / 5.0 + 32.0


def temperature_feature(
    temp_f: Column | str, mode: str = "code", target: float = COMFORT_TARGET_F
) -> Column:
    """Orient a Fahrenheit temperature so that higher is better.

    ``mode="code"`` is the index's own formula, ``-(|t| - target)``: it rewards
    closeness to 0 degrees F, and the target cancels out once standardized.
    ``mode="distance"`` is ``-|t - target|``: closeness to the target itself.
    """
    t = F.col(temp_f) if isinstance(temp_f, str) else temp_f
    if mode == "code":
        return -(F.abs(t) - F.lit(float(target)))
    if mode == "distance":
        return -F.abs(t - F.lit(float(target)))
    raise ValueError(f"unknown temperature mode {mode!r}; use 'code' or 'distance'")
