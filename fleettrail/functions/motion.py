"""Predicates that classify bus speeds in metres per second. Each returns null for a null speed."""

from pyspark.sql import Column

STATIONARY_SPEED_THRESHOLD = 0.5
MAX_PLAUSIBLE_SPEED = 40.0


def is_plausible(speed: Column) -> Column:
    """Return whether the speed is realistic for a bus. Outliers come from odometer resets and jumps."""
    return speed.between(0, MAX_PLAUSIBLE_SPEED)


def is_stationary(speed: Column) -> Column:
    """Return whether the speed is between zero and the stationary threshold, inclusive."""
    return speed.between(0, STATIONARY_SPEED_THRESHOLD)


def is_moving(speed: Column) -> Column:
    """Return whether the speed is plausible and above the stationary threshold."""
    return (speed > STATIONARY_SPEED_THRESHOLD) & (speed <= MAX_PLAUSIBLE_SPEED)
