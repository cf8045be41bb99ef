"""The late-flight threshold and delay metrics shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from jetstrata.columns import DELAY

LATE_THRESHOLD_MINUTES = 15


def is_late(delay_col: str = DELAY) -> Column:
    """Check whether a flight was at least 15 minutes late, using departure delay by default."""
    return col(delay_col) >= LATE_THRESHOLD_MINUTES


def flight_count() -> Column:
    """Count the rows in each group as `flights`."""
    return count("*").alias("flights")


def late_count() -> Column:
    """Count the late departures in each group as `late_flights`."""
    return count_if(is_late()).alias("late_flights")


def total_delay() -> Column:
    """Compute `total_delay` per group, in minutes. Early departures count as negative."""
    return F.sum(DELAY).alias("total_delay")


def mean_delay() -> Column:
    """Compute `mean_delay` per group, in minutes. Early departures count as negative."""
    return avg(DELAY).alias("mean_delay")


def max_delay() -> Column:
    """Compute `max_delay` per group, in minutes."""
    return F.max(DELAY).alias("max_delay")
