"""Delay distributions and trends over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

from jetstrata.columns import CARRIER, DATE, DELAY, FLIGHT_NUMBER, ORIGIN, ROUTE, YEAR
from jetstrata.functions.clock import flight_year
from jetstrata.functions.punctuality import (
    flight_count,
    is_late,
    max_delay,
    total_delay,
)
from jetstrata.operators.quantiles import exact_percentiles
from jetstrata.plans import inputs

SERVICE_KEY = (CARRIER, FLIGHT_NUMBER, *ROUTE)


def rolling_delay(flights: DataFrame, days: int = 28) -> DataFrame:
    """Compute each origin's flight count and mean delay, daily and over the trailing `days` days.

    The window runs over daily aggregates, so it holds one row per day regardless of traffic.
    """
    daily_totals = flights.groupBy(ORIGIN, DATE).agg(flight_count(), total_delay())
    window = (
        Window.partitionBy(ORIGIN).orderBy(unix_date(DATE)).rangeBetween(1 - days, 0)
    )
    rolling_count = F.sum("flights").over(window)
    return daily_totals.select(
        ORIGIN,
        DATE,
        "flights",
        (col("total_delay") / col("flights")).alias("mean_delay"),
        rolling_count.alias(f"flights_{days}d"),
        (F.sum("total_delay").over(window) / rolling_count).alias(
            f"mean_delay_{days}d"
        ),
    )


def delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of delay per year and origin."""
    delays = flights.select(flight_year(), ORIGIN, DELAY)
    percentiles = exact_percentiles(delays, [YEAR, ORIGIN], DELAY, [50, 90, 99])
    return percentiles.withColumnRenamed("rows", "flights")


def find_delay_streaks(flights: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days on which a service departed late."""
    late_days = flights.filter(is_late()).groupBy(*SERVICE_KEY, DATE).agg(max_delay())
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy(*SERVICE_KEY).orderBy(DATE))
    return (
        late_days.withColumn("streak", unix_date(DATE) - row_number)
        .groupBy(*SERVICE_KEY, "streak")
        .agg(
            F.min(DATE).alias("first_day"),
            F.max(DATE).alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.max("max_delay").alias("max_delay"),
        )
        .filter(col("day_count") >= min_days)
        .drop("streak")
    )


def airport_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each origin's daily mean delay with its trailing 28-day mean.

    The comparison distinguishes one-day spikes from sustained delays.
    """
    return rolling_delay(inputs.read_clean_flights(spark, data_dir))


def airport_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin's exact median, 90th and 99th percentile of delay per year.

    Outliers dominate the mean, so percentiles describe an airport better.
    """
    return delay_percentiles(inputs.read_clean_flights(spark, data_dir))


def late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List streaks of at least three consecutive days on which the same service departed late.

    A service is a carrier's flight number on a route. Long streaks suggest an unrealistic schedule.
    """
    return find_delay_streaks(inputs.read_clean_flights(spark, data_dir, is_late()))
