"""Checks for duplicate and conflicting flight records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from jetstrata.columns import DELAY, FLIGHT_COLUMNS, FLIGHT_KEY
from jetstrata.plans import inputs


def count_duplicates(flights: DataFrame) -> DataFrame:
    """Return each distinct flight with its occurrence count in `copies`."""
    return flights.groupBy(*FLIGHT_COLUMNS).agg(count("*").alias("copies"))


def find_conflicting_records(flights: DataFrame) -> DataFrame:
    """Find flight keys with multiple `versions`, with their record count and delay range."""
    return (
        count_duplicates(flights)
        .groupBy(*FLIGHT_KEY)
        .agg(
            count("*").alias("versions"),
            F.sum("copies").alias("reports"),
            F.min(DELAY).alias("min_delay"),
            F.max(DELAY).alias("max_delay"),
        )
        .filter(col("versions") > 1)
    )


def flights_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clean flights, recording each row's occurrence count in `copies`.

    Rows are compared after type conversion and across files, since a duplicate may appear in the
    next year's file.
    """
    return count_duplicates(inputs.read_clean_flights(spark, data_dir))


def flight_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flight keys that have conflicting records.

    These remain after dropping exact duplicates, so each is counted more than once in every total.
    """
    return find_conflicting_records(inputs.read_clean_flights(spark, data_dir))
