"""Filter and rank flights by departure date, time and delay."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, desc, lit, month

from jetstrata.columns import DATE, DELAY, DEP_TIME, FLIGHT_COLUMNS, ORIGIN, YEAR
from jetstrata.functions.clock import flight_year
from jetstrata.operators.conform import drop_incomplete
from jetstrata.operators.lookup import join_lookup
from jetstrata.operators.ranking import (
    RANK_COLUMN,
    Order,
    top_n_distinct_values,
    with_global_row_number,
    top_n_per_group,
    top_n_rows,
)
from jetstrata.plans import inputs
from jetstrata.plans.silver.yearly import write_year
from jetstrata.sources.layer import Lake
from jetstrata.sources.scratch import materialise

# Zero-padded time strings sort chronologically.
NIGHT_START_TIME = "23:00"


def is_flown_after(day: date) -> Column:
    """Return whether the flight date is after `day`."""
    return col(DATE) > lit(day)


def is_night_departure() -> Column:
    """Return whether a flight departed between 23:01 and 23:59."""
    return col(DEP_TIME) > NIGHT_START_TIME


def descending_order_by(column: str) -> Order:
    """Build a deterministic sort order: `column` descending, other flight columns breaking ties."""
    return [desc(column), *(name for name in FLIGHT_COLUMNS if name != column)]


def get_latest_night_departures(
    flights: DataFrame, after: date, count: int = 10
) -> DataFrame:
    """Return the latest night departures by time of day among flights after the given date."""
    night_departures = flights.filter(is_flown_after(after) & is_night_departure())
    return top_n_rows(night_departures, descending_order_by(DEP_TIME), count)


def get_top_delays_by_origin(flights: DataFrame, count: int = 10) -> DataFrame:
    """Return the distinct, complete flights with the largest departure delays per origin.

    The second pass checks completeness last, so only two fields are parsed for most raw rows.
    """
    top_delays = materialise(
        top_n_distinct_values(drop_incomplete(flights), [ORIGIN], DELAY, count)
    )
    candidates = drop_incomplete(
        join_lookup(flights, top_delays, [ORIGIN, DELAY], "left_semi")
    )
    return top_n_per_group(
        candidates.distinct(), [ORIGIN], descending_order_by(DELAY), count
    )


def flights_after_date(
    spark: SparkSession, data_dir: str, day: date = date(2009, 1, 5)
) -> DataFrame:
    """Return the clean flights dated after `day`.

    Filters on the parsed flight date, not on the year of the source file.
    """
    return inputs.read_clean_flights(spark, data_dir).filter(is_flown_after(day))


def last_flights_of_2019(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the 2019 flights to silver and query the ten latest departures of 31 December.

    Both filters are pushed down to the Parquet scan, and only each task's top rows are sorted.
    """
    raw = inputs.read_raw_flights(spark, data_dir, [2019], ["flights_narrow"])
    silver_flights = write_year(Lake(spark, lake_dir).silver, 2019, raw)
    return get_latest_night_departures(silver_flights, after=date(2019, 12, 30))


def last_flights_each_year(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank each year's departures after 23:00 on 31 December and keep the latest `count`.

    Ties are broken by the other columns, so the ranks are deterministic.
    """
    is_year_end_night = (
        (month(DATE) == 12) & (dayofmonth(DATE) == 31) & is_night_departure()
    )
    flights = inputs.read_clean_flights(spark, data_dir, is_year_end_night).select(
        flight_year(), "*"
    )
    latest = top_n_per_group(flights, [YEAR], descending_order_by(DEP_TIME), count)
    return latest.select(YEAR, RANK_COLUMN, *FLIGHT_COLUMNS)


def late_departures_sorted(
    spark: SparkSession, data_dir: str, day: date = date(2009, 12, 30)
) -> DataFrame:
    """Rank all departures after 23:00 by descending time of day, for dates after `day`.

    `day` itself is excluded. Ranks are consecutive, so the result can be paginated.
    """
    flights = inputs.read_clean_flights(
        spark, data_dir, is_night_departure() & is_flown_after(day)
    )
    return with_global_row_number(flights, descending_order_by(DEP_TIME)).orderBy(
        RANK_COLUMN
    )


def worst_delays_per_airport(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank each origin's flights by departure delay and keep the top `count`.

    Rows are deduplicated so that a repeated report cannot take several ranks.
    """
    return get_top_delays_by_origin(inputs.read_typed_flights(spark, data_dir), count)
