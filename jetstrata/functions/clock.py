"""Date and time arithmetic for flights.

Instants are represented as epoch minutes (whole minutes since 1970-01-01 00:00). All times are
treated as being in one zone, so the session time zone and daylight saving time have no effect.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    month,
    pmod,
    substring,
    unix_date,
    year,
)

from jetstrata.columns import DATE, DELAY, DEP_TIME, MONTH, YEAR

MINUTES_PER_DAY = 24 * 60


def minute_of_day(time_str: Column) -> Column:
    """Convert an `HH:mm` string to minutes since midnight."""
    return substring(time_str, 1, 2).cast("bigint") * 60 + substring(
        time_str, 4, 2
    ).cast("bigint")


def to_epoch_minute(date: Column, minute: Column) -> Column:
    """Convert a date and a minute offset from midnight to epoch minutes."""
    return unix_date(date).cast("bigint") * MINUTES_PER_DAY + minute


def as_timestamp(epoch_minute: Column) -> Column:
    """Convert epoch minutes to a `TIMESTAMP_NTZ`."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_minute * expr("INTERVAL 1 MINUTE")


def scheduled_minute_of_day() -> Column:
    """Return the scheduled departure minute of day: actual time minus delay, modulo 24 hours."""
    return pmod(minute_of_day(col(DEP_TIME)) - col(DELAY), lit(MINUTES_PER_DAY))


def scheduled_hour() -> Column:
    """Return the scheduled departure hour (0-23)."""
    return (scheduled_minute_of_day() / 60).cast("int")


def scheduled_minute() -> Column:
    """Return the scheduled departure in epoch minutes. It always falls on the flight date."""
    return to_epoch_minute(col(DATE), scheduled_minute_of_day())


def departed_minute() -> Column:
    """Return the actual departure in epoch minutes. It may fall before or after the flight date."""
    return scheduled_minute() + col(DELAY)


def flight_year() -> Column:
    """Extract the year from the flight date, aliased to match the published schema."""
    return year(DATE).alias(YEAR)


def year_and_month(date_col: str = DATE) -> list[Column]:
    """Extract year and month from a date or timestamp, aliased to match the published schema."""
    return [year(date_col).alias(YEAR), month(date_col).alias(MONTH)]
