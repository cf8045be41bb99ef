"""Cross-field consistency checks on the time columns of each raw row.

The files record most events twice: as a clock time and as an offset in minutes from another event.
Silver retains only some of these columns, so an incorrect delay or air time can only be caught here.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from jetstrata.functions.clock import MINUTES_PER_DAY, minute_of_day
from jetstrata.functions.parsing import is_written_as_2400, parse_clock, parse_integer
from jetstrata.plans import inputs
from jetstrata.sources.tables import CAUSE_COLUMNS

# Maps each clock time to the start time and offset in minutes that should add up to it.
CLOCK_RULES = {
    "dep_time": ("crs_dep_time", "dep_delay"),
    "wheels_off": ("dep_time", "taxi_out"),
    "wheels_on": ("wheels_off", "air_time"),
    "arr_time": ("wheels_on", "taxi_in"),
}
# Maps each total duration to the component durations that should add up to it.
SUM_RULES = {
    "actual_elapsed_time": ("taxi_out", "air_time", "taxi_in"),
    "arr_delay": tuple(CAUSE_COLUMNS.values()),
}


def contradictions(raw: DataFrame) -> DataFrame:
    """Count checkable rows and rule violations per file and validated column."""
    diffs = {
        name: pmod(
            _parse_minute_of_day(start)
            + _parse_minutes(offset)
            - _parse_minute_of_day(name),
            lit(MINUTES_PER_DAY),
        )
        for name, (start, offset) in CLOCK_RULES.items()
    } | {
        name: sum(map(_parse_minutes, parts), -_parse_minutes(name))
        for name, parts in SUM_RULES.items()
    }

    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(diff).alias("rows_checked"),
            count(when(diff != 0, True)).alias("rows_broken"),
        )
        for name, diff in diffs.items()
    ]
    file_summaries = raw.groupBy("source_file").agg(array(*summaries).alias("rules"))
    return file_summaries.select("source_file", inline("rules"))


def _parse_minute_of_day(name: str) -> Column:
    text = col(name)
    return coalesce(minute_of_day(parse_clock(text)), when(is_written_as_2400(text), 0))


def _parse_minutes(name: str) -> Column:
    return parse_integer(col(name)).cast("bigint")


def flight_time_consistency(
    spark: SparkSession, data_dir: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Count rows with inconsistent clock times, delays and durations in each yearly file.

    Returns one row per file and validated column. A rule checks no rows if the file's schema lacks
    a required column. `years` defaults to all delivered yearly files.
    """
    return contradictions(inputs.read_raw_flights(spark, data_dir, years))
