"""Job inputs: readers that return the source tables as raw, typed or clean rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, substring, when

from jetstrata.columns import FILE_YEAR
from jetstrata.operators.conform import (
    COLUMN_ALIASES,
    normalize_column_names,
    conform,
    drop_incomplete,
)
from jetstrata.operators.dimensions import clean_airports, clean_carriers
from jetstrata.sources.tables import read_table, read_tables

YEARS = range(2009, 2020)
FLIGHT_TABLES = ("flights_wide", "flights_narrow")

# Years whose file was delivered under the wrong name.
MISNAMED_FILES = {2020: "20.csv"}


def canonical_file_name(year: int) -> str:
    """Return the canonical name of a year's flight file."""
    return f"{year}.csv"


def delivered_file_name(year: int) -> str:
    """Return the name under which a year's flight file was delivered."""
    return MISNAMED_FILES.get(year, canonical_file_name(year))


def parse_file_year(file_name: Column) -> Column:
    """Parse `file_year` from a file name. This is the inverse of `delivered_file_name`."""
    overrides = (when(file_name == name, year) for year, name in MISNAMED_FILES.items())
    return coalesce(*overrides, substring(file_name, 1, 4).try_cast("int")).alias(
        FILE_YEAR
    )


def is_file_for_years(
    years: Iterable[int] | None, column: str = "source_file"
) -> Column:
    """Return whether `column` names the delivered file for one of `years` (any year if None)."""
    file_name = col(column)
    if years is None:
        return file_name.rlike(r"^[0-9]{4}\.csv\z") | file_name.isin(
            *MISNAMED_FILES.values()
        )
    return file_name.isin([delivered_file_name(year) for year in years])


def read_raw_flights(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] | None = YEARS,
    tables: Sequence[str] = FLIGHT_TABLES,
) -> DataFrame:
    """Read flights as strings from the files for `years`, or from all yearly files if None.

    Columns missing from a source schema are null in that source's rows.
    """
    raw = read_tables(spark, data_dir, tables)
    for old_name, new_name in COLUMN_ALIASES.items():
        if {old_name, new_name} <= set(raw.columns):
            raw = raw.withColumn(old_name, coalesce(old_name, new_name)).drop(new_name)
    return normalize_column_names(raw).filter(is_file_for_years(years))


def read_typed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed flights for 2009 to 2019, including incomplete rows and duplicates."""
    return conform(read_raw_flights(spark, data_dir))


def read_clean_flights(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read typed, complete flights for 2009 to 2019, including duplicates.

    A selective `predicate` on the typed columns avoids parsing the other fields of dropped rows.
    """
    typed = read_typed_flights(spark, data_dir)
    return drop_incomplete(typed if predicate is None else typed.filter(predicate))


def carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the carrier dimension."""
    return clean_carriers(read_table(spark, data_dir, "carriers_raw"))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the airport dimension."""
    return clean_airports(read_table(spark, data_dir, "airports_raw"))
