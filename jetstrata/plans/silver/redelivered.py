"""Read redelivered yearly files and determine which years they replace."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jetstrata.columns import FILE_YEAR
from jetstrata.operators.conform import clean
from jetstrata.plans import inputs
from jetstrata.plans.bronze.deliveries import TextDelivery, land_flight_text
from jetstrata.plans.bronze.folder import read_flight_files
from jetstrata.sources.scratch import materialise, working_folder
from jetstrata.sources.tables import read_table


class Redelivery(NamedTuple):
    """The years with a redelivered file, and those files' clean flights with their `file_year`."""

    years: list[int]
    flights: DataFrame


def read_redelivery(
    spark: SparkSession,
    data_dir: str,
    delivery: TextDelivery,
    years: Iterable[int] | None,
) -> Redelivery:
    """Read and clean the files for `years` (all years if None), using each file's own header."""
    file_filter = inputs.is_file_for_years(years, "file_name")
    file_year = inputs.parse_file_year(col("file_name"))
    listing_df = (
        read_table(spark, data_dir, delivery.listing)
        .filter(file_filter)
        .select(file_year)
    )
    with working_folder(spark) as scratch_dir:
        raw_df = read_flight_files(
            spark, land_flight_text(spark, data_dir, scratch_dir, file_filter, delivery)
        )
        return Redelivery(
            _distinct_file_years(listing_df),
            materialise(clean(raw_df, keep=[file_year])),
        )


def years_to_replace(flights_df: DataFrame) -> list[int]:
    """Return the years that the redelivered clean flights replace.

    A file with no clean records is treated as a failed delivery and replaces nothing.
    """
    return _distinct_file_years(flights_df)


def _distinct_file_years(df: DataFrame) -> list[int]:
    return sorted(year for (year,) in df.select(FILE_YEAR).distinct().collect())
