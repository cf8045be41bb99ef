"""Build one silver flights dataset per yearly file, and their union."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.types import StructType

from jetstrata.columns import FILE_YEAR, FLIGHT_SCHEMA
from jetstrata.operators.conform import (
    clean,
    conform,
    is_complete,
    require_same_schema,
    union_all,
)
from jetstrata.plans import inputs
from jetstrata.plans.bronze.deliveries import (
    land_flight_tables,
    land_flight_text,
    passing_bronze,
)
from jetstrata.plans.bronze.folder import read_flight_files
from jetstrata.plans.silver.redelivered import years_to_replace
from jetstrata.session import create_local_dataframe, run_concurrently
from jetstrata.sources.csv_files import CsvFile
from jetstrata.sources.layer import Lake, Layer
from jetstrata.sources.scratch import working_folder

ALL_FLIGHTS = "flights"

log = logging.getLogger(__name__)


def yearly_dataset_name(year: int) -> str:
    """Return the name of the silver dataset that holds a yearly file's clean flights."""
    return f"df_{year}_final"


def write_year(silver: Layer, year: int, raw_df: DataFrame) -> DataFrame:
    """Clean a year's raw flights, write them to its dataset and return the stored rows."""
    return silver.write(clean(raw_df), yearly_dataset_name(year))


def write_years(silver: Layer, raw_by_year: Mapping[int, DataFrame]) -> None:
    """Clean and write all years concurrently, each from its own source to its own dataset."""
    run_concurrently(
        silver.spark, lambda item: write_year(silver, *item), raw_by_year.items()
    )


def split_into_years(silver: Layer, raw_df: DataFrame, years: Iterable[int]) -> None:
    """Like `write_years`, but for a single source containing all years, which is scanned once."""
    flights_df = clean(raw_df, keep=[inputs.parse_file_year(col("source_file"))])
    silver.write_split(
        flights_df, FILE_YEAR, {year: yearly_dataset_name(year) for year in years}
    )


def read_with_file_years(silver: Layer, years: Iterable[int]) -> DataFrame:
    """Read and union the yearly datasets, adding `file_year` as the first column."""
    schema = StructType.fromDDL(FLIGHT_SCHEMA)
    return union_all(
        silver.read(yearly_dataset_name(year), schema).select(
            lit(year).alias(FILE_YEAR), "*"
        )
        for year in years
    )


def union_years(silver: Layer, years: Iterable[int]) -> DataFrame:
    """Union the yearly datasets without deduplicating. Fails if their schemas differ."""
    dataset_names = [yearly_dataset_name(year) for year in years]
    schema = require_same_schema(
        run_concurrently(silver.spark, silver.read, dataset_names)
    )
    return silver.read_together(dataset_names, schema)


def write_union(silver: Layer, years: Iterable[int]) -> DataFrame:
    """Write the union of the yearly datasets as the `flights` dataset."""
    return silver.write(union_years(silver, years), ALL_FLIGHTS)


def replace_year(silver: Layer, year: int, files: Iterable[CsvFile]) -> bool:
    """Overwrite a year with the clean records in `files`. If none, keep it and return False."""
    raw_df = read_flight_files(silver.spark, files)
    flights_df = clean(raw_df, keep=[lit(year).alias(FILE_YEAR)])
    if year not in years_to_replace(flights_df.limit(1)):
        log.warning(
            "kept %s: the redelivery has no clean record", yearly_dataset_name(year)
        )
        return False
    silver.supersede(flights_df.drop(FILE_YEAR), yearly_dataset_name(year))
    return True


def conform_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the raw flight columns for 2009 to 2019. Unparseable values become null.

    This skips the final filtering step of cleaning, so each raw row yields exactly one row.
    """
    return inputs.read_typed_flights(spark, data_dir)


def silver_flights_by_year(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read each year's CSV file, clean it, and write it as that year's silver dataset.

    Returned rows include `file_year`, which differs from the flight year for late-arriving records.
    """
    silver = Lake(spark, lake_dir).silver
    with passing_bronze(spark) as bronze:
        land_flight_tables(spark, data_dir, bronze.folder)
        write_years(silver, bronze.flights_by_year(inputs.YEARS))
    return read_with_file_years(silver, inputs.YEARS)


def silver_flights_union(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the yearly silver datasets, then union them into the `flights` dataset.

    Duplicate rows are preserved.
    """
    silver = Lake(spark, lake_dir).silver
    split_into_years(silver, inputs.read_raw_flights(spark, data_dir), inputs.YEARS)
    return write_union(silver, inputs.YEARS)


def reconcile_counts(
    raw_df: DataFrame, silver: Layer, years: Sequence[int]
) -> DataFrame:
    """Reconcile independently computed raw, clean and stored row counts per year and for 'all'."""
    datasets_df = create_local_dataframe(
        silver.spark,
        [
            (name, inputs.delivered_file_name(year))
            for year in years
            for name in (str(year), "all")
        ],
        "dataset string, source_file string",
    )
    source_counts_df = (
        conform(raw_df, keep=["source_file"])
        .groupBy("source_file")
        .agg(count("*").alias("raw_rows"), count_if(is_complete()).alias("clean_rows"))
    )
    yearly_df = read_with_file_years(silver, years).select(
        col(FILE_YEAR).cast("string")
    )
    union_df = union_years(silver, years).select(lit("all").alias("dataset"))
    stored_counts_df = (
        union_df.union(yearly_df)
        .groupBy("dataset")
        .agg(count("*").alias("stored_rows"))
    )

    count_columns = ("raw_rows", "clean_rows", "stored_rows")
    return (
        datasets_df.join(source_counts_df, "source_file", "left")
        .unionByName(stored_counts_df, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns))
        .withColumn("balanced", col("stored_rows") == col("clean_rows"))
    )


def union_count_reconcile(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load all years and reconcile raw, clean and stored row counts for each year and the union.

    `balanced` is false wherever the stored count differs from the clean count.
    """
    silver = Lake(spark, lake_dir).silver
    raw_df = inputs.read_raw_flights(spark, data_dir)
    split_into_years(silver, raw_df, inputs.YEARS)
    return reconcile_counts(raw_df, silver, inputs.YEARS)


def silver_replace_year(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, year: int = 2013
) -> DataFrame:
    """Load all years, then overwrite one from its redelivered file, leaving the others unchanged.

    The existing data is preserved if the file is missing or has no clean records.
    """
    silver = Lake(spark, lake_dir).silver
    split_into_years(silver, inputs.read_raw_flights(spark, data_dir), inputs.YEARS)
    with working_folder(spark) as scratch_dir:
        file_filter = inputs.is_file_for_years([year], "file_name")
        replace_year(
            silver, year, land_flight_text(spark, data_dir, scratch_dir, file_filter)
        )
    return read_with_file_years(silver, inputs.YEARS)
