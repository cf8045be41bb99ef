"""Publish the carrier and airport dimensions to the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from jetstrata.operators.dimensions import (
    clean_airports,
    clean_carriers,
    merge_airport_versions,
)
from jetstrata.plans import inputs
from jetstrata.plans.bronze.deliveries import (
    land_airport_text,
    land_airports,
    land_carriers,
    passing_bronze,
)
from jetstrata.plans.bronze.folder import read_airport_file
from jetstrata.sources.layer import Lake, Layer
from jetstrata.sources.scratch import working_folder

AIRPORTS = "airports"
CARRIERS = "carriers"


def silver_airports(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each valid airport's name, city, country and code to the silver `airports` table.

    Incomplete records and two with known encoding errors are dropped. Duplicate codes are retained.
    """
    with passing_bronze(spark) as bronze:
        land_airports(spark, data_dir, bronze.folder)
        return Lake(spark, lake_dir).silver.write(
            clean_airports(bronze.airports()), AIRPORTS
        )


def silver_carriers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the distinct carrier code and name pairs to the silver `carriers` table.

    Duplicate records are removed here so they cannot cause fan-out when joined to flights.
    """
    with passing_bronze(spark) as bronze:
        land_carriers(spark, data_dir, bronze.folder)
        return Lake(spark, lake_dir).silver.write(
            clean_carriers(bronze.carriers()), CARRIERS
        )


def merge_airport_file(silver: Layer, path: str) -> DataFrame:
    """Merge the headerless airport file at `path` into silver. A failure keeps the old version."""
    updates = clean_airports(read_airport_file(silver.spark, path))
    return silver.supersede(
        merge_airport_versions(silver.read(AIRPORTS), updates), AIRPORTS
    )


def airports_edition_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the newer airport snapshot into silver, recording each record's change status.

    Historical flights reference closed airports, so codes missing from the snapshot are retained.
    """
    silver = Lake(spark, lake_dir).silver
    silver.write(inputs.airports(spark, data_dir), AIRPORTS)
    with working_folder(spark) as scratch_dir:
        return merge_airport_file(
            silver, land_airport_text(spark, data_dir, scratch_dir)
        )
