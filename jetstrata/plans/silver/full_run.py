"""Build the full silver layer from a bronze directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from jetstrata.operators.dimensions import clean_airports, clean_carriers
from jetstrata.plans.bronze.deliveries import land_all, passing_bronze
from jetstrata.plans.bronze.folder import Bronze
from jetstrata.plans.inputs import YEARS
from jetstrata.plans.silver.dimensions import AIRPORTS, CARRIERS
from jetstrata.plans.silver.yearly import (
    ALL_FLIGHTS,
    write_union,
    write_year,
    yearly_dataset_name,
)
from jetstrata.session import create_local_dataframe, run_concurrently
from jetstrata.sources.layer import Lake, Layer


def build_silver(
    bronze: Bronze, silver: Layer, years: Iterable[int] = YEARS
) -> DataFrame:
    """Write airports, carriers, yearly flights and their union, and return row counts for each.

    Nothing is written unless all input files exist and have the required columns.
    """
    spark = silver.spark
    raw_by_year = bronze.flights_by_year(years)
    dimensions = {
        AIRPORTS: (bronze.airports(), clean_airports),
        CARRIERS: (bronze.carriers(), clean_carriers),
    }

    def load_dimension(name: str) -> tuple[str, int, int]:
        raw_df, clean_fn = dimensions[name]
        return name, raw_df.count(), silver.write(clean_fn(raw_df), name).count()

    def load_year(year: int) -> tuple[str, int, int]:
        # Count rows during the write to avoid a second CSV scan. The write is a single stage,
        # so Spark counts each task once even if it is retried.
        observation = Observation()
        raw_df = raw_by_year[year].observe(observation, count("*").alias("rows"))
        stored_df = write_year(silver, year, raw_df)
        return yearly_dataset_name(year), observation.get["rows"], stored_df.count()

    dimension_counts = run_concurrently(spark, load_dimension, dimensions)
    year_counts = run_concurrently(spark, load_year, raw_by_year)
    total_yearly_rows = sum(rows_written for _, _, rows_written in year_counts)
    union_counts = (
        ALL_FLIGHTS,
        total_yearly_rows,
        write_union(silver, raw_by_year).count(),
    )

    report_df = create_local_dataframe(
        spark,
        [*dimension_counts, *year_counts, union_counts],
        "dataset string, rows_read bigint, rows_written bigint",
    )
    return report_df.withColumn("rows_dropped", col("rows_read") - col("rows_written"))


def silver_full_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the bronze-to-silver pipeline for airports, carriers, yearly flights and their union.

    Returns one row per dataset with the number of rows read, written and dropped.
    """
    with passing_bronze(spark) as bronze:
        land_all(spark, data_dir, bronze.folder)
        return build_silver(bronze, Lake(spark, lake_dir).silver)
