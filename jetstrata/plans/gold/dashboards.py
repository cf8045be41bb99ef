"""Gold tables for dashboards: denormalized flights and delay summaries."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, grouping_id, weekday

from jetstrata.columns import (
    CARRIER,
    CARRIER_NAME,
    DATE,
    DELAY,
    DEST,
    FLIGHT_COLUMNS,
    ORIGIN,
    YEAR,
    YEAR_MONTH,
)
from jetstrata.functions.clock import flight_year, scheduled_hour, year_and_month
from jetstrata.functions.punctuality import (
    flight_count,
    late_count,
    mean_delay,
    total_delay,
)
from jetstrata.operators.dimensions import deduplicate_airports, one_name_per_carrier
from jetstrata.operators.lookup import broadcast_if_small
from jetstrata.plans import inputs
from jetstrata.sources.layer import Lake, Layer, rebalance_by_month, expect_row_count

ENRICHED_FLIGHTS = "flights_enriched"
WEEKDAY_HOUR_DELAYS = "delay_by_weekday_hour"
DELAY_CUBE = "delay_cube"


def enrich_flights(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Join the carrier and airport dimensions, keeping exactly one row per flight.

    Unmatched codes yield nulls. Rows are rebalanced by month first, so the shuffle happens before
    the joined columns triple their size.
    """
    rebalanced = rebalance_by_month(flights.select(*FLIGHT_COLUMNS, *year_and_month()))
    airport_lookup = broadcast_if_small(deduplicate_airports(airports))
    origin_columns = ("origin_name", "origin_city", "origin_country")
    dest_columns = ("dest_name", "dest_city", "dest_country")
    return (
        rebalanced.join(
            broadcast_if_small(one_name_per_carrier(carriers)), CARRIER, "left"
        )
        .join(airport_lookup.toDF(ORIGIN, *origin_columns), ORIGIN, "left")
        .join(airport_lookup.toDF(DEST, *dest_columns), DEST, "left")
        .select(*rebalanced.columns, CARRIER_NAME, *origin_columns, *dest_columns)
    )


def write_enriched(
    gold: Layer, flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Write enriched flights partitioned by month, failing if the row count has changed."""
    observation = Observation()

    def validate_row_count(written: DataFrame) -> None:
        # The observed count saves a scan, but it is missing if Spark skipped an empty input and
        # too high if tasks were retried. Always recount the input before failing the job.
        if (
            not (row_count := written.count())
            or row_count != observation.get["flights"]
        ):
            expect_row_count(flights.count())(written)

    enriched = enrich_flights(
        flights.observe(observation, flight_count()), carriers, airports
    )
    return gold.write(enriched, ENRICHED_FLIGHTS, YEAR_MONTH, validate_row_count)


def weekday_hour_delays(flights: DataFrame) -> DataFrame:
    """Count flights in each delay bucket per weekday (Monday is 1) and scheduled hour."""
    delay = col(DELAY)
    buckets = {
        "early": delay < 0,
        "delay_0_14": delay.between(0, 14),
        "delay_15_59": delay.between(15, 59),
        "delay_60_179": delay.between(60, 179),
        "delay_180_up": delay >= 180,
    }
    counts = [count_if(condition).alias(name) for name, condition in buckets.items()]
    keys = [
        (weekday(DATE) + 1).alias("day_of_week"),
        scheduled_hour().alias("scheduled_hour"),
    ]
    return flights.groupBy(*keys).agg(flight_count(), *counts, mean_delay())


def delay_cube(flights: DataFrame) -> DataFrame:
    """Aggregate delay metrics by year, carrier and origin with all subtotals.

    `total_level` is a bitmask of the rolled-up dimensions: year (4), carrier (2) and origin (1).
    The cube expands its input eightfold, so flights are pre-aggregated by year, carrier and route.
    """
    totals = flights.groupBy(flight_year(), CARRIER, ORIGIN, DEST).agg(
        flight_count(), late_count(), total_delay()
    )
    cube = totals.cube(YEAR, CARRIER, ORIGIN).agg(
        F.sum("flights").alias("flights"),
        F.sum("late_flights").alias("late_flights"),
        (F.sum("total_delay") / F.sum("flights")).alias("mean_delay"),
        count_distinct(DEST).alias("destinations"),
        grouping_id().cast("int").alias("total_level"),
    )
    return cube.select("total_level", *cube.drop("total_level").columns)


def gold_flights_enriched(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write one row per clean flight with carrier and airport names, partitioned by month.

    Dashboards read this table to avoid joining dimensions that have missing and duplicate keys.
    """
    return write_enriched(
        Lake(spark, lake_dir).gold,
        inputs.read_clean_flights(spark, data_dir),
        inputs.carriers(spark, data_dir),
        inputs.airports(spark, data_dir),
    )


def gold_delay_by_weekday_hour(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a delay histogram for each weekday and scheduled departure hour.

    The scheduled hour is used because that is what a traveller can choose.
    """
    table = weekday_hour_delays(inputs.read_clean_flights(spark, data_dir))
    return Lake(spark, lake_dir).gold.write(table, WEEKDAY_HOUR_DELAYS)


def gold_delay_cube(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write delay metrics for every combination of year, carrier and origin, including totals.

    Distinct destination counts are not additive, so each subtotal is precomputed.
    """
    table = delay_cube(inputs.read_clean_flights(spark, data_dir))
    return Lake(spark, lake_dir).gold.write(table, DELAY_CUBE)
