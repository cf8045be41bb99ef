"""Enrich flights with carrier names."""

from pyspark.sql import DataFrame, SparkSession

from jetstrata.columns import CARRIER
from jetstrata.operators.conform import conform
from jetstrata.operators.dimensions import replace_carrier_codes, with_carrier_names
from jetstrata.plans import inputs
from jetstrata.sources.layer import Lake

NAMED_FLIGHTS = "flights_with_carrier_names"


def flights_2019_with_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the 2019 file's typed flights, including incomplete ones, to the carrier dimension.

    Flights with an unmatched code are dropped; those whose code has two names are duplicated.
    """
    flights = conform(
        inputs.read_raw_flights(spark, data_dir, [2019], ["flights_narrow"])
    )
    enriched = with_carrier_names(flights, inputs.carriers(spark, data_dir))
    return enriched.select(
        CARRIER, *(name for name in enriched.columns if name != CARRIER)
    )


def silver_flights_carrier_names(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write clean flights to silver with carrier codes replaced by carrier names.

    This is an inner join; use `code_match_audit` to preview which flights it drops or duplicates.
    """
    flights = inputs.read_clean_flights(spark, data_dir)
    carriers = inputs.carriers(spark, data_dir)
    enriched = replace_carrier_codes(flights, carriers)
    return Lake(spark, lake_dir).silver.write(enriched, NAMED_FLIGHTS)
