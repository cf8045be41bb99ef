"""Gold tables for airport, route and city-pair traffic.

Each table pre-aggregates by carrier. For airports and routes, a group's row count then equals its
carrier count, which avoids a separate distinct count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    posexplode,
    struct,
    try_divide,
    when,
)

from jetstrata.columns import (
    AIR_TIME,
    AIRPORT,
    CARRIER,
    CITY,
    COUNTRY,
    DATE,
    DELAY,
    DEST,
    DISTANCE,
    ORIGIN,
    ROUTE,
    YEAR,
)
from jetstrata.functions.clock import flight_year
from jetstrata.functions.punctuality import flight_count, total_delay
from jetstrata.operators.dimensions import deduplicate_airports
from jetstrata.operators.lookup import broadcast_if_small
from jetstrata.operators.ranking import most_frequent
from jetstrata.plans import inputs
from jetstrata.sources.layer import Lake

AIRPORT_TRAFFIC = "airport_daily_traffic"
ROUTE_SUMMARY = "route_yearly_summary"
CITY_PAIR_TRAFFIC = "city_pair_traffic"


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Aggregate departures, arrivals, carriers and mean departure delay per day and airport."""
    endpoints = flights.select(
        DATE, CARRIER, DELAY, posexplode(array(*ROUTE)).alias("end", AIRPORT)
    )
    is_departure = col("end") == ROUTE.index(ORIGIN)
    per_carrier = endpoints.groupBy(DATE, AIRPORT, CARRIER).agg(
        count_if(is_departure).alias("departures"),
        count_if(~is_departure).alias("arrivals"),
        F.sum(when(is_departure, col(DELAY))).alias("total_delay"),
    )
    return per_carrier.groupBy(DATE, AIRPORT).agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        count("*").alias("carriers"),
        try_divide(F.sum("total_delay"), F.sum("departures")).alias("mean_delay"),
    )


def route_summary(flights: DataFrame) -> DataFrame:
    """Return traffic, mean air time, mean delay and top carrier per year and directed route."""
    total_flights = F.sum("flights")
    return (
        _aggregate_carrier_routes(flights)
        .groupBy(YEAR, *ROUTE)
        .agg(
            total_flights.alias("flights"),
            count("*").alias("carriers"),
            F.sum("total_distance").alias("total_distance"),
            (F.sum("total_air_time") / total_flights).alias("mean_air_time"),
            (F.sum("total_delay") / total_flights).alias("mean_delay"),
            most_frequent(CARRIER, "flights").alias("top_carrier"),
            (F.max("flights") / total_flights).alias("top_share"),
        )
    )


def city_pair_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate traffic per year and unordered city pair, excluding unmatched airports."""
    locations = broadcast_if_small(
        deduplicate_airports(airports).select(
            AIRPORT, struct(COUNTRY, CITY).alias("location")
        )
    )
    location_a = least("start", "end")
    location_b = greatest("start", "end")
    return (
        _aggregate_carrier_routes(flights)
        .join(locations.toDF(ORIGIN, "start"), ORIGIN)
        .join(locations.toDF(DEST, "end"), DEST)
        .groupBy(
            YEAR,
            location_a[COUNTRY].alias("country_a"),
            location_a[CITY].alias("city_a"),
            location_b[COUNTRY].alias("country_b"),
            location_b[CITY].alias("city_b"),
        )
        .agg(
            F.sum("flights").alias("flights"),
            count_distinct(CARRIER).alias("carriers"),
            F.sum("total_distance").alias("total_distance"),
        )
        .withColumn("international", col("country_a") != col("country_b"))
    )


def _aggregate_carrier_routes(flights: DataFrame) -> DataFrame:
    return flights.groupBy(flight_year(), *ROUTE, CARRIER).agg(
        flight_count(),
        total_delay(),
        F.sum(DISTANCE).alias("total_distance"),
        F.sum(AIR_TIME).alias("total_air_time"),
    )


def gold_airport_daily_traffic(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write daily departure and arrival counts per airport.

    Arrivals count on the scheduled departure date, so daily arrival and departure totals match.
    """
    table = airport_traffic(inputs.read_clean_flights(spark, data_dir))
    return Lake(spark, lake_dir).gold.write(table, AIRPORT_TRAFFIC)


def gold_route_yearly_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each route's yearly flight count, mean air time, mean delay and top carrier.

    `top_share` is the top carrier's share of the route's flights.
    """
    table = route_summary(inputs.read_clean_flights(spark, data_dir))
    return Lake(spark, lake_dir).gold.write(table, ROUTE_SUMMARY)


def gold_city_pair_traffic(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write yearly flight counts per city pair, across all airports in each city.

    Both directions are combined to give the size of the city-pair market.
    """
    flights = inputs.read_clean_flights(spark, data_dir)
    airports = inputs.airports(spark, data_dir)
    return Lake(spark, lake_dir).gold.write(
        city_pair_traffic(flights, airports), CITY_PAIR_TRAFFIC
    )
