"""Checks for values that parse successfully but are implausible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from jetstrata.columns import AIR_TIME, DEST, DISTANCE, ORIGIN, ROUTE
from jetstrata.functions.geo import great_circle_miles
from jetstrata.operators.conform import drop_incomplete
from jetstrata.operators.dimensions import get_airport_coordinates
from jetstrata.operators.lookup import broadcast_if_small, join_lookup
from jetstrata.operators.quantiles import median_and_mad
from jetstrata.operators.ranking import most_frequent
from jetstrata.plans import inputs
from jetstrata.sources.scratch import materialise
from jetstrata.sources.tables import read_table


def compare_distances(flights: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Return each route's modal distance, deviating flight count and great-circle distance."""
    routes = (
        flights.groupBy(*ROUTE, DISTANCE)
        .count()
        .groupBy(*ROUTE)
        .agg(
            F.sum("count").alias("flights"),
            most_frequent(DISTANCE, "count").alias("usual_distance"),
            (F.sum("count") - F.max("count")).alias("deviating_flights"),
        )
    )
    coordinates = broadcast_if_small(coordinates)
    miles = great_circle_miles(col("start"), col("end"))
    return (
        routes.join(coordinates.toDF(ORIGIN, "start"), ORIGIN, "left")
        .join(coordinates.toDF(DEST, "end"), DEST, "left")
        .select(*routes.columns, miles.alias("sphere_miles"))
    )


def find_air_time_outliers(
    flights: DataFrame, max_mads: int = 10, min_flights: int = 5
) -> DataFrame:
    """Find flights whose air time is more than `max_mads` MADs from their route's median.

    The median and MAD (median absolute deviation) are used because outliers would skew a mean. The
    MAD has a floor of one minute, and routes with fewer than `min_flights` flights are skipped.
    Incomplete flights are ignored; the second pass applies that filter last to minimise parsing.
    """
    route_stats = median_and_mad(drop_incomplete(flights), ROUTE, AIR_TIME)
    baselines = route_stats.filter(col("rows") >= min_flights).select(
        *ROUTE, col("median").alias("route_median"), col("mad").alias("route_mad")
    )
    deviation = F.abs(col(AIR_TIME) - col("route_median"))
    joined = join_lookup(flights, materialise(baselines), ROUTE)
    return drop_incomplete(
        joined.filter(deviation > max_mads * greatest("route_mad", lit(1.0)))
    )


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's most frequently reported distance with its great-circle distance.

    A large difference suggests an incorrect airport code or coordinates, while `deviating_flights`
    suggests incorrect flight records.
    """
    coordinates = get_airport_coordinates(read_table(spark, data_dir, "airports_raw"))
    return compare_distances(inputs.read_clean_flights(spark, data_dir), coordinates)


def air_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flights whose air time is an outlier relative to their route's median.

    These values pass cleaning but are almost always reporting errors that would skew a mean.
    """
    return find_air_time_outliers(inputs.read_typed_flights(spark, data_dir))
