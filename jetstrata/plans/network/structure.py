"""Route network topology and how it changes over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, least, lit, when

from jetstrata.columns import AIRPORT, CARRIER, DEST, ORIGIN, ROUTE, YEAR, YEAR_MONTH
from jetstrata.functions.clock import flight_year, year_and_month
from jetstrata.functions.punctuality import flight_count
from jetstrata.operators import graphs
from jetstrata.plans import inputs
from jetstrata.sources.scratch import materialise


def find_route_changes(flights: DataFrame, years: range) -> DataFrame:
    """Find the carrier routes opened or closed in each of `years` relative to the previous year."""
    route_counts = flights.groupBy(flight_year(), CARRIER, *ROUTE).agg(flight_count())
    # Each year's counts feed two year-over-year comparisons: its own and the following year's.
    exploded = route_counts.withColumn("years_ago", explode(lit([0, 1])))
    return (
        exploded.groupBy((col(YEAR) + col("years_ago")).alias(YEAR), CARRIER, *ROUTE)
        .agg(
            count("*").alias("years_flown"),
            when(F.max("years_ago") == 0, "opened")
            .otherwise("closed")
            .alias("route_change"),
            F.max("flights").alias("flights"),
        )
        .filter(col(YEAR).isin(*years) & (col("years_flown") == 1))
        .drop("years_flown")
    )


def rank_airports(flights: DataFrame) -> DataFrame:
    """Compute each airport's PageRank `score` per year, weighting edges by flight count."""
    edges = flights.groupBy(
        flight_year(), col(ORIGIN).alias("src"), col(DEST).alias("dst")
    ).agg(count("*").alias("weight"))
    return graphs.pagerank(materialise(edges), [YEAR]).toDF(YEAR, AIRPORT, "score")


def network_components(flights: DataFrame) -> DataFrame:
    """Return each airport's connected `component` and its size, per month and carrier.

    A component is identified by its alphabetically first airport code.
    """
    group_keys = [*YEAR_MONTH, CARRIER]
    edges = flights.select(
        *year_and_month(),
        CARRIER,
        least(*ROUTE).alias("src"),
        greatest(*ROUTE).alias("dst")
    )
    components = graphs.connected_components(materialise(edges.distinct()), group_keys)
    airports = materialise(components.toDF(*group_keys, AIRPORT, "component"))
    sizes = airports.groupBy(*group_keys, "component").agg(
        count("*").alias("component_size")
    )
    airports_with_sizes = airports.join(sizes, [*group_keys, "component"])
    return airports_with_sizes.select(*airports.columns, "component_size")


def route_openings_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each carrier's year-over-year route openings and closures.

    A route suspended for a year is reported as closed and then as opened.
    """
    return find_route_changes(
        inputs.read_clean_flights(spark, data_dir), inputs.YEARS[1:]
    )


def airport_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in each year's flight network.

    Unlike a flight count, PageRank gives more weight to flights from highly ranked airports.
    """
    return rank_airports(inputs.read_clean_flights(spark, data_dir))


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each airport with its connected component in each carrier's monthly network.

    A passenger cannot travel between two components using that carrier alone.
    """
    return network_components(inputs.read_clean_flights(spark, data_dir))
