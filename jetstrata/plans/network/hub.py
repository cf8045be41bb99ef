"""Reachability from the main hub, defined as the origin with the most flights across all years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from jetstrata.columns import AIR_TIME, AIRPORT, DATE, DEST, DISTANCE, ORIGIN, YEAR
from jetstrata.functions.clock import as_timestamp, departed_minute, flight_year
from jetstrata.functions.punctuality import flight_count
from jetstrata.operators import graphs
from jetstrata.operators.ranking import most_frequent
from jetstrata.plans import inputs
from jetstrata.sources.scratch import materialise

_EDGE_COLUMNS = {ORIGIN: "src", DEST: "dst"}


def shortest_routes(flights: DataFrame) -> DataFrame:
    """Compute the minimum legs and miles from the hub to each reachable airport, per year.

    A leg's length is the mode of its positive reported distances, which is robust to bad records.
    """
    distance_counts = materialise(
        flights.withColumnsRenamed(_EDGE_COLUMNS)
        .groupBy(flight_year(), "src", "dst", DISTANCE)
        .agg(flight_count())
    )
    hub = _busiest_origin(distance_counts)
    legs = (
        distance_counts.filter(col(DISTANCE) > 0)
        .groupBy(YEAR, "src", "dst")
        .agg(lit(1).alias("legs"), most_frequent(DISTANCE, "flights").alias("miles"))
    )
    # Search two graphs per year, one for each edge cost measure.
    measures = ["legs", "miles"]
    edges = legs.unpivot([YEAR, "src", "dst"], measures, "measure", "cost")
    costs = graphs.shortest_path_costs(edges, [YEAR, "measure"], hub).filter(
        col("node") != hub
    )
    legs, miles = (
        F.min(when(col("measure") == name, col("value"))) for name in measures
    )
    return costs.groupBy(YEAR, lit(hub).alias("hub"), col("node").alias(AIRPORT)).agg(
        legs.cast("int").alias("fewest_legs"), miles.alias("fewest_miles")
    )


def earliest_arrivals(flights: DataFrame, transfer_minutes: int = 30) -> DataFrame:
    """Compute the earliest arrival from the hub at each airport, using a single day's flights."""
    air_time = when(col(AIR_TIME) > 0, col(AIR_TIME).cast("bigint"))
    departures = materialise(
        flights.withColumnsRenamed(_EDGE_COLUMNS)
        .groupBy(DATE, "src", "dst", departed_minute().alias("leaves"))
        .agg(flight_count(), F.min(air_time).alias("fastest"))
    )
    hub = _busiest_origin(departures)
    # A node's value is the earliest possible onward departure: arrival time plus transfer time.
    edges = departures.filter(col("fastest").isNotNull()).select(
        DATE,
        "src",
        "dst",
        col("leaves").alias("opens"),
        col("leaves").alias("closes"),
        (col("fastest") + transfer_minutes).alias("cost"),
    )
    ready_times = graphs.shortest_path_costs(edges, [DATE], hub, start=graphs.MIN_TIME)
    return ready_times.filter(col("node") != hub).select(
        DATE,
        lit(hub).alias("hub"),
        col("node").alias(AIRPORT),
        as_timestamp(col("value") - transfer_minutes).alias("earliest_arrival"),
    )


def _busiest_origin(flight_counts: DataFrame) -> str:
    """Return the `src` with the most `flights`, breaking ties alphabetically, or '' if empty."""
    origin_counts = flight_counts.groupBy("src").agg(F.sum("flights").alias("flights"))
    busiest = origin_counts.orderBy(desc("flights"), "src").first()
    return busiest.src if busiest else ""


def hub_shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's shortest-path distance from the hub in legs and in miles, per year.

    The two minimums may come from different paths. Unreachable airports are omitted.
    """
    return shortest_routes(inputs.read_clean_flights(spark, data_dir))


def hub_earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest possible arrival time at each airport from the hub, per day.

    Itineraries use actual flight times, may mix carriers and require at least 30 minutes per
    transfer.
    """
    return earliest_arrivals(inputs.read_clean_flights(spark, data_dir))
