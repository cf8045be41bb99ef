"""Time-based departure analysis: timestamps, congestion, connections and next departures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from jetstrata.columns import (
    AIR_TIME,
    AIRPORT,
    CARRIER,
    DATE,
    DEP_TIME,
    DEST,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHT_NUMBER,
    ORIGIN,
    ROUTE,
    YEAR,
)
from jetstrata.functions import clock
from jetstrata.functions.parsing import parse_clock, parse_flag
from jetstrata.functions.punctuality import flight_count, total_delay
from jetstrata.operators.conform import conform, drop_incomplete
from jetstrata.operators.timeline import MINUTE, with_next_event, with_range_sums
from jetstrata.plans import inputs
from jetstrata.sources.scratch import materialise
from jetstrata.sources.tables import read_table


def with_timestamps(flights: DataFrame) -> DataFrame:
    """Add `clock_at` (departure time of day on 1970-01-01), `scheduled_at` and `departed_at`."""
    return flights.withColumns(
        {
            "clock_at": clock.as_timestamp(clock.minute_of_day(col(DEP_TIME))),
            "scheduled_at": clock.as_timestamp(clock.scheduled_minute()),
            "departed_at": clock.as_timestamp(clock.departed_minute()),
        }
    )


def with_prior_traffic(flights: DataFrame, lookback_minutes: int = 60) -> DataFrame:
    """Deduplicate flights and add the origin's trailing-window departure count and mean delay."""
    departures = (
        flights.select(*FLIGHT_COLUMNS)
        .distinct()
        .withColumn(MINUTE, clock.departed_minute())
    )
    per_minute = departures.groupBy(MINUTE, ORIGIN).agg(flight_count(), total_delay())
    sum_columns = {"prior_departures": "flights", "prior_delay": "total_delay"}
    prior_traffic = with_range_sums(
        per_minute, [ORIGIN], (-lookback_minutes, -1), sum_columns
    )
    return departures.join(prior_traffic, [MINUTE, ORIGIN], "left").select(
        *FLIGHT_COLUMNS,
        "prior_departures",
        try_divide("prior_delay", "prior_departures").alias("prior_mean_delay"),
    )


def count_connections(
    flights: DataFrame, layover_range: tuple[int, int] = (30, 180)
) -> DataFrame:
    """Count the connections available to inbound flights per year, carrier and airport.

    A connection departs within `layover_range` minutes after the arrival and does not return to
    the inbound flight's origin. To avoid a pairwise self-join, each arrival counts all departures
    in its layover window and subtracts the return flights.
    """
    departed = col(MINUTE)
    event_schema = f"{AIRPORT} string, other_end string, {MINUTE} bigint, {YEAR} int, lands boolean"
    events = array(
        struct(DEST, ORIGIN, departed + col(AIR_TIME), year(DATE), lit(True)).cast(
            f"struct<{event_schema}>"
        ),
        struct(ORIGIN, DEST, departed, lit(None), lit(False)).cast(
            f"struct<{event_schema}>"
        ),
    )
    per_minute = (
        flights.select(*FLIGHT_COLUMNS)
        .filter(col(AIR_TIME) > 0)
        .distinct()
        .withColumn(MINUTE, clock.departed_minute())
        .select(CARRIER, inline(events))
        .groupBy(MINUTE, CARRIER, AIRPORT, "other_end", YEAR)
        .agg(
            count_if("lands").alias("inbound"),
            count_if(~col("lands")).alias("outbound"),
        )
    )
    window_counts = with_range_sums(
        per_minute,
        [CARRIER, AIRPORT],
        layover_range,
        sums={"onward": "outbound", "back": "outbound"},
        narrowed_by={"back": "other_end"},
    )
    inbound = col("inbound")
    connections_per_flight = col("onward") - col("back")
    return (
        window_counts.filter(inbound > 0)
        .groupBy(YEAR, CARRIER, AIRPORT)
        .agg(
            F.sum(inbound).alias("inbound_flights"),
            F.sum(when(connections_per_flight > 0, inbound).otherwise(0)).alias(
                "connected_flights"
            ),
            F.sum(inbound * connections_per_flight).alias("connections"),
        )
    )


def cancelled_flights(raw: DataFrame) -> DataFrame:
    """Return the distinct keys of cancelled flights with their scheduled departure `minute`."""
    scheduled_time = parse_clock(col("crs_dep_time")).alias("due")
    typed = conform(raw.filter(parse_flag(col("cancelled"))), keep=[scheduled_time])
    scheduled_minute = clock.to_epoch_minute(col(DATE), clock.minute_of_day(col("due")))
    cancelled = typed.select(*FLIGHT_KEY, scheduled_minute.alias(MINUTE))
    return drop_incomplete(cancelled, cancelled.columns).distinct()


def find_next_departures(cancelled: DataFrame, flights: DataFrame) -> DataFrame:
    """Match each cancelled flight to its route's first departure at or after its scheduled time."""
    departures = flights.select(
        *ROUTE, clock.departed_minute().alias(MINUTE), CARRIER, FLIGHT_NUMBER
    )
    next_departure = col("next")
    return with_next_event(materialise(cancelled), departures, ROUTE).select(
        *FLIGHT_KEY,
        clock.as_timestamp(col(MINUTE)).alias("scheduled_at"),
        clock.as_timestamp(next_departure[MINUTE]).alias("next_departed_at"),
        next_departure[CARRIER].alias("next_carrier"),
        next_departure[FLIGHT_NUMBER].alias("next_number"),
        (next_departure[MINUTE] - col(MINUTE)).alias("wait_minutes"),
    )


def departure_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add scheduled and actual departure timestamps to each clean flight.

    The flight date is the scheduled date, so a delayed flight may depart on a later day.
    """
    return with_timestamps(inputs.read_clean_flights(spark, data_dir))


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the origin's departure count and mean delay in the prior hour to each distinct flight.

    The window excludes the current minute, so a flight never contributes to its own metrics.
    """
    return with_prior_traffic(inputs.read_clean_flights(spark, data_dir))


def airport_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count possible flight connections per year, carrier and airport.

    Connections use the same carrier and a 30 to 180 minute layover. High counts indicate hubs.
    """
    return count_connections(inputs.read_clean_flights(spark, data_dir))


def cancelled_next_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled flight to the next departure on its route.

    All carriers are considered, so `wait_minutes` is a lower bound on a passenger's wait.
    """
    cancelled = cancelled_flights(read_table(spark, data_dir, "flights_wide"))
    return find_next_departures(cancelled, inputs.read_clean_flights(spark, data_dir))
