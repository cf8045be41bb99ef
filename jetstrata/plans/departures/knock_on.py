"""Trace how a delay propagates to later flights of the same aircraft.

The files have no tail numbers, so rotations are inferred. A flight reporting a late-aircraft delay
is matched to the same carrier's most recent late arrival at its origin, by scheduled time, provided
the gap fits a turnaround and the inbound flight arrived before it departed. Each arrival is linked
to at most one flight: the earliest that matches it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct

from jetstrata.columns import (
    CARRIER,
    DATE,
    DELAY,
    DEST,
    FLIGHT_KEY,
    FLIGHT_NUMBER,
    ORIGIN,
)
from jetstrata.functions import clock
from jetstrata.functions.parsing import parse_clock, parse_flag, parse_integer
from jetstrata.operators.conform import conform, drop_incomplete
from jetstrata.operators.graphs import resolve_roots
from jetstrata.operators.timeline import MINUTE, with_next_event
from jetstrata.sources.scratch import materialise, create_scratch_folder
from jetstrata.sources.tables import read_table

# Minimum and maximum scheduled ground time for two legs to count as one aircraft's turnaround.
TURNAROUND_MINUTES = (20, 180)


def late_legs(raw: DataFrame) -> DataFrame:
    """Return one row per non-cancelled flight that arrived late, with times in epoch minutes.

    Reports of the same flight are deduplicated by keeping the one with the largest arrival delay.
    """
    arrival_delay = parse_integer(col("arr_delay"))
    typed = conform(
        raw.filter(arrival_delay > 0),
        keep=[
            "cancelled",
            arrival_delay.alias("arrival_delay"),
            parse_clock(col("crs_dep_time")).alias("due"),
            parse_integer(col("crs_elapsed_time")).alias("duration"),
            coalesce(parse_integer(col("late_aircraft_delay")), lit(0)).alias(
                "inherited"
            ),
        ],
    )
    scheduled_departure = clock.to_epoch_minute(
        col(DATE), clock.minute_of_day(col("due"))
    )
    report_columns = ("arrival_delay", "inherited", DELAY, "duration")
    legs = typed.select(
        scheduled_departure.alias("due_out"), *FLIGHT_KEY, *report_columns, "cancelled"
    )
    scheduled_arrival = col("due_out") + col("duration")
    return (
        drop_incomplete(legs, ["due_out", *FLIGHT_KEY, *report_columns])
        .filter((col("duration") > 0) & ~parse_flag(col("cancelled")))
        .groupBy("due_out", *FLIGHT_KEY)
        .agg(F.max(struct(*report_columns)).alias("report"))
        .select("due_out", *FLIGHT_KEY, "report.*")
        .withColumns(
            {
                "due_in": scheduled_arrival,
                "left": col("due_out") + col(DELAY),
                "arrived": scheduled_arrival + col("arrival_delay"),
            }
        )
    )


def link_propagated_delays(
    legs: DataFrame, turnaround: tuple[int, int] = TURNAROUND_MINUTES
) -> DataFrame:
    """Link each delayed leg (`node`) to its inferred inbound leg (`parent`).

    `minutes` is the reported late-aircraft delay, capped at the parent's arrival delay.
    """
    min_turnaround, max_turnaround = turnaround
    leg = struct("due_out", *FLIGHT_KEY, "arrival_delay")
    # Negate the times so that the forward as-of join finds the previous event.
    claims = legs.filter(col("inherited") > 0).select(
        CARRIER,
        col(ORIGIN).alias("airport"),
        (min_turnaround - col("due_out")).alias(MINUTE),
        leg.alias("node"),
        "left",
        "inherited",
    )
    arrivals = legs.select(
        CARRIER,
        col(DEST).alias("airport"),
        (-col("due_in")).alias(MINUTE),
        "arrived",
        leg.alias("parent"),
    )
    is_valid_turnaround = (
        col("next")[MINUTE] - col(MINUTE) <= max_turnaround - min_turnaround
    ) & (col("next.arrived") <= col("left"))
    propagated_minutes = least("inherited", "next.parent.arrival_delay").alias(
        "minutes"
    )
    return (
        with_next_event(claims, arrivals, [CARRIER, "airport"])
        .filter(is_valid_turnaround)
        .groupBy(col("next.parent").alias("parent"))
        .agg(F.min(struct("node", propagated_minutes)).alias("first_claim"))
        .select("parent", "first_claim.*")
    )


def trace_delay_chains(
    raw: DataFrame, turnaround: tuple[int, int] = TURNAROUND_MINUTES
) -> DataFrame:
    """Return the root flight of each delay chain with the total delay propagated downstream."""
    folder = create_scratch_folder(raw.sparkSession, "chains")
    edges = link_propagated_delays(materialise(late_legs(raw), folder), turnaround)
    chains = (
        resolve_roots(edges, [], folder)
        .groupBy("parent")
        .agg(
            count("*").alias("delayed_flights"),
            F.sum("minutes").alias("knock_on_minutes"),
            F.max("node").alias("last"),
        )
    )
    return chains.select(
        *(f"parent.{name}" for name in FLIGHT_KEY),
        clock.as_timestamp(col("parent.due_out")).alias("scheduled_at"),
        "parent.arrival_delay",
        "delayed_flights",
        "knock_on_minutes",
        col("last")[FLIGHT_NUMBER].alias("last_number"),
        col("last")[DEST].alias("last_destination"),
    )


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flights that started a delay chain and sum the delay minutes they propagated.

    Returns one row per root flight. Preventing these delays would save the most time.
    """
    return trace_delay_chains(read_table(spark, data_dir, "flights_wide"))
