"""Track aircraft rotations from leg to leg, using the reports that include a tail number.

A carrier may attribute a delay to a late inbound aircraft. Such a claim is supported if the
aircraft's previous leg was scheduled to depart at most a day earlier and arrived late at this leg's
origin. Supported minutes are capped at that leg's arrival delay and this leg's departure delay.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    trim,
    upper,
    when,
)

from jetstrata.columns import CARRIER, DATE, DELAY, DEST, FLIGHT_KEY, ORIGIN, YEAR
from jetstrata.functions import clock
from jetstrata.functions.parsing import (
    non_empty,
    parse_clock,
    parse_flag,
    parse_integer,
)
from jetstrata.operators.conform import conform, drop_incomplete
from jetstrata.operators.graphs import resolve_roots
from jetstrata.operators.quantiles import exact_percentiles
from jetstrata.operators.timeline import MINUTE, with_next_event
from jetstrata.sources.scratch import materialise, create_scratch_folder
from jetstrata.sources.tables import read_table

TAIL = "tail_num"


def get_flown_legs(raw: DataFrame) -> DataFrame:
    """Keep the latest report of each leg, then drop cancelled legs and those with no tail number.

    `left` and `arrived` are epoch minutes, or null if a required time or delay cannot be parsed.
    """
    typed = conform(
        raw,
        keep=[
            "report_id",
            non_empty(upper(trim(TAIL))).alias(TAIL),
            parse_flag(col("cancelled")).alias("cancelled"),
            parse_clock(col("crs_dep_time")).alias("due"),
            clock.minute_of_day(parse_clock(col("crs_arr_time"))).alias("due_in"),
            parse_integer(col("arr_delay")).alias("arrival_delay"),
            parse_integer(col("late_aircraft_delay")).alias("claimed"),
        ],
    )
    leg_key = [*FLIGHT_KEY, "due"]
    report = struct(
        "report_id", TAIL, "cancelled", DELAY, "arrival_delay", "claimed", "due_in"
    )
    scheduled_departure = clock.to_epoch_minute(
        col(DATE), clock.minute_of_day(col("due"))
    )
    scheduled_duration = pmod(
        col("due_in") - col("due_out"), lit(clock.MINUTES_PER_DAY)
    )
    return (
        drop_incomplete(typed, leg_key)
        .groupBy(leg_key)
        .agg(F.max(report).alias("last"))
        .select(*FLIGHT_KEY, scheduled_departure.alias("due_out"), "last.*")
        .filter(isnotnull(TAIL) & ~col("cancelled"))
        .withColumn("left", col("due_out") + col(DELAY))
        .withColumn(
            "arrived", col("due_out") + scheduled_duration + col("arrival_delay")
        )
        .drop("due_in")
        .fillna(0, [DELAY, "arrival_delay", "claimed"])
    )


def with_previous_leg(target_legs: DataFrame, legs: DataFrame) -> DataFrame:
    """Add the aircraft's previous leg by scheduled departure to `target_legs` as struct `before`.

    The struct `inbound` holds the same leg if it ended at this origin and was scheduled at most a
    day earlier. Ties go to the lowest `report_id`. Both DataFrames should be materialised.
    """
    # Negate the times so that the forward as-of join finds the previous event.
    probes = target_legs.withColumn(MINUTE, 1 - col("due_out"))
    payload_columns = "report_id", DEST, "due_out", "arrived", "arrival_delay"
    events = legs.select(TAIL, (-col("due_out")).alias(MINUTE), *payload_columns)
    previous_leg = col("next")
    is_recent = col("due_out") - previous_leg.due_out <= clock.MINUTES_PER_DAY
    inbound = when(is_recent & (previous_leg[DEST] == col(ORIGIN)), previous_leg)
    joined = with_next_event(probes, events, [TAIL])
    return joined.select(
        *target_legs.columns, previous_leg.alias("before"), inbound.alias("inbound")
    )


def validate_late_aircraft_delays(legs: DataFrame) -> DataFrame:
    """Return the legs that claim a late-aircraft delay, with their `supported` minutes.

    `inbound` is the report ID of the aircraft's previous leg, if it ended at this origin and was
    scheduled at most a day earlier. `legs` should be materialised.
    """
    capped_minutes = least("claimed", DELAY, coalesce("inbound.arrival_delay", lit(0)))
    return with_previous_leg(legs.filter(col("claimed") > 0), legs).select(
        *legs.columns,
        col("inbound.report_id").alias("inbound"),
        greatest(capped_minutes, lit(0)).alias("supported"),
    )


def find_rotation_breaks(legs: DataFrame) -> DataFrame:
    """Return the materialised `legs` whose origin is not the aircraft's previous destination."""
    previous_leg = col("before")
    return (
        with_previous_leg(legs, legs)
        .filter(previous_leg[DEST] != col(ORIGIN))
        .select(
            "report_id",
            TAIL,
            *FLIGHT_KEY,
            previous_leg.report_id.alias("previous_report_id"),
            previous_leg[DEST].alias("last_airport"),
            (col("due_out") - previous_leg.due_out).alias("gap_minutes"),
        )
    )


def turnaround_times(legs: DataFrame) -> DataFrame:
    """Compute turnaround counts and percentiles per year and airport from materialised `legs`."""
    ground_minutes = (col("left") - col("inbound.arrived")).alias("minutes")
    turnarounds = with_previous_leg(legs, legs).select(
        clock.flight_year(), ORIGIN, ground_minutes
    )
    percentiles = exact_percentiles(
        turnarounds.filter("minutes >= 0"), [YEAR, ORIGIN], "minutes", [10, 50, 90]
    )
    return percentiles.withColumnRenamed("rows", "turns")


def aircraft_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace delay chains by tail number and attribute the propagated minutes to each root leg.

    Returns one row per leg that propagated a delay without inheriting one, for any chain length.
    """
    folder = create_scratch_folder(spark, "chains")
    legs = _materialise_legs(spark, data_dir, folder)
    supported_claims = validate_late_aircraft_delays(legs).filter(col("supported") > 0)
    edges = supported_claims.selectExpr(
        "report_id AS node", "inbound AS parent", "supported", "due_out"
    )
    chains = resolve_roots(edges, [], folder).groupBy(col("parent").alias("report_id"))
    totals = chains.agg(
        count("*").alias("delayed_flights"),
        F.sum("supported").alias("knock_on_minutes"),
        clock.as_timestamp(F.max("due_out")).alias("last_scheduled_at"),
    )
    return legs.select("report_id", TAIL, *FLIGHT_KEY, "arrival_delay").join(
        totals, "report_id"
    )


def late_aircraft_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's claimed late-aircraft minutes with those its rotations support.

    One row per year and carrier. `without_inbound` indicates missing reports, not false claims.
    """
    by_carrier = validate_late_aircraft_delays(
        _materialise_legs(spark, data_dir)
    ).groupBy(clock.flight_year(), CARRIER)
    return by_carrier.agg(
        count("*").alias("claims"),
        count_if(isnull("inbound")).alias("without_inbound"),
        count_if(col("supported") == col("claimed")).alias("fully_supported"),
        F.sum("claimed").alias("claimed_minutes"),
        F.sum("supported").alias("supported_minutes"),
    )


def aircraft_rotation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the legs that do not depart from the airport where their aircraft last landed.

    Each indicates a wrong tail number or a missing report for a leg from `last_airport` to this
    origin. `gap_minutes` is the time between the two scheduled departures.
    """
    return find_rotation_breaks(_materialise_legs(spark, data_dir))


def airport_turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aircraft ground time between arrival and next departure, per year and airport.

    `p10`, `p50` and `p90` are exact, and `p10` shows how tight a schedule can be. Turnarounds with
    unparseable times or a negative duration are excluded.
    """
    return turnaround_times(_materialise_legs(spark, data_dir))


def _materialise_legs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    return materialise(
        get_flown_legs(read_table(spark, data_dir, "aircraft_legs")), folder
    )
