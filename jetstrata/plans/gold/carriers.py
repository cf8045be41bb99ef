"""Gold tables for carrier punctuality, cancellations and delay causes."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, desc, lit, rank

from jetstrata.columns import CARRIER, CARRIER_NAME, DATE, DELAY, YEAR, YEAR_MONTH
from jetstrata.functions.clock import flight_year, year_and_month
from jetstrata.functions.parsing import parse_flag, parse_integer
from jetstrata.functions.punctuality import (
    flight_count,
    is_late,
    late_count,
    max_delay,
    mean_delay,
)
from jetstrata.operators.conform import conform, drop_incomplete
from jetstrata.operators.dimensions import one_name_per_carrier
from jetstrata.plans import inputs
from jetstrata.sources.layer import Lake
from jetstrata.sources.tables import CAUSE_COLUMNS, read_table

MONTHLY_DELAYS = "carrier_monthly_delays"
YEARLY_RANKING = "carrier_yearly_ranking"
CANCELLATIONS = "cancellations"
DELAY_CAUSES = "delay_causes"
ARRIVAL_PUNCTUALITY = "arrival_punctuality"

# Maps each cancellation code to its output count column.
CANCELLATION_REASONS = {
    "A": "by_carrier",
    "B": "by_weather",
    "C": "by_air_system",
    "D": "by_security",
}


def monthly_delays(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Aggregate departure delays per month and carrier. Unmatched carriers get a null name."""
    monthly = flights.groupBy(*year_and_month(), CARRIER).agg(
        flight_count(), late_count(), mean_delay(), max_delay()
    )
    return monthly.join(one_name_per_carrier(carriers), CARRIER, "left").select(
        *YEAR_MONTH,
        CARRIER,
        CARRIER_NAME,
        "flights",
        "late_flights",
        (col("late_flights") / col("flights")).alias("late_share"),
        "mean_delay",
        "max_delay",
    )


def yearly_ranking(flights: DataFrame, min_percent: int = 1) -> DataFrame:
    """Rank carriers with at least `min_percent` of a year's flights by on-time share."""
    year_window = Window.partitionBy(YEAR)
    on_time_share = (col("flights") - col("late_flights")) / col("flights")
    ranked = (
        flights.groupBy(flight_year(), CARRIER)
        .agg(flight_count(), late_count())
        .withColumn("in_year", F.sum("flights").over(year_window))
        .filter(col("flights") * 100 >= col("in_year") * min_percent)
        .select(YEAR, CARRIER, "flights", on_time_share.alias("on_time_share"))
        .withColumn("place", rank().over(year_window.orderBy(desc("on_time_share"))))
    )
    previous_year_window = (
        Window.partitionBy(CARRIER).orderBy(YEAR).rangeBetween(-1, -1)
    )
    return ranked.withColumns(
        {
            "previous_place": F.max("place").over(previous_year_window),
            "previous_share": F.max("on_time_share").over(previous_year_window),
        }
    )


def cancellations(raw: DataFrame) -> DataFrame:
    """Count scheduled, cancelled and diverted flights per month and carrier from raw rows."""
    flags = [
        parse_flag(col(name)).alias(f"is_{name}") for name in ("cancelled", "diverted")
    ]
    code = coalesce("cancellation_code", lit(""))
    is_cancelled = col("is_cancelled")
    return (
        _select_carrier_measures(raw, *flags, col("cancellation_code"))
        .groupBy(*year_and_month(), CARRIER)
        .agg(
            count("*").alias("scheduled"),
            count_if(is_cancelled).alias("cancelled"),
            count_if("is_diverted").alias("diverted"),
            *(
                count_if(is_cancelled & (code == reason_code)).alias(reason)
                for reason_code, reason in CANCELLATION_REASONS.items()
            ),
            count_if(is_cancelled & ~code.isin(*CANCELLATION_REASONS)).alias(
                "by_unknown"
            ),
        )
        .withColumn("cancelled_share", col("cancelled") / col("scheduled"))
    )


def delay_causes(raw: DataFrame) -> DataFrame:
    """Aggregate delayed flights and delay minutes per year, carrier and cause from raw rows."""
    minutes = [
        parse_integer(col(name)).alias(cause) for cause, name in CAUSE_COLUMNS.items()
    ]
    total_minutes = F.sum("delay_minutes").over(Window.partitionBy(YEAR, CARRIER))
    return (
        _select_carrier_measures(raw, *minutes)
        .unpivot([DATE, CARRIER], list(CAUSE_COLUMNS), "cause", "minutes")
        .filter(col("minutes") > 0)
        .groupBy(flight_year(), CARRIER, "cause")
        .agg(flight_count(), F.sum("minutes").alias("delay_minutes"))
        .withColumn("minute_share", col("delay_minutes") / total_minutes)
    )


def arrival_punctuality(raw: DataFrame) -> DataFrame:
    """Aggregate departure and arrival delays per year and carrier from raw rows that have both."""
    arrival_delay = parse_integer(col("arr_delay")).alias("arrival_delay")
    typed = conform(raw, keep=[arrival_delay]).select(
        DATE, CARRIER, DELAY, "arrival_delay"
    )
    is_late_arrival = is_late("arrival_delay")
    return (
        drop_incomplete(typed, typed.columns)
        .groupBy(flight_year(), CARRIER)
        .agg(
            flight_count(),
            count_if(is_late()).alias("late_departures"),
            count_if(is_late_arrival).alias("late_arrivals"),
            count_if(is_late() & ~is_late_arrival).alias("recovered_flights"),
            avg("arrival_delay").alias("mean_arrival_delay"),
            (avg(DELAY) - avg("arrival_delay")).alias("mean_minutes_gained"),
        )
    )


def _select_carrier_measures(raw: DataFrame, *measures: Column) -> DataFrame:
    """Select date, carrier and `measures`, dropping only rows with a missing date or carrier."""
    typed = conform(raw, keep=measures)
    selected = typed.select(DATE, CARRIER, *typed.columns[: len(measures)])
    return drop_incomplete(selected, [DATE, CARRIER])


def gold_carrier_monthly_delays(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the late share and the mean and maximum delay per month and carrier.

    Each clean flight counts once, even if its carrier is missing or duplicated in the dimension.
    """
    table = monthly_delays(
        inputs.read_clean_flights(spark, data_dir), inputs.carriers(spark, data_dir)
    )
    return Lake(spark, lake_dir).gold.write(table, MONTHLY_DELAYS)


def gold_carrier_yearly_ranking(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the yearly carrier ranking by on-time share, with the previous year's rank.

    Carriers with under one percent of a year's flights are excluded, as small samples are noisy.
    """
    table = yearly_ranking(inputs.read_clean_flights(spark, data_dir))
    return Lake(spark, lake_dir).gold.write(table, YEARLY_RANKING)


def gold_cancellations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each carrier's monthly counts of diversions and of cancellations by reason.

    These flights never reach silver, and only the raw schema used up to 2018 flags them.
    """
    table = cancellations(read_table(spark, data_dir, "flights_wide"))
    return Lake(spark, lake_dir).gold.write(table, CANCELLATIONS)


def gold_delay_causes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each carrier's yearly delay minutes, broken down by the five causes.

    Silver drops the delay cause columns, so this table is built from the raw rows.
    """
    table = delay_causes(inputs.read_raw_flights(spark, data_dir))
    return Lake(spark, lake_dir).gold.write(table, DELAY_CAUSES)


def gold_arrival_punctuality(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Write each carrier's yearly arrival punctuality and the delay recovered en route.

    Silver keeps only departure delays, so this table is built from the raw rows for `years`.
    If `years` is None, all delivered yearly files are read.
    """
    table = arrival_punctuality(inputs.read_raw_flights(spark, data_dir, years))
    return Lake(spark, lake_dir).gold.write(table, ARRIVAL_PUNCTUALITY)
