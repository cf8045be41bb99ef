"""Report which rows are dropped during cleaning and why, to prevent silent data loss."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from jetstrata.columns import CARRIER, FLIGHT_COLUMNS
from jetstrata.functions.parsing import is_written_as_2400, non_empty, parse_flag
from jetstrata.operators.conform import (
    FLIGHT_FIELDS,
    RAW_COLUMNS,
    FieldMapping,
    clean,
    prevent_filter_pushdown,
    conform,
    is_complete,
)
from jetstrata.plans import inputs
from jetstrata.plans.silver.yearly import ALL_FLIGHTS
from jetstrata.session import run_concurrently
from jetstrata.sources.layer import Lake
from jetstrata.sources.scratch import materialise, working_folder

REJECTED_FLIGHTS = "rejected_flights"


def sort_out(raw: DataFrame) -> DataFrame:
    """Parse each raw row into a clean `flight` or a `rejected` struct listing invalid fields."""

    def list_matching_fields(predicate: Callable[[FieldMapping], Column]) -> Column:
        return concat_ws(
            ",", *(when(predicate(field), field.raw) for field in FLIGHT_FIELDS)
        )

    missing = list_matching_fields(lambda field: isnull(field.raw))
    unparseable = list_matching_fields(
        lambda field: isnotnull(field.raw) & isnull(field.name)
    )
    errors = missing.alias("missing_fields"), unparseable.alias("unreadable_fields")
    raw_values = [non_empty(col(name)).alias(name) for name in RAW_COLUMNS]
    return prevent_filter_pushdown(
        conform(raw, keep=["source_file", *raw_values])
    ).select(
        when(is_complete(), struct(*FLIGHT_COLUMNS)).alias("flight"),
        when(~is_complete(), struct("source_file", *RAW_COLUMNS, *errors)).alias(
            "rejected"
        ),
    )


def loss_by_carrier(raw: DataFrame) -> DataFrame:
    """Count retained rows, and dropped rows by first matching reason, per file and carrier."""
    conformed = conform(raw, keep=["source_file", "cancelled", "diverted", "dep_time"])
    rules = {
        "kept": is_complete(),
        "lost_cancelled": parse_flag(col("cancelled")),
        "lost_diverted": parse_flag(col("diverted")),
        "lost_midnight": is_written_as_2400(col("dep_time")),
        "lost_other": lit(True),
    }
    status = coalesce(*(when(condition, name) for name, condition in rules.items()))
    return (
        prevent_filter_pushdown(conformed)
        .select(
            "source_file",
            coalesce(CARRIER, lit("")).alias("carrier"),
            status.alias("fate"),
        )
        .groupBy("source_file", "carrier")
        .agg(
            count("*").alias("raw_rows"),
            *(count_if(col("fate") == name).alias(name) for name in rules),
        )
        .withColumn("lost_share", (col("raw_rows") - col("kept")) / col("raw_rows"))
    )


def recover_midnight_departures(raw: DataFrame) -> DataFrame:
    """Return flights rejected only for a 2400 departure time as clean flights at 00:00."""
    midnight_departures = raw.filter(is_written_as_2400(col("dep_time")))
    return clean(midnight_departures.withColumn("dep_time", lit("0000")))


def flights_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write clean flights to silver and rejected rows to quarantine, and return the rejected rows.

    Each rejected row retains its raw values and lists its invalid fields so it can be repaired.
    """
    lake = Lake(spark, lake_dir)
    with working_folder(spark) as scratch_dir:
        parsed = materialise(
            sort_out(inputs.read_raw_flights(spark, data_dir)), scratch_dir
        )
        valid = parsed.filter(isnotnull("flight")).select("flight.*")
        rejected = parsed.filter(isnotnull("rejected")).select("rejected.*")
        writes = (
            lambda: lake.silver.write(valid, ALL_FLIGHTS),
            lambda: lake.quarantine.write(rejected, REJECTED_FLIGHTS),
        )
        _, quarantined = run_concurrently(spark, lambda write: write(), writes)
    return quarantined


def cleaning_loss_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped during cleaning by file, carrier and reason.

    Silver is biased in favour of carriers that cancel often; `lost_share` shows by how much.
    """
    return loss_by_carrier(inputs.read_raw_flights(spark, data_dir))


def midnight_departures_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover flights dropped only for a 2400 departure time, normalising it to 00:00.

    The result is disjoint from the clean flights, so the two can safely be unioned.
    """
    return recover_midnight_departures(inputs.read_raw_flights(spark, data_dir))
