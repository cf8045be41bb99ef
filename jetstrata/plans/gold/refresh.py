"""Gold table of daily carrier totals, refreshed incrementally by month partition."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from jetstrata.columns import CARRIER, DATE, YEAR_MONTH
from jetstrata.functions.punctuality import (
    flight_count,
    late_count,
    max_delay,
    total_delay,
)
from jetstrata.plans.silver.monthly import MonthlyFlights, build_monthly_flights
from jetstrata.sources.layer import (
    Lake,
    Layer,
    Month,
    month_partition_filter,
    collect_months,
)
from jetstrata.sources.tables import read_table

DAILY_TOTALS = "carrier_daily_totals"

_METRIC_COLUMNS = ("flights", "late_flights", "total_delay", "max_delay")


def build_daily_totals(gold: Layer, silver_table: MonthlyFlights) -> DataFrame:
    """Build the daily totals from all silver flights, with `changed` set to false."""
    return gold.write_by_month(
        _aggregate_daily_totals(silver_table.read()), DAILY_TOTALS
    )


def refresh_daily_totals(
    gold: Layer, silver_table: MonthlyFlights, months: Collection[Month]
) -> DataFrame:
    """Recompute `months` without reading or writing other partitions of either table.

    `changed` flags rows inserted or updated by any refresh since the last full build, so the
    refresh is idempotent.
    """
    flights = silver_table.read(months)
    new_totals = _aggregate_daily_totals(flights)
    metrics = struct(*_METRIC_COLUMNS)
    baseline = (
        gold.read(DAILY_TOTALS, new_totals.schema)
        .filter(month_partition_filter(months) & ~col("changed"))
        .select(DATE, CARRIER, metrics.alias("as_built"))
    )
    flagged_totals = new_totals.join(baseline, [DATE, CARRIER], "left").withColumn(
        "changed", ~metrics.eqNullSafe(col("as_built"))
    )
    empty_months = set(months) - collect_months(flights)
    gold.replace_months(
        flagged_totals.select(*new_totals.columns), DAILY_TOTALS, empty_months
    )
    return gold.read(DAILY_TOTALS, new_totals.schema)


def _aggregate_daily_totals(flights: DataFrame) -> DataFrame:
    return flights.groupBy(DATE, CARRIER, *YEAR_MONTH).agg(
        flight_count(),
        late_count(),
        total_delay(),
        max_delay(),
        lit(False).alias("changed"),
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build daily carrier totals, merge the feed, and recompute only the affected months.

    The result matches a full rebuild; `changed` flags the rows that the feed inserted or updated.
    """
    lake = Lake(spark, lake_dir)
    silver_table = build_monthly_flights(spark, data_dir, lake.silver)
    build_daily_totals(lake.gold, silver_table)
    affected_months = silver_table.merge_reports(
        read_table(spark, data_dir, "flight_feed")
    )
    return refresh_daily_totals(lake.gold, silver_table, affected_months).drop(
        *YEAR_MONTH
    )
