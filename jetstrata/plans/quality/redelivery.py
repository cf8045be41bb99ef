"""Preview the changes a redelivery would make before overwriting the year's data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from jetstrata.columns import FILE_YEAR, FLIGHT_COLUMNS
from jetstrata.functions.clock import year_and_month
from jetstrata.operators.conform import clean
from jetstrata.plans import inputs
from jetstrata.plans.bronze.deliveries import SECOND_DELIVERY, TextDelivery
from jetstrata.plans.silver.redelivered import read_redelivery, years_to_replace


def compare_deliveries(original: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Count the rows that loading `redelivered` would keep, remove and add per file year and month.

    Rows are compared on all columns and duplicates count, so a corrected flight is one removal and
    one addition. A year that the load would skip is not marked `replaced` and keeps all its rows.
    """
    is_replaced = col(FILE_YEAR).isin(years_to_replace(redelivered))
    tagged = original.withColumn("is_first", lit(True)).unionByName(
        redelivered.withColumn("is_first", lit(False))
    )
    row_counts = tagged.groupBy(FILE_YEAR, *FLIGHT_COLUMNS).agg(
        count_if("is_first").alias("before"),
        count_if(col("is_first") != is_replaced).alias("after"),
    )
    before = F.sum("before")
    after = F.sum("after")
    unchanged = F.sum(least("before", "after"))
    return row_counts.groupBy(FILE_YEAR, *year_and_month()).agg(
        before.alias("rows_before"),
        after.alias("rows_after"),
        unchanged.alias("rows_kept"),
        (before - unchanged).alias("rows_removed"),
        (after - unchanged).alias("rows_added"),
        is_replaced.alias("replaced"),
    )


def redelivery_changes(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] | None = None,
    delivery: TextDelivery = SECOND_DELIVERY,
) -> DataFrame:
    """Summarise, per month, the changes from replacing each year with its redelivered file.

    A redelivery that removes far more rows than it adds is probably incomplete. `years` defaults
    to all yearly files in the delivery.
    """
    delivered_years, redelivered = read_redelivery(spark, data_dir, delivery, years)
    file_year = inputs.parse_file_year(col("source_file"))
    original = inputs.read_raw_flights(spark, data_dir, None).filter(
        file_year.isin(delivered_years)
    )
    return compare_deliveries(clean(original, keep=[file_year]), redelivered)
