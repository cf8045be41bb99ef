"""Compute exact quantiles of integer minute values.

Rows are counted per value before the shuffle, and quantiles are derived from the cumulative count.
Each group's task therefore processes only a few thousand distinct values rather than all its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's row count (`rows`) and nearest-rank percentiles (`p50`, etc.)."""
    histogram = _with_running_count(
        df.groupBy(*group_cols, value_col).count(), group_cols, value_col
    )
    percentile_exprs = [
        F.min(
            when(col("so_far") * 100 >= col("rows") * percentile, col(value_col))
        ).alias(f"p{percentile}")
        for percentile in percentiles
    ]
    return histogram.groupBy(*group_cols).agg(
        F.max("rows").alias("rows"), *percentile_exprs
    )


def median_and_mad(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's row count (`rows`), `median` and median absolute deviation (`mad`)."""
    histogram = _with_running_count(
        df.groupBy(*group_cols, value_col).count(), group_cols, value_col
    )
    median_df = histogram.withColumn("median", _median(value_col, group_cols))
    deviations = median_df.withColumn("distance", F.abs(col(value_col) - col("median")))
    deviation_histogram = _with_running_count(deviations, group_cols, "distance")
    mad = _median("distance", group_cols).alias("mad")
    return deviation_histogram.select(*group_cols, "rows", "median", mad).distinct()


def _with_running_count(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols)
    return histogram.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy(value_col)),
            "rows": F.sum("count").over(window),
        }
    )


def _median(value_col: str, group_cols: Sequence[str]) -> Column:
    """Return the mean of the two middle values, which are equal when the row count is odd."""
    window = Window.partitionBy(*group_cols)
    value = col(value_col).cast("double")
    midpoint_offset = col("so_far") * 2 - col("rows")
    lower = F.min(when(midpoint_offset >= 0, value)).over(window)
    upper = F.min(when(midpoint_offset > 0, value)).over(window)
    return (lower + upper) / 2
