"""Rank rows without sorting an entire group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, struct

from jetstrata.functions.position import row_index_in_partition
from jetstrata.sources.scratch import materialise, working_folder

RANK_COLUMN = "place"

type Order = Sequence[str | Column]


def top_n_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top `n` rows with their rank in `place`. Each task emits only its own top `n`."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(RANK_COLUMN), "*"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top `n` rows per group with their rank in `place`.

    Spark applies limits of up to 1,000 in each task before the shuffle, so a skewed group shuffles
    no more rows than any other.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.select(rank.alias(RANK_COLUMN), "*").filter(col(RANK_COLUMN) <= n)


def top_n_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return the `n` largest distinct values per group.

    A group's top rows by `value_col` always have one of these values, regardless of how ties and
    duplicates are handled. Prefiltering on them avoids sorting or deduplicating all rows.
    """
    distinct_df = df.select(*group_cols, value_col).distinct()
    return top_n_per_group(distinct_df, group_cols, [desc(value_col)], n).drop(
        RANK_COLUMN
    )


def with_global_row_number(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a consecutive, 1-based global row number as `place`.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    count of the preceding partitions. The input partition ID breaks ties, so even duplicate rows
    can be spread across partitions.
    """
    with working_folder(df.sparkSession) as scratch_dir:
        # Sorting scans its input twice, first to sample the range boundaries.
        input_df = materialise(
            df.withColumn("split", spark_partition_id()), scratch_dir
        )
        sorted_df = materialise(
            input_df.orderBy(*order_by, "split").withColumns(
                {"range": spark_partition_id(), "in_range": row_index_in_partition()}
            )
        )
    sizes = dict(sorted_df.groupBy("range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    row_number = lit(list(offsets))[col("range")] + col("in_range")
    return sorted_df.select(row_number.alias(RANK_COLUMN), *df.columns)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their mode, breaking ties by the smallest value."""
    return F.min(struct(-col(count_col), value_col))[value_col]
