"""Where a row stands within the task that is processing it."""

from pyspark.sql import Column
from pyspark.sql.functions import monotonically_increasing_id

# monotonically_increasing_id() holds the partition above this bit and the row number below it.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """0 for the first row of each partition, 1 for the second, and so on, without a shuffle."""
    return monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
