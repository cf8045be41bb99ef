"""Join flights to lookup tables, checking table size before broadcasting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

BROADCAST_LIMIT_BYTES = 64 * 2**20


def measure_size_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of all rows serialized as uncompressed JSON."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).collect()[0][0] or 0


def broadcast_if_small(
    lookup_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to `lookup_df` if its uncompressed size is at most `limit_bytes`.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    The size check evaluates `lookup_df` an extra time, so materialise it first if it is derived
    from the flights table.
    """
    return (
        broadcast(lookup_df)
        if measure_size_bytes(lookup_df) <= limit_bytes
        else lookup_df
    )


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names, keeping the `fact_df` columns first in their original order."""
    lookup_cols = [name for name in lookup_df.columns if name not in on]
    return fact_df.join(broadcast_if_small(lookup_df), list(on), how).select(
        *fact_df.columns, *lookup_cols
    )
