"""Time-range aggregations and as-of joins, implemented with windows instead of range joins.

Time is an integer `minute` column. Each key's timeline is split into time buckets (`block`) that
are processed independently, so a skewed key such as a hub is spread over one task per bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    floor,
    last,
    lead,
    lit,
    sequence,
    struct,
)

from jetstrata.sources.scratch import materialise

MINUTE = "minute"


def with_range_sums(
    timeline: DataFrame,
    key_columns: Sequence[str],
    offsets: tuple[int, int],
    sums: Mapping[str, str],
    narrowed_by: Mapping[str, str] | None = None,
    block_minutes: int = 4096,
) -> DataFrame:
    """Add per-key sums over the range from `offsets[0]` to `offsets[1]` minutes after each row.

    `sums` maps each output column to the input column to sum. `narrowed_by` optionally maps an
    output column to an extra partition column. `timeline` should be pre-aggregated per minute to
    bound the size of each bucket.
    """
    start_offset, end_offset = offsets
    minute = col(MINUTE)
    row_bucket = _time_bucket(minute, block_minutes)
    target_buckets = sequence(
        _time_bucket(minute - max(end_offset, 0), block_minutes),
        _time_bucket(minute - min(start_offset, 0), block_minutes),
    )

    def range_sum(name: str) -> Column:
        # Unlike a sliding frame, subtracting two cumulative sums has a constant cost per row.
        extra_keys = [narrowed_by[name]] if name in (narrowed_by or {}) else []
        window = Window.partitionBy("block", *key_columns, *extra_keys).orderBy(MINUTE)
        sum_through_end, sum_before_start = (
            F.sum(sums[name]).over(window.rangeBetween(Window.unboundedPreceding, end))
            for end in (end_offset, start_offset - 1)
        )
        return coalesce(sum_through_end, lit(0)) - coalesce(sum_before_start, lit(0))

    return (
        timeline.withColumn("block", explode(target_buckets))
        .repartition("block", *key_columns)
        .withColumns({name: range_sum(name) for name in sums})
        .filter(col("block") == row_bucket)
        .drop("block")
    )


def with_next_event(
    probes: DataFrame,
    events: DataFrame,
    key_columns: Sequence[str],
    block_minutes: int = 65536,
) -> DataFrame:
    """As-of join each probe row to the first event with the same key at or after its minute.

    The added struct `next` holds the event's minute and its other non-key columns, which break ties
    in column order. It is null if no event follows. Keys and minutes must not be null. `probes` is
    read twice.
    """
    payload_columns = [
        name for name in events.columns if name not in (*key_columns, MINUTE)
    ]
    combined = events.select(
        *key_columns, MINUTE, struct(MINUTE, *payload_columns).alias("event")
    ).unionByName(
        probes.select(*key_columns, MINUTE, lit(True).alias("asked")),
        allowMissingColumns=True,
    )
    per_minute = (
        combined.groupBy(MINUTE, *key_columns)
        .agg(F.min("event").alias("event"), bool_or("asked").alias("asked"))
        .withColumn("block", _time_bucket(col(MINUTE), block_minutes))
    )

    descending_window = Window.partitionBy("block", *key_columns).orderBy(desc(MINUTE))
    running_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_bucket_events = materialise(
        per_minute.withColumns(
            {
                "event": last("event", ignorenulls=True).over(running_window),
                "opens_block": lead(MINUTE).over(descending_window).isNull(),
            }
        ).filter(col("asked") | col("opens_block"))
    )

    later_buckets_window = (
        Window.partitionBy(*key_columns)
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_bucket_events = in_bucket_events.filter("opens_block").select(
        "block",
        *key_columns,
        last("event", ignorenulls=True).over(later_buckets_window).alias("later_event")
    )
    next_events = (
        in_bucket_events.filter("asked")
        .join(later_bucket_events, ["block", *key_columns])
        .select(MINUTE, *key_columns, coalesce("event", "later_event").alias("next"))
    )
    return probes.join(next_events, [MINUTE, *key_columns]).select(
        *probes.columns, "next"
    )


def _time_bucket(minute: Column, block_minutes: int) -> Column:
    return floor(minute / block_minutes)
