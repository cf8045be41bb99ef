"""Streaming jobs over the feed of individual flight reports.

Reports can arrive more than once, out of order and weeks late, and none may be lost as a result.
The streams therefore use no watermark, and results do not depend on arrival order or batching.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    floor,
    lit,
    session_window,
    struct,
    window,
)

from jetstrata.columns import (
    CARRIER,
    DATE,
    DELAY,
    FLIGHT_KEY,
    FLIGHT_VALUES,
    ORIGIN,
    YEAR_MONTH,
)
from jetstrata.functions.clock import as_timestamp, departed_minute, year_and_month
from jetstrata.functions.punctuality import is_late, max_delay, mean_delay
from jetstrata.operators.conform import (
    clean,
    prevent_filter_pushdown,
    conform,
    is_complete,
)
from jetstrata.operators.dimensions import one_name_per_carrier
from jetstrata.operators.lookup import join_lookup
from jetstrata.plans import inputs
from jetstrata.sources.layer import Lake
from jetstrata.sources.scratch import materialise
from jetstrata.sources.tables import read_table
from jetstrata.streaming.runner import replay, get_replay_dir
from jetstrata.streaming.sinks import Sink, append_to, overwrite_each_batch, upsert_into

FEED_MESSAGES = "feed_messages"
CURRENT_FLIGHTS = "current_flights"
HOURLY_DELAYS = "airport_hourly_delays"
FEED_HEALTH = "feed_health"
DISRUPTION_EPISODES = "disruption_episodes"

# Maps each changelog dataset to the key columns that `get_current_snapshot` deduplicates on.
CHANGE_KEYS = {CURRENT_FLIGHTS: FLIGHT_KEY, HOURLY_DELAYS: (ORIGIN, "hour_start")}

STALE_THRESHOLD_DAYS = 2
EPISODE_GAP = "120 minutes"


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate by `message_id`, regardless of how late a duplicate arrives.

    Spark shuffles all copies of a message to the task that holds its state. Deduplicating each
    Arrow batch before the shuffle stops a constantly redelivered message from overloading it.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return messages_df.mapInArrow(
        deduplicate_batches, messages_df.schema
    ).dropDuplicates(["message_id"])


def _clean_messages(feed: DataFrame) -> DataFrame:
    return clean(feed, keep=["message_id", "sent_at"])


def keep_clean_messages(lake: Lake, carriers: DataFrame, feed: DataFrame) -> Sink:
    """Create a silver sink that appends clean, deduplicated messages with known carrier names."""
    carrier_names_df = materialise(one_name_per_carrier(carriers))
    enriched_df = join_lookup(
        deduplicate_messages(_clean_messages(feed)), carrier_names_df, [CARRIER], "left"
    )
    return append_to(lake.silver, FEED_MESSAGES, enriched_df)


def keep_current_flights(lake: Lake, feed: DataFrame) -> Sink:
    """Create a sink that upserts each flight's last-sent report, `versions` and `first_delay`."""
    order_columns = ("sent_at", "message_id")
    latest_df = (
        deduplicate_messages(_clean_messages(feed))
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.max(struct(*order_columns, *FLIGHT_VALUES)).alias("last"),
            F.min(struct(*order_columns, DELAY)).alias("first"),
            count("*").alias("versions"),
        )
        .select(
            *FLIGHT_KEY,
            *(f"last.{name}" for name in (*FLIGHT_VALUES, "message_id", "sent_at")),
            "versions",
            col("first")[DELAY].alias("first_delay"),
            *year_and_month(),
        )
    )
    return upsert_into(
        lake.silver, CURRENT_FLIGHTS, latest_df, CHANGE_KEYS[CURRENT_FLIGHTS]
    )


def keep_hourly_delays(lake: Lake, feed: DataFrame) -> Sink:
    """Create a sink that upserts delay metrics per origin and departure hour."""
    hour_start = as_timestamp(floor(departed_minute() / 60) * 60).alias("hour_start")
    hourly_df = (
        deduplicate_messages(
            _clean_messages(feed).select("message_id", ORIGIN, hour_start, DELAY)
        )
        .groupBy(ORIGIN, "hour_start")
        .agg(
            count("*").alias("reports"),
            count_if(is_late()).alias("late_reports"),
            mean_delay(),
            max_delay(),
        )
        .select("*", *year_and_month("hour_start"))
    )
    return upsert_into(lake.gold, HOURLY_DELAYS, hourly_df, CHANGE_KEYS[HOURLY_DELAYS])


def keep_feed_health(lake: Lake, feed: DataFrame) -> Sink:
    """Create a sink for delivery, message, reject and stale report counts per sliding hour."""
    is_stale = datediff(col("sent_at").cast("date"), DATE) >= STALE_THRESHOLD_DAYS
    flagged_df = prevent_filter_pushdown(
        conform(feed, keep=["message_id", "sent_at"])
    ).select(
        "message_id",
        "sent_at",
        (~is_complete()).alias("rejected"),
        (is_complete() & is_stale).alias("stale"),
    )
    events_df = feed.select("sent_at", lit(True).alias("deliveries")).unionByName(
        deduplicate_messages(flagged_df).withColumn("messages", lit(True)),
        allowMissingColumns=True,
    )
    metric_columns = ("deliveries", "messages", "rejected", "stale")
    metrics_df = (
        events_df.groupBy(window("sent_at", "60 minutes", "15 minutes"))
        .agg(*(count_if(name).alias(name) for name in metric_columns))
        .select(col("window.start").alias("period_start"), *metric_columns)
    )
    return overwrite_each_batch(lake.gold, FEED_HEALTH, metrics_df)


def keep_disruption_episodes(lake: Lake, feed: DataFrame) -> Sink:
    """Create a sink for sessions of delayed departures per origin. Late data can merge sessions."""
    departed_at = as_timestamp(departed_minute()).alias("departed_at")
    delayed_df = (
        _clean_messages(feed)
        .filter(is_late())
        .select("message_id", ORIGIN, departed_at, DELAY)
    )
    episodes_df = (
        deduplicate_messages(delayed_df)
        .groupBy(ORIGIN, session_window("departed_at", EPISODE_GAP))
        .agg(
            F.min("departed_at").alias("first_departure"),
            F.max("departed_at").alias("last_departure"),
            count("*").alias("reports"),
            max_delay(),
        )
        .filter(col("reports") >= 2)
        .drop("session_window")
    )
    return overwrite_each_batch(lake.gold, DISRUPTION_EPISODES, episodes_df)


def stream_feed_with_carriers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the feed into a silver dataset of clean, deduplicated messages with carrier names.

    All distinct messages for a flight are retained, so the dataset holds each flight's history.
    """
    sink_factory = partial(
        keep_clean_messages, Lake(spark, lake_dir), inputs.carriers(spark, data_dir)
    )
    return _replay_feed(spark, data_dir, lake_dir, FEED_MESSAGES, sink_factory)


def stream_latest_flight_state(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the feed into a table with the latest report for each flight.

    Reports are ordered by `sent_at`, so arrival order does not affect the result.
    """
    sink_factory = partial(keep_current_flights, Lake(spark, lake_dir))
    return _replay_feed(spark, data_dir, lake_dir, CURRENT_FLIGHTS, sink_factory).drop(
        *YEAR_MONTH
    )


def stream_airport_hourly_delays(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the feed into delay metrics per origin and departure hour.

    A late-arriving message still updates the metrics for its departure hour.
    """
    sink_factory = partial(keep_hourly_delays, Lake(spark, lake_dir))
    return _replay_feed(spark, data_dir, lake_dir, HOURLY_DELAYS, sink_factory).drop(
        *YEAR_MONTH
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the feed into counts of deliveries, messages, rejects and stale reports.

    Each row covers a one-hour window over `sent_at` that slides every 15 minutes.
    """
    sink_factory = partial(keep_feed_health, Lake(spark, lake_dir))
    return _replay_feed(spark, data_dir, lake_dir, FEED_HEALTH, sink_factory)


def stream_disruption_episodes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the feed into per-origin sessions of delayed departures at most two hours apart.

    An episode requires at least two reports of delayed departures.
    """
    sink_factory = partial(keep_disruption_episodes, Lake(spark, lake_dir))
    return _replay_feed(spark, data_dir, lake_dir, DISRUPTION_EPISODES, sink_factory)


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    dataset: str,
    sink_factory: Callable,
) -> DataFrame:
    return replay(
        read_table(spark, data_dir, "flight_feed"),
        sink_factory,
        get_replay_dir(lake_dir, dataset),
    )
