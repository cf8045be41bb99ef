"""Append, upsert and overwrite streaming sinks. Each is idempotent when a batch is retried."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from jetstrata.columns import YEAR_MONTH
from jetstrata.sources.layer import Layer, rebalance_by_month

# Number of change batches merged into one at each compaction level.
COMPACTION_FAN_IN = 16


class Sink(NamedTuple):
    """A configured stream writer and its target dataset. Only changelog datasets have a `key`."""

    writer: DataStreamWriter
    layer: Layer
    name: str
    schema: StructType
    key: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the dataset as of the last completed batch."""
        stored_df = self.layer.read(self.name, self.schema)
        return get_current_snapshot(stored_df, self.key) if self.key else stored_df


def get_current_snapshot(
    changes_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key in a changelog written by `upsert_into`."""
    return _latest_per_key(changes_df, key_columns).drop("batch_id", "slot")


def append_to(
    layer: Layer, name: str, rows: DataFrame, *, by_month: bool = False
) -> Sink:
    """Create a sink that appends each batch. Spark's metadata log hides uncommitted files."""
    if by_month:
        writer = rebalance_by_month(rows).writeStream.partitionBy(*YEAR_MONTH)
    else:
        writer = rows.writeStream
    return Sink(
        writer.format("parquet").option("path", layer.path(name)),
        layer,
        name,
        rows.schema,
    )


def upsert_into(
    layer: Layer,
    name: str,
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    merged_at_once: int = COMPACTION_FAN_IN,
) -> Sink:
    """Create a sink that logs each batch's updated rows, to be read with `get_current_snapshot`.

    Tiered compaction assigns batches to `slot` partitions. With `merged_at_once` set to 10, batches
    1 to 9 write slots 1 to 9, batch 10 compacts them into slot 10, and batch 11 reuses slot 1. This
    keeps a batch's amortised cost roughly proportional to its own changes and the slot count low.
    A retried batch writes the same rows to the same slot.
    """
    schema = aggregated_df.withColumn("batch_id", lit(0).cast("bigint")).schema

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_number, batch_span = batch_id + 1, 1
        while batch_number % (batch_span * merged_at_once) == 0:
            batch_span *= merged_at_once
        changes_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if batch_span > 1:
            stored_df = batch_df.sparkSession.read.schema(schema).parquet(
                layer.path(name)
            )
            recent_df = stored_df.filter(
                (col("slot") < batch_span)
                & (col("batch_id") >= batch_number - batch_span)
            )
            changes_df = _latest_per_key(
                changes_df.unionByName(recent_df.drop("slot")), key_columns
            )
        slot = batch_number % (batch_span * merged_at_once)
        changes_df.write.parquet(f"{layer.path(name)}/slot={slot}", "overwrite")

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return Sink(writer, layer, name, schema, key_columns)


def overwrite_each_batch(layer: Layer, name: str, aggregated_df: DataFrame) -> Sink:
    """Create a sink that overwrites the dataset with the complete aggregate after each batch.

    Intended for results whose size does not grow with input volume.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        layer.write(batch_df, name)

    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return Sink(writer, layer, name, aggregated_df.schema)


def _latest_per_key(changes_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    latest_row = max_by(struct(*changes_df.columns), "batch_id").alias("last")
    return changes_df.groupBy(*key_columns).agg(latest_row).select("last.*")
