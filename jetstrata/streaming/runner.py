"""Run streaming queries over an input folder and replay stored tables through them."""

import math
from collections.abc import Callable
from contextlib import nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from jetstrata.session import temporary_settings
from jetstrata.sources.filesystem import Storage
from jetstrata.sources.scratch import working_folder
from jetstrata.streaming.sinks import Sink

_MIN_ROWS_PER_TASK = 15_000
_MAX_ROWS_PER_STATE_STORE = 50_000_000

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STREAM_SETTINGS = {
    # Reports may be weeks late, so state is never evicted and must live on disk, not on the heap.
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each batch uploads only its changelog; full snapshots are uploaded in the background.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a read for every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions within each partition before the shuffle to reduce skew from busy airports.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# A stream copies the session's settings at startup, so only one may start at a time.
_START_LOCK = Lock()


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files arriving in `input_dir` or its subfolders as a streaming DataFrame."""
    # By default, Spark ignores files more than a week older than the newest file.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(schema).options(**options)
    return reader.load(input_dir, file_format, recursiveFileLookup=True)


def start(
    sink: Sink,
    checkpoint_dir: str,
    state_stores: int | None = None,
    **trigger: str | bool,
) -> StreamingQuery:
    """Start a stream or resume it from `checkpoint_dir`. User settings override the defaults.

    The first start permanently fixes the number of `state_stores`, which defaults to the session's
    shuffle partition count. A new stream raises `FileExistsError` if its dataset already exists,
    since its batch IDs would collide with those of the stream that wrote it.
    """
    spark = sink.layer.spark
    if sink.layer.exists(sink.name) and not Storage(spark).exists(checkpoint_dir):
        raise FileExistsError(f"{sink.name} is kept by another stream")
    with _START_LOCK, temporary_settings(
        spark, _get_startup_settings(spark, state_stores)
    ):
        return (
            sink.writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def run_available_now(
    sink: Sink, checkpoint_dir: str, state_stores: int | None = None
) -> DataFrame:
    """Process all data that arrived since the last run, then stop and return the output dataset."""
    start(sink, checkpoint_dir, state_stores, availableNow=True).awaitTermination()
    return sink.read()


def replay(
    df: DataFrame,
    sink_factory: Callable[[DataFrame], Sink],
    replay_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Replay every row of a stored table through a stream and return the output dataset.

    Like a scheduled job, the stream stops after its first batch and resumes from its checkpoint
    once the remaining files arrive. If `replay_dir` is set, the input files and checkpoint persist
    there. Later replays then resume that stream and skip any table it has already ingested.
    """
    spark = df.sparkSession
    storage = Storage(df.sparkSession)
    checksum_expr = (
        F.sum(xxhash64(*df.columns).cast("decimal(28)")) if replay_dir else lit(0)
    )
    row_count, checksum = df.agg(greatest(count("*"), lit(1)), checksum_expr).first()
    files_per_batch = _choose_task_count(spark, row_count / num_batches)
    state_stores = max(
        _choose_task_count(spark, row_count),
        math.ceil(row_count / _MAX_ROWS_PER_STATE_STORE),
    )

    with nullcontext(replay_dir) if replay_dir else working_folder(spark) as folder:
        delivery_id = f"{row_count}_{checksum}"
        input_dir = f"{folder}/inbox"
        pending_dir = f"{folder}/outbox/{delivery_id}"
        checkpoint_dir = f"{folder}/checkpoint"

        def run_stream() -> DataFrame:
            sink = sink_factory(
                read_file_stream(spark, input_dir, df.schema, files_per_batch)
            )
            return run_available_now(sink, checkpoint_dir, state_stores)

        if not storage.exists(f"{input_dir}/{delivery_id}"):
            if not storage.exists(pending_dir):
                _write_atomically(
                    df,
                    pending_dir,
                    math.ceil(row_count / num_batches / files_per_batch),
                )
            files = storage.entries(pending_dir)
            files_per_batch = max(math.ceil(len(files) / num_batches), 1)
            for file in files[
                : min(files_per_batch, spark.sparkContext.defaultParallelism)
            ]:
                storage.move(file.path, f"{input_dir}/{file.name}")
            run_stream()
            storage.move(pending_dir, f"{input_dir}/{delivery_id}")
        return run_stream()


def get_replay_dir(lake_dir: str | None, dataset: str) -> str | None:
    """Return the folder for a replay's input files and checkpoint, or None for a temporary lake."""
    return lake_dir and f"{lake_dir}/replays/{dataset}"


def _write_atomically(df: DataFrame, path: str, rows_per_file: int) -> None:
    with working_folder(df.sparkSession, inside=path.rpartition("/")[0]) as staging_dir:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{staging_dir}/files"
        )
        Storage(df.sparkSession).move(f"{staging_dir}/files", path)


def _get_startup_settings(
    spark: SparkSession, state_stores: int | None
) -> dict[str, str]:
    defaults = {
        key: value
        for key, value in _STREAM_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    return defaults | (
        {"spark.sql.shuffle.partitions": str(state_stores)} if state_stores else {}
    )


def _choose_task_count(spark: SparkSession, row_count: float) -> int:
    """Return a task count that scales with `row_count`, capped at one task per core."""
    return min(
        math.ceil(row_count / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
