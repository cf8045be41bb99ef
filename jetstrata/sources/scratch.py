"""Shared scratch storage that lets intermediate results survive executor loss.

This is the only module that deletes anything, and it deletes only the randomly named folders that
it created in the current application.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from jetstrata.sources.filesystem import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the system temp folder only in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    return _create_folder(
        Storage(spark), f"{get_shared_folder(spark)}/jetstrata-{label}"
    )


@contextmanager
def working_folder(spark: SparkSession, inside: str | None = None) -> Iterator[str]:
    """Yield a folder in shared scratch, or hidden under `inside`, and delete it after the block."""
    storage = Storage(spark)
    prefix = (
        f"{inside}/_staging" if inside else f"{get_shared_folder(spark)}/jetstrata-work"
    )
    folder = _create_folder(storage, prefix)
    try:
        yield folder
    finally:
        fs, hadoop_path = storage.locate(folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialise(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute `df` once into a scratch table and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'table')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _create_folder(storage: Storage, prefix: str) -> str:
    folder = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = storage.locate(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
