"""Data lake storage: a lake is a folder of layers, each containing named Parquet datasets."""

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from jetstrata.columns import MONTH, YEAR, YEAR_MONTH
from jetstrata.session import create_local_dataframe, run_concurrently
from jetstrata.sources.filesystem import Storage
from jetstrata.sources.naming import register_external_table, refresh_table
from jetstrata.sources.publishing import publish
from jetstrata.sources.scratch import materialise, create_scratch_folder, working_folder

type Month = tuple[int, int]


class RowCountError(RuntimeError):
    """Raised when a written table does not have the expected row count."""


def expect_row_count(expected: int) -> Callable[[DataFrame], None]:
    """Return a check for `Layer.write` that requires exactly `expected` rows."""

    def check(written_df: DataFrame) -> None:
        if (actual := written_df.count()) != expected:
            raise RowCountError(f"wrote {actual} rows for {expected} flights")

    return check


def collect_months(df: DataFrame) -> set[Month]:
    """Collect the distinct (year, month) pairs. The result stays small at any data volume."""
    return {tuple(row) for row in df.select(*YEAR_MONTH).distinct().collect()}


def materialise_with_months(df: DataFrame, folder: str) -> tuple[DataFrame, set[Month]]:
    """Materialise `df` and collect its distinct (year, month) pairs in the same pass."""
    observation = Observation()
    months = collect_set(col(YEAR) * 100 + col(MONTH)).alias("months")
    materialised_df = materialise(df.observe(observation, months), folder)
    return materialised_df, {
        divmod(year_month, 100) for year_month in observation.get["months"]
    }


def month_partition_filter(months: Collection[Month]) -> Column:
    """Return a predicate that lets Spark prune all partitions outside `months`."""
    return (col(YEAR) * 100 + col(MONTH)).isin(
        [year * 100 + month for year, month in months]
    )


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance so that a small month goes to one task and file, and a large month to several."""
    return df.hint("rebalance", *YEAR_MONTH)


@dataclass(frozen=True)
class Layer:
    """A collection of named Parquet datasets under one folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a dataset's path, validating its name to prevent path traversal."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
            raise ValueError(f"not a dataset name: {name!r}")
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> str:
        """Return the table name used by `register`, with the layer's folder name as its schema."""
        schema_name = re.sub(r"\W", "_", self.folder.rpartition("/")[2], flags=re.ASCII)
        return f"`{schema_name}`.`{name.replace('-', '_')}`"

    def names(self) -> list[str]:
        """List the datasets that contain at least one file or partition."""
        storage = Storage(self.spark)
        entries = storage.entries(self.folder) if storage.exists(self.folder) else []
        nonempty_names = [
            entry.name for entry in entries if storage.any_entry(entry.path)
        ]
        return [
            name.removesuffix(".parquet")
            for name in nonempty_names
            if name.endswith(".parquet")
        ]

    def register(self, name: str, schema: StructType | None = None) -> None:
        """Register a dataset in the session catalog. The table remains valid after overwrites."""
        register_external_table(
            self.spark,
            self.table(name),
            self.path(name),
            self.read(name, schema).schema,
        )

    def exists(self, name: str) -> bool:
        """Return whether the dataset exists."""
        return Storage(self.spark).exists(self.path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a dataset. An empty partitioned dataset requires an explicit `schema`."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def read_together(self, names: Iterable[str], schema: StructType) -> DataFrame:
        """Read several unpartitioned datasets with the same schema in a single scan."""
        return self.spark.read.schema(schema).parquet(*map(self.path, names))

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Create or overwrite a dataset with `df` and return the stored rows.

        Rows are first staged and validated with `check`, so `df` may read from the target dataset.
        A failed staging job or a check that raises leaves the target unchanged.
        """
        with working_folder(self.spark, inside=self.folder) as staging_dir:
            staging_layer = Layer(self.spark, staging_dir)
            df.write.partitionBy(*partition_by).parquet(staging_layer.path(name))
            if check:
                check(staging_layer.read(name, df.schema))
            self._put_in_place(staging_layer.path(name), name, df.schema, partition_by)
        return self.read(name, df.schema)

    def write_by_month(
        self, df: DataFrame, name: str, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Write a dataset partitioned by month, so months can be read and replaced separately."""
        return self.write(rebalance_by_month(df), name, YEAR_MONTH, check)

    def append_by_month(self, df: DataFrame, name: str) -> None:
        """Append rows to monthly partitions as new files, which `compact_months` merges later."""
        rebalance_by_month(df).write.partitionBy(*YEAR_MONTH).parquet(
            self.path(name), "append"
        )

    def write_all(self, datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the DataFrames concurrently and return the stored datasets by name."""
        written_dfs = run_concurrently(
            self.spark, lambda name: self.write(datasets[name], name), datasets
        )
        return dict(zip(datasets, written_dfs, strict=True))

    def write_split(
        self, df: DataFrame, column: str, names_by_value: Mapping[int, str]
    ) -> None:
        """Split `df` by `column` in one pass, writing a dataset per entry in `names_by_value`."""
        storage = Storage(self.spark)
        schema = df.drop(column).schema

        def commit_split(staged_path: str, name: str) -> None:
            if storage.exists(staged_path):
                self._put_in_place(staged_path, name, schema)
            else:
                self.write(create_local_dataframe(self.spark, [], schema.toDDL()), name)

        with working_folder(self.spark, inside=self.folder) as staging_dir:
            df.write.partitionBy(column).parquet(f"{staging_dir}/all")
            splits = [
                (f"{staging_dir}/all/{column}={value}", name)
                for value, name in names_by_value.items()
            ]
            run_concurrently(self.spark, lambda split: commit_split(*split), splits)

    def replace_months(
        self,
        df: DataFrame,
        name: str,
        emptied: Iterable[Month] = (),
        file_rows: int = 0,
    ) -> None:
        """Overwrite only the monthly partitions present in `df`, and truncate those in `emptied`.

        Spark commits the partitions after all tasks finish, so `df` may read from the target. If
        `file_rows` is set, `df` is not rebalanced and each file has at most that many rows.
        """
        writer = _overwriter(
            df if file_rows else rebalance_by_month(df), YEAR_MONTH, "dynamic"
        )
        if file_rows:
            writer = writer.option("maxRecordsPerFile", file_rows)
        writer.parquet(self.path(name))
        empty_partitions = [
            f"/{YEAR}={year}/{MONTH}={month}" for year, month in emptied
        ]
        self._write_no_rows(name, empty_partitions, df.drop(*YEAR_MONTH).schema)
        refresh_table(self.spark, self.table(name))

    def supersede(self, df: DataFrame, name: str) -> DataFrame:
        """Like `write`, but archive the previous dataset under `_superseded` for rollback."""
        with working_folder(self.spark, inside=self.folder) as staging_dir:
            df.write.parquet(f"{staging_dir}/dataset")
            publish(Storage(self.spark), f"{staging_dir}/dataset", self.path(name))
        refresh_table(self.spark, self.table(name))
        return self.read(name, df.schema)

    def _put_in_place(
        self,
        staged_path: str,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Commit staged data with a rename, or with a Spark overwrite if the dataset exists.

        A partition overwrite takes effect only after all tasks finish. If the overwrite fails, the
        complete dataset at `staged_path` replaces whatever remains of the target.
        """
        storage = Storage(self.spark)
        target_path = self.path(name)
        if not storage.exists(target_path):
            storage.move(staged_path, target_path)
            return
        staged_df = self.spark.read.schema(schema).parquet(staged_path)
        existing_partitions = _list_partitions(storage, target_path, partition_by)
        stale_partitions = existing_partitions - _list_partitions(
            storage, staged_path, partition_by
        )
        try:
            _overwriter(
                staged_df, partition_by, "dynamic" if existing_partitions else "static"
            ).parquet(target_path)
            self._write_no_rows(
                name, stale_partitions, staged_df.drop(*partition_by).schema
            )
        except BaseException:
            publish(storage, staged_path, target_path)
            raise
        finally:
            refresh_table(self.spark, self.table(name))

    def _write_no_rows(
        self, name: str, partitions: Iterable[str], schema: StructType
    ) -> None:
        def truncate_partition(partition: str) -> None:
            empty_df = create_local_dataframe(self.spark, [], schema.toDDL())
            empty_df.write.parquet(self.path(name) + partition, "overwrite")

        run_concurrently(self.spark, truncate_partition, partitions)


class Lake:
    """The layers under a root folder. The default root is deleted when the application exits."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark, "lake")
        self.bronze_dir = f"{self.folder}/bronze"
        self.silver = Layer(spark, f"{self.folder}/silver")
        self.gold = Layer(spark, f"{self.folder}/gold")
        self.quarantine = Layer(spark, f"{self.folder}/quarantine")


def _list_partitions(
    storage: Storage, folder: str, partition_by: Sequence[str]
) -> set[str]:
    """The partition folders below `folder`, such as `/ano=2019/mes=1`."""
    paths = {""}
    for column in partition_by:
        children = (
            (path, entry.name)
            for path in paths
            for entry in storage.entries(folder + path)
        )
        paths = {
            f"{path}/{name}" for path, name in children if name.startswith(f"{column}=")
        }
    return paths


def _overwriter(
    df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    writer = df.write.partitionBy(*partition_by).mode("overwrite")
    return writer.option("partitionOverwriteMode", overwrite_mode)
