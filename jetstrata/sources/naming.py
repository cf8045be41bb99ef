"""Register stored datasets in the session catalog so that they can be queried with SQL."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from jetstrata.columns import YEAR, YEAR_MONTH
from jetstrata.sources.filesystem import Storage


def register_external_table(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    """Register the Parquet dataset at `path` as `table`, such as `gold.delay_cube`.

    The table is external, so dropping it preserves the files. A managed table is never replaced.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {table.partition('.')[0]}")
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise FileExistsError(f"{table} exists and is no external table")
        spark.sql(f"DROP TABLE {table}")
    first_entry = Storage(spark).any_entry(path)
    is_partitioned = first_entry is not None and first_entry.name.startswith(f"{YEAR}=")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(YEAR_MONTH)})" if is_partitioned else ""
    )
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    storage_clause = f"USING parquet {partition_clause} LOCATION '{escaped_path}'"
    spark.sql(f"CREATE TABLE {table} ({schema.toDDL()}) {storage_clause}")
    refresh_table(spark, table)


def refresh_table(spark: SparkSession, table: str) -> None:
    """Refresh the file listing and recover the partitions of `table`, if it is registered."""
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
        if any(column.isPartition for column in spark.catalog.listColumns(table)):
            spark.catalog.recoverPartitions(table)
