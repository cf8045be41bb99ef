"""Write delivered data to named CSV files.

A single job stages all files in a delivery, splitting each into part files according to its size.
The files are published under their final names only after that job succeeds.
"""

from collections.abc import Iterator, Mapping, Sequence
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    concat_ws,
    desc,
    format_string,
    lit,
    when,
)

from jetstrata.functions.csv_text import CSV_OPTIONS
from jetstrata.functions.position import row_index_in_partition
from jetstrata.session import create_local_dataframe, temporary_settings
from jetstrata.sources.csv_files import (
    SKIPPED_LINE_PATTERN,
    escape_file_name,
    write_csv,
)
from jetstrata.sources.filesystem import Storage
from jetstrata.sources.publishing import publish
from jetstrata.sources.scratch import working_folder

# Multiline CSV is not splittable, so cap the size of each part file.
_PART_ROWS = 1_000_000

# Spark settings are session-wide, so writes that override one must be serialised.
_WRITE_LOCK = Lock()


def escape_header(line: Column) -> Column:
    """Quote a header line if readers would skip it and treat the first record as the header."""
    return when(
        line.rlike(SKIPPED_LINE_PATTERN), format_string('"%s"', line)
    ).otherwise(line)


def land_lines(
    lines_df: DataFrame,
    headers: Mapping[str, str],
    folder: str,
    renamed: Mapping[str, str] | None = None,
    in_order: bool = True,
) -> None:
    """Write each file in `headers` as its header followed by its unmodified lines.

    `lines_df` has `file_name`, `line_id` and `line_text`; lines of unlisted files are ignored.
    `renamed` maps source file names to alternative output names. If `in_order` is false, each task
    writes the lines it read, which avoids a shuffle.
    """
    spark = lines_df.sparkSession
    headers_df = create_local_dataframe(
        spark,
        [(file_index, *entry) for file_index, entry in enumerate(headers.items())],
        "slot int, file_name string, line_text string",
    )
    body_df = lines_df.join(headers_df.select("file_name", "slot"), "file_name")
    rows_df = headers_df.unionByName(body_df, allowMissingColumns=True).drop(
        "file_name"
    )
    if in_order:
        # Headers have a null line_id, so they sort first. Large files are range-partitioned.
        rows_df = rows_df.orderBy("slot", "line_id").withColumn(
            "opens_part", row_index_in_partition() == 0
        )
    else:
        rows_df = rows_df.withColumn("opens_part", _is_first_in_partition(col("slot")))
        rows_df = rows_df.sortWithinPartitions("slot", desc("opens_part"))

    header = escape_header(
        lit(list(headers.values())).cast("array<string>")[col("slot")]
    )
    text = (
        when(col("line_id").isNull(), header)
        .when(col("opens_part"), concat_ws("\n", header, "line_text"))
        .otherwise(col("line_text"))
    )
    output_df = rows_df.select("slot", text.alias("text"))

    storage = Storage(spark)
    with working_folder(spark, inside=folder) as staging_dir:
        output_df.write.option("maxRecordsPerFile", 0).partitionBy("slot").text(
            f"{staging_dir}/files"
        )
        for file_index, name in enumerate(headers):
            target_name = escape_file_name((renamed or {}).get(name, name))
            publish(
                storage,
                f"{staging_dir}/files/slot={file_index}",
                f"{folder}/{target_name}",
            )


def land_rows(
    df: DataFrame, file_column: str, file_names: Sequence[str], folder: str
) -> None:
    """Write each file in `file_names` that has rows, using the column names as its header.

    Each task streams rows to one open writer per file, so memory use does not grow with its input.
    By default, Spark would first sort all of the task's rows by file.
    """
    spark = df.sparkSession
    indexed_df = (
        df.filter(col(file_column).isin(*file_names))
        .withColumn("slot", array_position(lit(list(file_names)), col(file_column)) - 1)
        .drop(file_column)
    )
    # Spark falls back to sorting once this many writers are open, so allow one extra.
    writer_settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(len(file_names) + 1)
    }
    storage = Storage(spark)
    with working_folder(spark, inside=folder) as staging_dir:
        writer = indexed_df.write.options(**CSV_OPTIONS, maxRecordsPerFile=_PART_ROWS)
        with _WRITE_LOCK, temporary_settings(spark, writer_settings):
            writer.partitionBy("slot").csv(f"{staging_dir}/files", header=True)
        for partition in storage.entries(f"{staging_dir}/files"):
            name = file_names[int(partition.name.removeprefix("slot="))]
            publish(storage, partition.path, f"{folder}/{escape_file_name(name)}")


def land_table(df: DataFrame, folder: str, file_name: str, *, header: bool) -> None:
    """Write an entire DataFrame as CSV under `file_name`."""
    spark = df.sparkSession
    with working_folder(spark, inside=folder) as staging_dir:
        write_csv(df, f"{staging_dir}/file", header=header)
        publish(
            Storage(spark),
            f"{staging_dir}/file",
            f"{folder}/{escape_file_name(file_name)}",
        )


def _is_first_in_partition(key: Column) -> Column:
    """Flag the first row for each key in a partition. Only the key column leaves the JVM."""

    @arrow_udf("boolean")
    def is_first(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen_keys = np.empty(0, np.int32)
        for batch in batches:
            distinct_keys, first_indices = np.unique(batch, return_index=True)
            first_row_mask = np.zeros(len(batch), bool)
            first_row_mask[first_indices] = ~np.isin(distinct_keys, seen_keys)
            seen_keys = np.union1d(seen_keys, distinct_keys)
            yield pa.array(first_row_mask)

    return is_first.asNondeterministic()(key)
