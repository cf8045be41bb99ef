"""Small-file compaction for month-partitioned datasets fragmented by repeated loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor
from pyspark.sql.types import StructType

from jetstrata.columns import YEAR_MONTH
from jetstrata.operators.lookup import join_lookup
from jetstrata.sources.layer import Layer, Month, RowCountError, month_partition_filter
from jetstrata.sources.scratch import materialise, working_folder

MAX_ROWS_PER_FILE = 1_000_000


def file_stats_by_month(df: DataFrame) -> DataFrame:
    """Return file count (`files`), row count (`rows`) and max file rows (`largest`) per month."""
    by_month = _count_rows_by_file(df).groupBy(*YEAR_MONTH)
    return by_month.agg(
        count("*").alias("files"),
        F.sum("rows").alias("rows"),
        F.max("rows").alias("largest"),
    )


def compact_months(
    layer: Layer,
    name: str,
    schema: StructType | None = None,
    file_rows: int = MAX_ROWS_PER_FILE,
) -> set[Month]:
    """Compact each month into the fewest files of at most `file_rows` rows.

    Return the rewritten months; partitions that are already compact are skipped. Output is staged
    and its row counts validated first, so a staging failure or a count mismatch leaves the
    original files in place.
    """
    source_df = layer.read(name, schema)
    needs_compaction = (col("files") > ceil(col("rows") / file_rows)) | (
        col("largest") > file_rows
    )
    expected_counts = _collect_row_counts(
        file_stats_by_month(source_df).filter(needs_compaction)
    )
    if not expected_counts:
        return set()
    with working_folder(layer.spark) as scratch_dir:
        compacted_df = _in_full_files(
            source_df.filter(month_partition_filter(expected_counts)),
            file_rows,
            scratch_dir,
        )
        staged_df = Layer(layer.spark, scratch_dir).write(
            compacted_df, name, YEAR_MONTH
        )
        if _collect_row_counts(file_stats_by_month(staged_df)) != expected_counts:
            raise RowCountError(
                f"compacting {name} would change the rows of its months"
            )
        layer.replace_months(
            _in_full_files(staged_df, file_rows, scratch_dir), name, file_rows=file_rows
        )
    return set(expected_counts)


def _collect_row_counts(months: DataFrame) -> dict[Month, int]:
    counts = months.select(*YEAR_MONTH, "rows").collect()
    return {(year, month): row_count for year, month, row_count in counts}


def _count_rows_by_file(df: DataFrame) -> DataFrame:
    file_path = col("_metadata.file_path").alias("_file")
    return df.groupBy(*YEAR_MONTH, file_path).agg(count("*").alias("rows"))


def _in_full_files(df: DataFrame, file_rows: int, scratch_dir: str) -> DataFrame:
    """Repartition each month, of any size, by buckets of exactly `file_rows` rows plus a remainder.

    A row's index within its month is its index in its file plus the row count of preceding files.
    """
    file_offset = F.sum("rows").over(
        Window.partitionBy(*YEAR_MONTH).orderBy("_file")
    ) - col("rows")
    indexed_df = df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    offsets_df = _count_rows_by_file(df).select("_file", file_offset.alias("_shift"))
    with_offsets_df = join_lookup(
        indexed_df, materialise(offsets_df, scratch_dir), ["_file"]
    )
    bucket_id = floor((col("_row") + col("_shift")) / file_rows)
    return with_offsets_df.repartition(*YEAR_MONTH, bucket_id).select(df.columns)
