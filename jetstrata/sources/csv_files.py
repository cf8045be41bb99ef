"""Discover and read CSV files whose headers may differ.

A CSV file is either a single file or a directory of `part-*` files that all have the same header.
The multipart form is used for files too large for one task.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    input_file_name,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    replace,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from jetstrata.functions.csv_text import (
    CSV_OPTIONS,
    is_blank,
    positional_names,
    split_fields,
    text_schema,
)
from jetstrata.session import create_local_dataframe
from jetstrata.sources.filesystem import Storage
from jetstrata.sources.headers import can_open, derive_from_header

# Given a header's column names, maps each requested column to its index, or None if it is missing.
type ColumnFinder = Callable[[Sequence[str]], Mapping[str, int | None]]

# Matches lines containing only spaces and control characters, which Spark's CSV reader skips.
SKIPPED_LINE_PATTERN = r"\A[\x00-\x20]*+\z"

_MIN_HEADERS_PER_TASK = 64


class CsvFile(NamedTuple):
    """A CSV file and the column names in its header."""

    name: str
    path: str
    columns: tuple[str, ...]
    in_parts: bool


def escape_file_name(name: str) -> str:
    """Percent-encode `name` so it is neither hidden nor a path. Ordinary names are unchanged."""
    if not name:
        raise ValueError("a file needs a name")
    return re.sub(r"^[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe=" "))


def list_csv_files(spark: SparkSession, directory: str) -> list[CsvFile]:
    """List the files in a directory recursively, reading only their header lines."""
    return find_csv_files(spark, [directory])


def find_csv_files(spark: SparkSession, paths: Iterable[str]) -> list[CsvFile]:
    """Collect the result of `read_headers` into a list sorted by path, for planning scans."""
    rows = sorted(read_headers(spark, paths).collect(), key=lambda row: row.path)
    return [
        CsvFile(name, path, tuple(columns), in_parts)
        for name, path, columns, in_parts in rows
    ]


def read_headers(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return a row of `CsvFile` fields per file at `paths`, reading headers on the executors.

    Directories are expanded recursively, except that a multipart file counts as one file.
    """
    roots = list(map(Storage(spark).entry, paths))
    explicit_file_names = {root.name for root in roots if not root.is_folder}
    lines_df = spark.read.text(
        _escape_globs(root.path for root in roots), recursiveFileLookup=True
    )
    files_by_path, uris = {}, lines_df.inputFiles()
    for uri in uris:
        parent_dir, _, name = unquote(uri).rpartition("/")
        in_parts = name.startswith("part-") and name not in explicit_file_names
        path = parent_dir if in_parts else f"{parent_dir}/{name}"
        files_by_path[path] = unquote(path.rpartition("/")[2]), path, uri, in_parts
    schema = "name string, path string, uri string, in_parts boolean"
    num_partitions = len(files_by_path) // _MIN_HEADERS_PER_TASK + 1
    listing_df = create_local_dataframe(spark, files_by_path.values(), schema).coalesce(
        num_partitions
    )
    if not uris or can_open(uris[0]):
        headers_df = listing_df.withColumn("columns", derive_from_header(col("uri")))
    else:
        headers_df = _with_scanned_headers(listing_df, lines_df)
    return headers_df.select(*CsvFile._fields)


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    *,
    header: bool,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV columns by position, padding short records with nulls and truncating long ones.

    `multiline` allows line breaks in quoted fields, but limits each physical file to one task.
    """
    # Disable column pruning: skipping a field such as ",x" makes the parser misalign later fields.
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, columnPruning=False)
    return reader.csv(_escape_globs(paths), header=header, multiLine=multiline)


def read_skipped_lines(
    spark: SparkSession, paths: Sequence[str], columns: list[str]
) -> DataFrame:
    """Read the records that `read_csv` skips without `multiline`, as the given string `columns`.

    Every non-blank line is a record, but Spark also skips lines such as a single tab. These have
    only one field, so jobs that keep only complete records can omit this scan.
    """
    line = col("value")
    skipped_df = spark.read.text(_escape_globs(paths)).filter(
        ~line.contains(",") & line.rlike(SKIPPED_LINE_PATTERN) & ~is_blank(line)
    )
    null_columns = [lit(None).cast("string").alias(name) for name in columns[1:]]
    return skipped_df.select(line.alias(columns[0]), *null_columns)


def write_csv(df: DataFrame, path: str, *, header: bool = False) -> None:
    """Write a multipart CSV file. Fails if `path` already exists."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path, header=header)


def read_by_header(
    spark: SparkSession,
    files: Iterable[CsvFile],
    find_columns: ColumnFinder,
    *,
    multiline: bool = False,
    every_line: bool = False,
) -> DataFrame:
    """Read `file_name` and the columns `find_columns` resolves from each file's header, as strings.

    By default, Spark applies the first header to all files by position, misaligning their columns.
    Files with identical headers share one scan, so the plan grows per layout rather than per file.
    `every_line` also includes the records from `read_skipped_lines`.
    """
    files_by_layout = defaultdict(list)
    for file in files:
        files_by_layout[file.columns, file.in_parts].append(file)
    if not files_by_layout:
        return create_local_dataframe(
            spark, [], text_schema(["file_name", *find_columns(())]).toDDL()
        )
    scans = [
        _read_layout(spark, group, find_columns, multiline, every_line)
        for group in files_by_layout.values()
    ]
    return reduce(DataFrame.unionByName, scans)


def _read_layout(
    spark: SparkSession,
    files: list[CsvFile],
    find_columns: ColumnFinder,
    multiline: bool,
    every_line: bool,
) -> DataFrame:
    fields = positional_names(len(files[0].columns))
    paths = [file.path for file in files]
    scans = [
        read_csv(spark, paths, text_schema(fields), header=True, multiline=multiline)
    ]
    if every_line and not multiline:
        scans.append(read_skipped_lines(spark, paths, fields))
    projection = [
        (lit(None).cast("string") if position is None else col(fields[position])).alias(
            name
        )
        for name, position in find_columns(files[0].columns).items()
    ]
    file_name = _source_file_name(files).alias("file_name")
    return reduce(DataFrame.union, (df.select(file_name, *projection) for df in scans))


def _source_file_name(files: Sequence[CsvFile]) -> Column:
    """Derive each record's source file name from the URI in Spark's file metadata."""
    path_suffix = substring_index(
        "_metadata.file_path", "/", -2 if files[0].in_parts else -1
    )
    encoded_name = substring_index(path_suffix, "/", 1)
    name_map = {file.path.rpartition("/")[2]: file.name for file in files}
    if all(quote(basename) == basename for basename in name_map):
        return encoded_name
    lookup = map_from_arrays(lit(list(name_map)), lit(list(name_map.values())))
    return lookup[url_decode(replace(encoded_name, lit("+"), lit("%2B")))]


def _with_scanned_headers(listing_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add each file's header `columns` by scanning `lines_df`, which works on any storage."""
    line = col("value")
    first_block_df = lines_df.filter(
        (col("_metadata.file_block_start") == 0) & ~line.rlike(SKIPPED_LINE_PATTERN)
    )
    indexed_df = first_block_df.select(
        input_file_name(), monotonically_increasing_id(), line
    )
    headers_df = (
        indexed_df.toDF("uri", "number", "line")
        .groupBy("uri")
        .agg(min_by("line", "number"))
    )
    column_names = transform(
        split_fields(coalesce("header", lit(""))),
        lambda name, index: when(name == "", format_string("_c%d", index)).otherwise(
            name
        ),
    )
    return listing_df.join(headers_df.toDF("uri", "header"), "uri", "left").withColumn(
        "columns", column_names
    )


def _escape_globs(paths: Iterable[str]) -> list[str]:
    """Escape glob characters so that Spark treats the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
