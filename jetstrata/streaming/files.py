"""Parse and clean the lines of flight files as they arrive."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, regexp_extract, replace, url_decode

from jetstrata.functions.clock import year_and_month
from jetstrata.functions.csv_text import parse_header, split_fields
from jetstrata.operators.conform import RAW_COLUMNS, clean, header_positions
from jetstrata.operators.lookup import join_lookup
from jetstrata.plans.bronze.deliveries import read_delivered_headers
from jetstrata.session import create_local_dataframe
from jetstrata.sources.headers import derive_from_header
from jetstrata.sources.layer import Lake
from jetstrata.sources.tables import read_table
from jetstrata.streaming.runner import read_file_stream, replay, get_replay_dir
from jetstrata.streaming.sinks import Sink, append_to

STREAMED_FLIGHTS = "streamed_flights"


def read_csv_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the CSV files in `input_dir` as rows of `file_name` and the nine raw columns.

    Each task looks up the header of the file it reads, so schemas may differ and large files remain
    splittable. Header lines are included as rows, but are always dropped during cleaning.
    """
    lines = read_file_stream(spark, input_dir, "value string", files_per_batch, "text")
    uri = col("_metadata.file_path")
    encoded_name = regexp_extract(uri, "([^/]*)(/part-[^/]*)?$", 1)
    positions = derive_from_header(
        uri, lambda names: [*header_positions(names).values()], "array<int>"
    )
    split_df = lines.select(
        url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name"),
        split_fields(col("value")).alias("fields"),
        positions.alias("at"),
    )
    fields = (
        get("fields", get("at", i)).alias(column)
        for i, column in enumerate(RAW_COLUMNS)
    )
    return split_df.select("file_name", *fields)


def parse_flight_lines(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse each line into `file_name` and the nine raw columns, using its file's header."""
    positions_df = create_local_dataframe(
        lines.sparkSession,
        [
            (name, *header_positions(parse_header(line)).values())
            for name, line in headers.items()
        ],
        ", ".join(["file_name string", *(f"{column} int" for column in RAW_COLUMNS)]),
    )
    split_df = join_lookup(lines, positions_df, ["file_name"]).withColumn(
        "fields", split_fields(col("line_text"))
    )
    return split_df.select(
        "file_name", *(get("fields", column).alias(column) for column in RAW_COLUMNS)
    )


def create_flight_sink(lake: Lake, raw_df: DataFrame) -> Sink:
    """Create a sink that appends clean flights exactly once to a table partitioned by month.

    `raw_df` must include a `file_name` column.
    """
    flights_df = clean(raw_df, keep=["file_name"]).select("*", *year_and_month())
    return append_to(lake.silver, STREAMED_FLIGHTS, flights_df, by_month=True)


def keep_flights_from_files(
    lake: Lake, headers: Mapping[str, str], lines: DataFrame
) -> Sink:
    """Parse `lines` using separately supplied `headers` and pass them to `create_flight_sink`."""
    return create_flight_sink(lake, parse_flight_lines(lines, headers))


def stream_files_to_silver(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the lines of the delivered files into a silver table partitioned by month.

    Lines are parsed using their file's header, cleaned and written exactly once, even on restart.
    """
    lines = read_table(spark, data_dir, "flight_lines")
    headers = read_delivered_headers(spark, data_dir)
    sink_factory = partial(keep_flights_from_files, Lake(spark, lake_dir), headers)
    return replay(lines, sink_factory, get_replay_dir(lake_dir, STREAMED_FLIGHTS))
