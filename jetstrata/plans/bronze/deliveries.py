"""Land the source tables as CSV files in a bronze folder without modifying any rows."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jetstrata.functions.csv_text import is_blank
from jetstrata.operators.conform import RAW_COLUMNS
from jetstrata.plans.bronze.folder import (
    AIRPORTS_FILE,
    CARRIERS_FILE,
    CARRIERS_HEADER,
    FLIGHTS_FOLDER,
    Bronze,
)
from jetstrata.plans.inputs import FLIGHT_TABLES, YEARS, delivered_file_name
from jetstrata.session import run_concurrently
from jetstrata.sources.csv_files import CsvFile, list_csv_files, read_headers
from jetstrata.sources.filesystem import Storage
from jetstrata.sources.landing import land_lines, land_rows, land_table
from jetstrata.sources.scratch import working_folder
from jetstrata.sources.tables import read_table

# Header names that are not simply the table's column name in upper case.
_EMPTY_TRAILING_COLUMNS = {"unnamed_27": "Unnamed: 27", "_c20": ""}


class TextDelivery(NamedTuple):
    """Table names for a CSV text delivery: the file manifest with headers, and the data lines."""

    listing: str
    lines: str


SECOND_DELIVERY = TextDelivery("flight_files", "flight_lines")
RESENT_FILES = TextDelivery("resent_files", "resent_lines")


@contextmanager
def passing_bronze(spark: SparkSession) -> Iterator[Bronze]:
    """Yield an empty, temporary bronze folder for staging tables before loading them to silver."""
    with working_folder(spark) as folder:
        yield Bronze(spark, folder, multiline=True)


def land_airports(spark: SparkSession, data_dir: str, bronze_dir: str) -> None:
    """Land the airport list."""
    land_table(
        read_table(spark, data_dir, "airports_raw"),
        bronze_dir,
        AIRPORTS_FILE,
        header=False,
    )


def land_carriers(spark: SparkSession, data_dir: str, bronze_dir: str) -> None:
    """Land the carrier list."""
    carriers = read_table(spark, data_dir, "carriers_raw").toDF(*CARRIERS_HEADER)
    land_table(carriers, bronze_dir, CARRIERS_FILE, header=True)


def land_flight_tables(
    spark: SparkSession, data_dir: str, bronze_dir: str, years: Iterable[int] = YEARS
) -> None:
    """Land the yearly files delivered in tabular form, with one subfolder per layout.

    A year with no rows gets a header-only file, to distinguish it from a year never delivered.
    """
    folder = f"{bronze_dir}/{FLIGHTS_FOLDER}"
    file_names = [delivered_file_name(year) for year in years]

    def land_layout(table: str) -> None:
        df = read_table(spark, data_dir, table)
        header = [
            _EMPTY_TRAILING_COLUMNS.get(name, name.upper()) for name in df.columns
        ]
        layout = table.removeprefix("flights_")
        land_rows(df.toDF(*header), "SOURCE_FILE", file_names, f"{folder}/{layout}")

    run_concurrently(spark, land_layout, FLIGHT_TABLES)
    existing_names = {
        file.name for file in read_headers(spark, [folder]).select("name").collect()
    }
    for name in set(file_names) - existing_names:
        Storage(spark).write_text(
            f"{folder}/{name}", ",".join(RAW_COLUMNS).upper() + "\n"
        )


def land_all(
    spark: SparkSession, data_dir: str, bronze_dir: str, years: Iterable[int] = YEARS
) -> None:
    """Land all inputs of the silver layer."""
    steps = (land_airports, land_carriers, partial(land_flight_tables, years=years))
    run_concurrently(spark, lambda step: step(spark, data_dir, bronze_dir), steps)


def read_delivered_headers(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the header line of each file delivered as text, keyed by file name."""
    return dict(sorted(read_table(spark, data_dir, "flight_files").collect()))


def land_flight_text(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    file_filter: Column | None = None,
    delivery: TextDelivery = SECOND_DELIVERY,
) -> list[CsvFile]:
    """Land the files delivered as text and list the folder. Line order is not preserved.

    `file_filter` is a predicate on `file_name`.
    """
    predicate = lit(True) if file_filter is None else file_filter
    manifest, lines = (
        read_table(spark, data_dir, table).filter(predicate) for table in delivery
    )
    land_lines(lines, dict(manifest.collect()), folder, in_order=False)
    return list_csv_files(spark, folder)


def land_airport_text(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Land the newer version of the airport list in an empty folder and return its path."""
    path = f"{folder}/{AIRPORTS_FILE}"
    _read_airport_lines(spark, data_dir).orderBy("line_id").select(
        "line_text"
    ).write.text(path)
    return path


def land_airport_text_with_header(
    spark: SparkSession, data_dir: str, folder: str
) -> str:
    """Like `land_airport_text`, but use the first non-blank line as the header."""
    lines = _read_airport_lines(spark, data_dir)
    header_row = lines.filter(~is_blank(col("line_text"))).orderBy("line_id").first()
    data_lines = (
        lines.filter(col("line_id") > header_row.line_id) if header_row else lines
    )
    land_lines(
        data_lines, {AIRPORTS_FILE: header_row.line_text if header_row else ""}, folder
    )
    return f"{folder}/{AIRPORTS_FILE}"


def _read_airport_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airport_lines").select(
        lit(AIRPORTS_FILE).alias("file_name"),
        col("line_no").alias("line_id"),
        "line_text",
    )
