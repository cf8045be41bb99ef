"""Bronze folder layout and readers. The default names are:

airports.dat      the airport list, without header
carriers.csv      the carrier list, with the header Code,Description
flights/          one YEAR.csv per year, directly or in subfolders
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jetstrata.functions.csv_text import positional_names, text_schema
from jetstrata.operators.conform import (
    SchemaMismatchError,
    find_header_errors,
    header_positions,
)
from jetstrata.plans.inputs import MISNAMED_FILES, canonical_file_name
from jetstrata.sources.csv_files import (
    CsvFile,
    find_csv_files,
    list_csv_files,
    read_by_header,
    read_csv,
    read_headers,
    read_skipped_lines,
)

AIRPORTS_FILE = "airports.dat"
CARRIERS_FILE = "carriers.csv"
FLIGHTS_FOLDER = "flights"

CARRIERS_HEADER = ("Code", "Description")
AIRPORT_FIELD_COUNT = 12


def resolve_canonical_names(file_names: Iterable[str]) -> dict[str, str]:
    """Map source names to bronze names. Misnamed files get their canonical name, if not taken."""
    bronze_names = {name: name for name in file_names}
    for year, misnamed in MISNAMED_FILES.items():
        if misnamed in bronze_names and canonical_file_name(year) not in bronze_names:
            bronze_names[misnamed] = canonical_file_name(year)
    return bronze_names


def read_flight_files(
    spark: SparkSession, files: Iterable[CsvFile], **options: bool
) -> DataFrame:
    """Read `file_name` and the nine raw columns of every record. Missing columns are null."""
    return read_by_header(spark, files, header_positions, **options)


def read_airport_file(
    spark: SparkSession, path: str, *, header: bool = False, multiline: bool = False
) -> DataFrame:
    """Read an airport list into the string columns `_c0` to `_c11`."""
    schema = text_schema(positional_names(AIRPORT_FIELD_COUNT))
    records = read_csv(spark, [path], schema, header=header, multiline=multiline)
    return (
        records
        if multiline
        else records.union(read_skipped_lines(spark, [path], schema.names))
    )


@dataclass(frozen=True)
class Bronze:
    """Reader for a bronze folder. Set `multiline` if quoted fields may contain line breaks."""

    spark: SparkSession
    folder: str
    multiline: bool = False
    airports_file: str = AIRPORTS_FILE
    carriers_file: str = CARRIERS_FILE
    flights_folder: str = FLIGHTS_FOLDER

    def airports(self) -> DataFrame:
        """Read the raw airport list."""
        path = f"{self.folder}/{self.airports_file}"
        return read_airport_file(self.spark, path, multiline=self.multiline)

    def carriers(self) -> DataFrame:
        """Read the raw carrier list as `code` and `description` columns."""
        files = find_csv_files(self.spark, [f"{self.folder}/{self.carriers_file}"])
        records = read_by_header(
            self.spark, files, _carrier_column_indices, multiline=self.multiline
        )
        return records.drop("file_name")

    def flight_headers(self) -> DataFrame:
        """Return the name and columns of every flight file."""
        return read_headers(self.spark, [f"{self.folder}/{self.flights_folder}"])

    def flight_files(self) -> list[CsvFile]:
        """List all flight files with their headers."""
        return list_csv_files(self.spark, f"{self.folder}/{self.flights_folder}")

    def flights_by_year(self, years: Iterable[int]) -> dict[int, DataFrame]:
        """Read the raw flights for each year.

        Fails fast, listing every error, if a year has no file or a file lacks a required column.
        """
        files = self.flight_files()
        bronze_names = resolve_canonical_names(file.name for file in files)
        files_by_year = {
            year: [
                file
                for file in files
                if bronze_names[file.name] == canonical_file_name(year)
            ]
            for year in years
        }
        errors = [
            f"{canonical_file_name(year)}: not found"
            for year, year_files in files_by_year.items()
            if not year_files
        ]
        for year_files in files_by_year.values():
            errors += [
                f"{f.name}: {error}"
                for f in year_files
                for error in find_header_errors(f.columns)
            ]
        if errors:
            raise SchemaMismatchError("; ".join(errors))
        return {
            year: read_flight_files(self.spark, year_files, multiline=self.multiline)
            for year, year_files in files_by_year.items()
        }


def _carrier_column_indices(header: Sequence[str]) -> dict[str, int]:
    if missing := [name for name in CARRIERS_HEADER if name not in header]:
        raise SchemaMismatchError(f"the carrier list has no {' and no '.join(missing)}")
    return {name.lower(): header.index(name) for name in CARRIERS_HEADER}
