"""Ingest an arbitrary list of flight CSV files in one job."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jetstrata.operators.conform import clean, find_header_errors
from jetstrata.operators.dimensions import with_carrier_names
from jetstrata.plans import inputs
from jetstrata.plans.bronze.deliveries import land_flight_text
from jetstrata.plans.bronze.folder import read_flight_files
from jetstrata.session import create_local_dataframe
from jetstrata.sources.csv_files import find_csv_files
from jetstrata.sources.layer import Lake
from jetstrata.sources.scratch import working_folder

INGESTED_FLIGHTS = "ingested_flights"
REJECTED_FILES = "refused_files"

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """The stored flights, and the stored `file_name` and `reason` of each rejected file."""

    flights: DataFrame
    refused: DataFrame


def ingest(lake: Lake, paths: Iterable[str], carriers_df: DataFrame) -> IngestResult:
    """Cast and clean the flights at `paths`, add carrier names, and write them as one dataset.

    Files with a missing or duplicate required column are reported, and the rest are loaded.
    """
    accepted_files, rejected_files = [], []
    for file in find_csv_files(lake.spark, paths):
        if reason := "; ".join(find_header_errors(file.columns)):
            log.warning("refused %s: %s", file.name, reason)
            rejected_files.append((file.name, reason))
        else:
            accepted_files.append(file)

    flights_df = clean(
        read_flight_files(lake.spark, accepted_files), keep=["file_name"]
    )
    rejected_df = create_local_dataframe(
        lake.spark, rejected_files, "file_name string, reason string"
    )
    return IngestResult(
        lake.silver.write(
            with_carrier_names(flights_df, carriers_df), INGESTED_FLIGHTS
        ),
        lake.quarantine.write(rejected_df, REJECTED_FILES),
    )


def ingest_flight_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load every delivered CSV file with a valid header into silver, with carrier names.

    An invalid file does not fail the load: its name and rejection reason are written to quarantine.
    """
    with working_folder(spark) as scratch_dir:
        paths = [file.path for file in land_flight_text(spark, data_dir, scratch_dir)]
        return ingest(
            Lake(spark, lake_dir), paths, inputs.carriers(spark, data_dir)
        ).flights
