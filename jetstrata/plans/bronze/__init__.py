"""Jobs that ingest source data into the bronze layer and read it back."""

from jetstrata.plans.bronze.airport_file import (
    airports_schema_report,
    bronze_airports_to_csv,
)
from jetstrata.plans.bronze.flight_files import (
    bronze_land_flight_files,
    flight_files_column_check,
    read_flight_csv,
)

__all__ = [
    "airports_schema_report",
    "bronze_airports_to_csv",
    "bronze_land_flight_files",
    "flight_files_column_check",
    "read_flight_csv",
]
