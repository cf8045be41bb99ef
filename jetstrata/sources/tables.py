"""Schemas and readers for the source tables, each a Parquet file or folder in the data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _string_schema(column_names: str) -> str:
    return ", ".join(f"{name} string" for name in column_names.split())


# Maps each delay cause to the raw column with its delay in minutes.
CAUSE_COLUMNS = {
    cause: f"{cause}_delay"
    for cause in ("carrier", "weather", "nas", "security", "late_aircraft")
}
_DELAY_CAUSES = " ".join(CAUSE_COLUMNS.values())

SCHEMAS = {
    # The yearly files up to 2018.
    "flights_wide": _string_schema(
        "source_file fl_date op_carrier op_carrier_fl_num origin dest crs_dep_time dep_time"
        " dep_delay taxi_out wheels_off wheels_on taxi_in crs_arr_time arr_time arr_delay"
        " cancelled cancellation_code diverted crs_elapsed_time actual_elapsed_time air_time"
        f" distance {_DELAY_CAUSES} unnamed_27"
    ),
    # The yearly files from 2019 on.
    "flights_narrow": _string_schema(
        "source_file fl_date op_unique_carrier op_carrier_fl_num origin dest dep_time dep_delay"
        " taxi_out wheels_off wheels_on taxi_in arr_time arr_delay air_time distance"
        f" {_DELAY_CAUSES} _c20"
    ),
    # Unparsed CSV files: the file manifest and the raw lines.
    "flight_files": _string_schema("file_name header_line"),
    "flight_lines": "line_id bigint, " + _string_schema("file_name line_text"),
    # Corrected and redelivered yearly files, in the same format.
    "resent_files": _string_schema("file_name header_line"),
    "resent_lines": "line_id bigint, " + _string_schema("file_name line_text"),
    # Individual flight reports received after the files.
    "flight_feed": "message_id bigint, sent_at timestamp_ntz, "
    + _string_schema(
        "fl_date op_unique_carrier op_carrier_fl_num origin dest dep_time dep_delay air_time"
        " distance"
    ),
    # Reports with an aircraft tail number. Later reports have higher IDs.
    "aircraft_legs": "report_id bigint, "
    + _string_schema(
        "tail_num fl_date op_carrier op_carrier_fl_num origin dest crs_dep_time dep_time dep_delay"
        " crs_arr_time arr_time arr_delay cancelled diverted air_time distance late_aircraft_delay"
    ),
    "carriers_raw": _string_schema("code description"),
    # Airport ID, name, city, country, IATA code, ICAO code, latitude, longitude, altitude,
    # UTC offset in hours, DST rule and time zone name.
    "airports_raw": "_c0 bigint, _c1 string, _c2 string, _c3 string, _c4 string, _c5 string,"
    " _c6 double, _c7 double, _c8 int, _c9 double, _c10 string, _c11 string",
    # A newer version of the airport list, as unparsed CSV lines.
    "airport_lines": "line_no bigint, line_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return read_tables(spark, data_dir, [name])


def read_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> DataFrame:
    """Read several tables, matching columns by name and filling missing columns with nulls.

    Unlike a union, a single scan balances tasks evenly and compiles downstream steps only once.
    """
    fields = dict.fromkeys(
        field for name in names for field in SCHEMAS[name].split(", ")
    )
    paths = [f"{data_dir}/{name}.parquet" for name in names]
    return spark.read.schema(", ".join(fields)).parquet(*paths)
