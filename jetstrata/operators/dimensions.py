"""Clean the carrier and airport dimension tables and enrich flights with their names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from jetstrata.columns import (
    AIRPORT,
    AIRPORT_COLUMNS,
    AIRPORT_NAME,
    CARRIER,
    CARRIER_NAME,
    CITY,
    COUNTRY,
    OPERATOR,
)
from jetstrata.functions.parsing import non_empty
from jetstrata.operators.lookup import join_lookup

# Mappings from raw to silver column names.
CARRIER_FIELDS = {"code": CARRIER, "description": CARRIER_NAME}
AIRPORT_FIELDS = {"_c1": AIRPORT_NAME, "_c2": CITY, "_c3": COUNTRY, "_c4": AIRPORT}

# Airport records with known encoding errors. The name is intentionally garbled.
EXCLUDED_AIRPORT_NAMES = ("PlÃ¡cido de Castro",)
EXCLUDED_AIRPORT_CODES = ("SIA",)


def clean_carriers(raw: DataFrame) -> DataFrame:
    """Return distinct, complete (code, name) pairs. A code may have multiple names."""
    return _select_complete_rows(raw, CARRIER_FIELDS).distinct()


def clean_airports(raw: DataFrame) -> DataFrame:
    """Select name, city, country and code from complete, non-excluded rows, keeping duplicates."""
    is_excluded_name = col(AIRPORT_NAME).isin(*EXCLUDED_AIRPORT_NAMES)
    is_excluded_code = col(AIRPORT).isin(*EXCLUDED_AIRPORT_CODES)
    return _select_complete_rows(raw, AIRPORT_FIELDS).filter(
        ~(is_excluded_name | is_excluded_code)
    )


def one_name_per_carrier(carriers: DataFrame) -> DataFrame:
    """Keep the lexicographically first name per carrier code to prevent join fan-out."""
    return carriers.groupBy(CARRIER).agg(F.min(CARRIER_NAME).alias(CARRIER_NAME))


def deduplicate_airports(airports: DataFrame) -> DataFrame:
    """Keep the first record per airport code, ordered by name, city and country."""
    first_record = F.min(struct(AIRPORT_NAME, CITY, COUNTRY))
    return (
        airports.groupBy(AIRPORT)
        .agg(first_record.alias("first"))
        .select(AIRPORT, "first.*")
    )


def get_airport_coordinates(raw: DataFrame) -> DataFrame:
    """Return the minimum valid (latitude, longitude) pair per airport code as `place`."""
    latitude, longitude = col("_c6"), col("_c7")
    coordinates = struct(latitude.alias("latitude"), longitude.alias("longitude"))
    return (
        raw.filter(latitude.between(-90, 90) & longitude.between(-180, 180))
        .groupBy(col("_c4").alias(AIRPORT))
        .agg(F.min(coordinates).alias("place"))
    )


def with_carrier_names(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Join carrier names, returning one row per flight and name. Unmatched flights are dropped."""
    return join_lookup(flights, carriers, [CARRIER])


def replace_carrier_codes(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Join as in `with_carrier_names`, replacing the carrier code column with the name."""
    name = col(CARRIER_NAME).alias(OPERATOR)
    joined_df = with_carrier_names(flights, carriers)
    return joined_df.select(
        *(name if column == CARRIER else column for column in flights.columns)
    )


def merge_airport_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Upsert `new_df` into `old_df` by airport code and return the distinct records.

    `status` is 'unchanged', 'changed', 'added', or 'retained' if the code is only in `old_df`.
    """
    tagged_df = old_df.select(*AIRPORT_COLUMNS, lit(False).alias("is_new")).unionByName(
        new_df.select(*AIRPORT_COLUMNS, lit(True).alias("is_new"))
    )
    in_old = bool_or(~col("is_new"))
    in_new = bool_or("is_new")
    records = tagged_df.groupBy(*AIRPORT_COLUMNS).agg(
        in_old.alias("in_old"), in_new.alias("in_new")
    )
    codes = tagged_df.groupBy(AIRPORT).agg(
        in_old.alias("code_in_old"), in_new.alias("code_in_new")
    )
    status = (
        when(~col("in_new"), "retained")
        .when(col("in_old"), "unchanged")
        .when(col("code_in_old"), "changed")
        .otherwise("added")
    )
    return (
        records.join(codes, AIRPORT)
        .filter(col("in_new") | ~col("code_in_new"))
        .select(*AIRPORT_COLUMNS, status.alias("status"))
    )


def _select_complete_rows(raw: DataFrame, fields: dict[str, str]) -> DataFrame:
    return raw.select(
        *(non_empty(col(old)).alias(new) for old, new in fields.items())
    ).dropna()
