"""Referential integrity and encoding checks for the carrier and airport dimensions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, trim, upper, when

from jetstrata.columns import AIRPORT, CARRIER, DEST, ORIGIN
from jetstrata.functions.encoding import (
    REPLACEMENT_CHARACTER,
    is_mojibake,
    repair_encoding,
)
from jetstrata.functions.punctuality import flight_count
from jetstrata.operators.conform import conform
from jetstrata.plans import inputs
from jetstrata.sources.tables import read_table

_ROLE_AND_CODE = ["code_role", "code"]


def find_mismatched_codes(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find codes that do not match exactly one dimension row, and the rows a join adds or drops."""
    return (
        _unpivot_by_role(flights, carrier=CARRIER, origin=ORIGIN, dest=DEST)
        .groupBy(*_ROLE_AND_CODE)
        .agg(flight_count())
        .join(_count_dimension_codes(carriers, airports), _ROLE_AND_CODE, "left")
        .fillna({"dimension_rows": 0})
        .filter(col("dimension_rows") != 1)
        .withColumn("row_change", col("flights") * (col("dimension_rows") - 1))
    )


def find_unnormalized_codes(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find unmatched codes that match a dimension's `listed_code` once trimmed and uppercased."""
    dim_codes = _count_dimension_codes(carriers, airports).withColumnRenamed(
        "code", "listed_code"
    )
    return (
        find_mismatched_codes(flights, carriers, airports)
        .filter(col("dimension_rows") == 0)
        .withColumn("listed_code", upper(trim("code")))
        .join(dim_codes, ["code_role", "listed_code"], "left_semi")
        .select(*_ROLE_AND_CODE, "listed_code", "flights")
    )


def _count_dimension_codes(carriers: DataFrame, airports: DataFrame) -> DataFrame:
    airport_codes = _unpivot_by_role(airports, origin=AIRPORT, dest=AIRPORT)
    dim_codes = _unpivot_by_role(carriers, carrier=CARRIER).unionByName(airport_codes)
    return dim_codes.groupBy(*_ROLE_AND_CODE).agg(count("*").alias("dimension_rows"))


def _unpivot_by_role(df: DataFrame, **columns: str) -> DataFrame:
    aliased = df.select(*(col(column).alias(role) for role, column in columns.items()))
    return aliased.unpivot([], list(columns), *_ROLE_AND_CODE)


def find_airport_encoding_errors(raw: DataFrame) -> DataFrame:
    """Find encoding errors in names, cities and countries, repairing those that are lossless."""
    fields = raw.select(
        col("_c1").alias("name"), col("_c2").alias("city"), col("_c3").alias("country")
    )
    text = col("damaged_text")
    return (
        fields.unpivot([], fields.columns, "field_name", "damaged_text")
        .filter(is_mojibake(text) | text.contains(REPLACEMENT_CHARACTER))
        .groupBy("field_name", text)
        .agg(count("*").alias("row_count"))
        .select(
            "field_name",
            text,
            when(is_mojibake(text), repair_encoding(text)).alias("repaired_text"),
            "row_count",
        )
    )


def code_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in use that are missing from or duplicated in the carrier or airport dimension.

    `row_change` is the number of rows that an inner join on the code would add or drop.
    """
    return find_mismatched_codes(
        inputs.read_clean_flights(spark, data_dir),
        inputs.carriers(spark, data_dir),
        inputs.airports(spark, data_dir),
    )


def code_spelling_repairs(
    spark: SparkSession, data_dir: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Suggest the dimension code for each padded or lowercase code that would fail to join.

    Cleaning never modifies codes, so `flights` shows how many rows an upstream fix would affect.
    Incomplete flights are included. `years` defaults to all delivered yearly files.
    """
    return find_unnormalized_codes(
        conform(inputs.read_raw_flights(spark, data_dir, years)),
        inputs.carriers(spark, data_dir),
        inputs.airports(spark, data_dir),
    )


def airports_encoding_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List airport names, cities and countries with encoding errors, alongside the repaired text.

    Applying these corrections avoids having to exclude the affected airports.
    """
    return find_airport_encoding_errors(read_table(spark, data_dir, "airports_raw"))
