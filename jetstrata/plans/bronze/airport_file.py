"""Jobs for the version of the airport list delivered as CSV text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from jetstrata.functions.parsing import parse_number
from jetstrata.plans.bronze.deliveries import (
    land_airport_text,
    land_airport_text_with_header,
)
from jetstrata.plans.bronze.folder import read_airport_file
from jetstrata.sources.csv_files import read_csv, write_csv
from jetstrata.sources.layer import Lake
from jetstrata.sources.scratch import create_scratch_folder, working_folder
from jetstrata.sources.tables import SCHEMAS

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
_WIDENING_TYPES = ("int", "bigint", "double", "string")


def convert_airport_file(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert an airport file with a header to typed, headerless CSV. `target` must not exist."""

    def cast_field(field: StructField) -> Column:
        column = col(field.name)
        data_type = field.dataType.simpleString()
        return (
            column
            if data_type == "string"
            else parse_number(column, data_type).alias(field.name)
        )

    schema = StructType.fromDDL(SCHEMAS["airports_raw"])
    write_csv(
        read_airport_file(spark, source, header=True).select(*map(cast_field, schema)),
        target,
    )
    return read_csv(spark, [target], schema, header=False)


def bronze_airports_to_csv(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the newer airport list to bronze as typed, headerless CSV.

    The first line is treated as a header, so the airport on that line is dropped.
    """
    target = f"{Lake(spark, lake_dir).bronze_dir}/airports.csv"
    with working_folder(spark) as folder:
        source = land_airport_text_with_header(spark, data_dir, folder)
        return convert_airport_file(spark, source, target)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type of each string column and count its null and non-null values."""

    def profile_column(name: str) -> Column:
        value = col(name)
        candidate_indices = [
            when(parse_number(value, data_type).isNotNull(), index)
            for index, data_type in enumerate(_WIDENING_TYPES[:-1])
        ]
        string_index = lit(len(candidate_indices))
        widest_index = F.max(
            coalesce(*candidate_indices, when(value.isNotNull(), string_index))
        )
        return struct(
            lit(name).alias("column_name"),
            lit(list(_WIDENING_TYPES))[coalesce(widest_index, string_index)].alias(
                "data_type"
            ),
            count(value).alias("value_count"),
            count_if(value.isNull()).alias("null_count"),
        )

    return df.agg(array(*map(profile_column, df.columns)).alias("all")).select(
        inline("all")
    )


def airports_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type for each of the twelve fields of the newer airport list.

    Scans every record, because a single non-numeric value prevents reading a column as numeric.
    """
    path = land_airport_text(spark, data_dir, create_scratch_folder(spark, "files"))
    return infer_column_types(read_airport_file(spark, path))
