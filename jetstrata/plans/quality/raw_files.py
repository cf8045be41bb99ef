"""Checks on raw source files: column profiling, malformed lines and date coverage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dayofmonth,
    greatest,
    last_day,
    length,
    lit,
    make_date,
    posexplode,
    when,
)

from jetstrata.columns import DATE, FILE_YEAR, MONTH, YEAR, YEAR_MONTH
from jetstrata.functions.clock import year_and_month
from jetstrata.functions.csv_text import field_count, is_blank
from jetstrata.functions.parsing import non_empty, parse_integer
from jetstrata.functions.punctuality import flight_count
from jetstrata.operators.conform import clean, union_all
from jetstrata.operators.lookup import join_lookup
from jetstrata.plans import inputs
from jetstrata.session import create_local_dataframe
from jetstrata.sources.layer import Lake
from jetstrata.sources.tables import read_table

MALFORMED_LINES = "malformed_lines"


def profile_text_columns(df: DataFrame, per: str) -> DataFrame:
    """Group by `per` and profile each remaining string column to help choose its data type.

    The input is scanned once, and each distinct value is evaluated once regardless of frequency.
    """
    columns = [name for name in df.columns if name != per]
    value_counts = (
        df.select(per, posexplode(array(*columns)).alias("position", "text"))
        .groupBy(per, "position", "text")
        .count()
    )
    text = non_empty(col("text"))
    count = col("count")
    return value_counts.groupBy(
        per, lit(columns)[col("position")].alias("column_name")
    ).agg(
        F.sum(count).alias("row_count"),
        F.sum(when(text.isNull(), count).otherwise(0)).alias("missing_count"),
        F.count(text).alias("distinct_count"),
        F.sum(when(parse_integer(text).isNotNull(), count).otherwise(0)).alias(
            "integer_count"
        ),
        coalesce(F.max(length(text)), lit(0)).alias("max_length"),
    )


def find_malformed_lines(lines: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Find lines that are blank, repeat their file's header or have the wrong field count."""
    header_field_count = greatest(field_count(col("header_line")), lit(1))
    headers = file_listing.withColumn("expected_count", header_field_count)
    line = col("line_text")
    actual = col("field_count")
    expected = col("expected_count")
    error_type = (
        when(is_blank(line), "blank")
        .when(line == col("header_line"), "header")
        .when(actual < expected, "short")
        .otherwise("long")
    )
    return (
        join_lookup(
            lines.withColumn("field_count", field_count(line)), headers, ["file_name"]
        )
        .filter((actual != expected) | (line == col("header_line")))
        .select(
            "line_id", "file_name", line, error_type.alias("problem"), actual, expected
        )
    )


def month_coverage(raw: DataFrame, years: Iterable[int]) -> DataFrame:
    """Count flights and days per yearly file and month, including empty and misfiled months."""
    daily_counts = (
        clean(raw, keep=["source_file"])
        .groupBy("source_file", DATE)
        .agg(flight_count())
    )
    actual = daily_counts.select(
        inputs.parse_file_year(col("source_file")), *year_and_month(), DATE, "flights"
    )
    expected = create_local_dataframe(
        raw.sparkSession,
        [(year, year, month, 0) for year in years for month in range(1, 13)],
        f"{FILE_YEAR} int, {YEAR} int, {MONTH} int, flights bigint",
    )
    is_misfiled = col(YEAR) != col(FILE_YEAR)
    days_in_month = dayofmonth(last_day(make_date(YEAR, MONTH, lit(1))))
    return (
        actual.unionByName(expected, allowMissingColumns=True)
        .groupBy(FILE_YEAR, *YEAR_MONTH)
        .agg(
            F.sum("flights").alias("flights"),
            F.count(DATE).cast("int").alias("days_covered"),
        )
        .withColumns(
            {
                "days_missing": when(~is_misfiled, days_in_month - col("days_covered")),
                "misfiled": is_misfiled,
            }
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, distinct and integer values for each raw column of each yearly file.

    These statistics inform the choice of columns and data types in the silver schema.
    """
    return union_all(
        profile_text_columns(
            read_table(spark, data_dir, table), per="source_file"
        ).select(lit(table).alias("table_name"), "*")
        for table in inputs.FLIGHT_TABLES
    )


def csv_malformed_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine CSV lines that are blank, repeat the header or have the wrong field count.

    Spark's CSV reader silently accepts all of these, so a corrupt file would go unnoticed.
    """
    lines = read_table(spark, data_dir, "flight_lines")
    malformed = find_malformed_lines(lines, read_table(spark, data_dir, "flight_files"))
    return Lake(spark, lake_dir).quarantine.write(malformed, MALFORMED_LINES)


def file_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights and days covered per month in each yearly file.

    Missing days suggest a truncated file; `misfiled` months contain records from another year.
    """
    return month_coverage(inputs.read_raw_flights(spark, data_dir), inputs.YEARS)
