"""Tests for conforming both raw layouts to one schema and rejecting schema mismatches."""

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from jetstrata.columns import DELAY, FLIGHT_SCHEMA
from jetstrata.operators.conform import SchemaMismatchError, clean, conform, union_all
from tests.compare import rows
from tests.made_up import make_clean_flight, flights, make_raw_flight, make_raw_df


@pytest.mark.parametrize("table", ["flights_wide", "flights_narrow", "flight_feed"])
def test_every_layout_conforms_to_flight_schema(spark, table):
    conformed_df = conform(make_raw_df(spark, table, [make_raw_flight()]))
    assert conformed_df.schema == StructType.fromDDL(FLIGHT_SCHEMA)
    assert rows(conformed_df) == [make_clean_flight()]


def test_conform_keeps_all_rows_and_clean_drops_incomplete_rows(spark):
    raw_df = make_raw_df(
        spark,
        "flights_wide",
        [make_raw_flight()] * 2 + [make_raw_flight(dep_time="2400"), {}],
    )
    assert conform(raw_df).count() == 4
    assert rows(clean(raw_df)) == [make_clean_flight(), make_clean_flight()]


def test_rejects_missing_column(spark):
    with pytest.raises(SchemaMismatchError, match="no AIR_TIME"):
        conform(make_raw_df(spark, "flights_wide", []).drop("air_time"))


def test_rejects_ambiguous_carrier_columns(spark):
    ambiguous_df = make_raw_df(spark, "flights_wide", []).withColumn(
        "op_unique_carrier", lit("X2")
    )
    with pytest.raises(SchemaMismatchError, match="more than one OP_CARRIER"):
        conform(ambiguous_df)


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    df = flights(spark, [make_clean_flight()])
    assert rows(union_all([df, df.select(*reversed(df.columns))])) == [
        make_clean_flight(),
        make_clean_flight(),
    ]


def test_union_rejects_mismatched_column_types(spark):
    df = flights(spark, [make_clean_flight()])
    with pytest.raises(SchemaMismatchError, match=DELAY):
        union_all([df, df.withColumn(DELAY, col(DELAY).cast("string"))])
