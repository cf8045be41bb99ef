"""Tests that approximate aggregates stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, floor, length, lit, pmod, sqrt, when

from jetstrata.columns import (
    CARRIER,
    DATE,
    DELAY,
    DEST,
    FLIGHT_NUMBER,
    ORIGIN,
    YEAR_MONTH,
)
from jetstrata.plans import estimates
from jetstrata.plans.estimates import sketches
from tests.compare import run_reference_sql, rows


def high_cardinality_flights(spark):
    """Generate more routes, services and delays than a sketch can hold, with heavy hitters last."""
    row_id = col("id")
    dest = when(row_id < 390_000, row_id).otherwise(-floor(sqrt(row_id - 390_000) / 8))
    return spark.range(400_000).select(
        lit("2018-05-01").cast("date").alias(DATE),
        lit("X1").alias(CARRIER),
        lit(1).alias(FLIGHT_NUMBER),
        lit("HUB").alias(ORIGIN),
        dest.cast("string").alias(DEST),
        pmod(F.hash(row_id), lit(100_000)).alias(DELAY),
    )


def assert_busiest_routes(actual, routes_pdf):
    exact_counts = Counter(map(tuple, routes_pdf.to_numpy()))
    total = len(routes_pdf)
    estimated_counts = {
        (origin, dest): estimate for origin, dest, estimate, _ in actual
    }
    assert len(estimated_counts) == len(actual)
    assert all(row[-1] == total for row in actual)
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimated_counts)
    for route, estimate in estimated_counts.items():
        assert exact_counts[route] >= 0.001 * total
        assert abs(estimate - exact_counts[route]) <= math.ceil(0.0005 * total)


def assert_quantiles(actual, delays):
    row_count, *quantiles = actual
    assert row_count == len(delays)
    assert quantiles == sorted(quantiles)
    for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
        assert value in delays
        assert np.sum(delays < value) <= (probability + 0.005) * row_count + 1
        assert np.sum(delays <= value) >= (probability - 0.005) * row_count - 1


def test_busiest_routes_within_error_bounds(spark, any_dir):
    routes_pdf = run_reference_sql(any_dir, f"SELECT {ORIGIN}, {DEST} FROM clean")
    assert_busiest_routes(
        rows(estimates.approx_busiest_routes(spark, any_dir)), routes_pdf
    )


def test_busiest_routes_when_cardinality_exceeds_sketch_capacity(spark):
    flights_df = high_cardinality_flights(spark)
    actual = rows(sketches.estimate_busiest_routes(flights_df))
    assert actual
    assert_busiest_routes(actual, flights_df.select(ORIGIN, DEST).toArrow().to_pandas())


def test_delay_quantiles_within_error_bounds(spark, any_dir):
    flights_pdf = run_reference_sql(
        any_dir, f"SELECT ano, mes, {CARRIER}, {DELAY} FROM clean"
    )
    delays_by_group = {
        key: delays.to_numpy()
        for key, delays in flights_pdf.groupby([*YEAR_MONTH, CARRIER])[DELAY]
    }
    actual = rows(estimates.approx_delay_quantiles(spark, any_dir))
    assert [row[:3] for row in actual] == sorted(delays_by_group)
    for row in actual:
        assert_quantiles(row[3:], delays_by_group[row[:3]])


def test_delay_quantiles_for_single_large_group(spark):
    flights_df = high_cardinality_flights(spark)
    [actual] = rows(sketches.estimate_delay_quantiles(flights_df))
    assert_quantiles(actual[3:], flights_df.select(DELAY).toArrow()[DELAY].to_numpy())


def test_distinct_services_within_error_bounds(spark, any_dir):
    expected = run_reference_sql(
        any_dir,
        f"""SELECT {ORIGIN}, coalesce(ano::VARCHAR, 'all'), count(*),
            count(DISTINCT ({CARRIER}, {FLIGHT_NUMBER}, {DEST}))
        FROM clean GROUP BY {ORIGIN}, ROLLUP (ano) ORDER BY ALL""",
    ).to_numpy()
    actual = rows(estimates.approx_distinct_services(spark, any_dir))
    assert [row[:3] for row in actual] == [tuple(row[:3]) for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected, strict=True):
        assert estimate >= 1
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_rollup_counts_each_service_once_across_years(spark):
    flights_df = high_cardinality_flights(spark)
    sketches_df = sketches.sketch_services(
        flights_df.union(flights_df.withColumn(DATE, add_months(DATE, 12)))
    )
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 9000
    actual = rows(sketches.estimate_services(sketches_df))
    assert [row[1:3] for row in actual] == [
        ("2018", 400_000),
        ("2019", 400_000),
        ("all", 800_000),
    ]
    assert all(math.isclose(estimate, 390_000, rel_tol=0.05) for *_, estimate in actual)
