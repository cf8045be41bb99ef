"""Test data quality guarantees that a single SQL query cannot verify."""

from collections import Counter

from pyspark.sql.functions import col

from jetstrata.columns import AIR_TIME
from jetstrata.functions.encoding import REPLACEMENT_CHARACTER, repair_encoding
from jetstrata.plans import inputs, quality
from jetstrata.plans.quality.cleaning_loss import loss_by_carrier, sort_out
from jetstrata.plans.quality.duplicates import find_conflicting_records
from jetstrata.plans.quality.plausibility import find_air_time_outliers
from jetstrata.plans.silver.yearly import ALL_FLIGHTS
from jetstrata.session import create_local_dataframe
from tests.compare import run_reference_sql, rows
from tests.made_up import (
    make_clean_flight,
    flights,
    to_mojibake,
    make_raw_flight,
    make_raw_df,
)


def reference_repair_mojibake(text):
    try:
        decoded = text.encode("latin-1").decode()
    except UnicodeError:
        return text
    return text if decoded == text else reference_repair_mojibake(decoded)


def test_encoding_repair_matches_python_reference(spark, any_dir):
    airports_pdf = run_reference_sql(
        any_dir, "SELECT _c1 AS name, _c2 AS city, _c3 AS country FROM airports_raw"
    )
    counts = Counter(map(tuple, airports_pdf.melt().dropna().to_numpy()))
    expected = [
        (field, text, None if repaired == text else repaired, count)
        for (field, text), count in sorted(counts.items())
        if (repaired := reference_repair_mojibake(text)) != text
        or REPLACEMENT_CHARACTER in text
    ]
    assert rows(quality.airports_encoding_repair(spark, any_dir)) == expected


def test_encoding_repair_reverses_repeated_mojibake(spark):
    # Deliberately decode the names with the wrong encoding up to four times.
    valid_names = ["Plácido", "東京", "Łódź 😀", "plain", ""]
    pairs = current_pairs = [(name, name) for name in valid_names]
    for _ in range(4):
        current_pairs = [(name, to_mojibake(text)) for name, text in current_pairs]
        pairs = pairs + current_pairs
    df = create_local_dataframe(spark, pairs, "name string, text string")
    assert df.filter(~repair_encoding(col("text")).eqNullSafe(col("name"))).isEmpty()


def test_silver_and_quarantine_counts_reconcile_with_raw(spark, awkward_dir, lake):
    rejected_count = quality.flights_quarantine(spark, awkward_dir, lake.folder).count()
    valid_count = lake.silver.read(ALL_FLIGHTS).count()
    assert min(valid_count, rejected_count) > 0
    assert (
        valid_count + rejected_count
        == inputs.read_raw_flights(spark, awkward_dir).count()
    )


def test_rejected_rows_are_attributed_to_first_matching_reason(spark):
    row_overrides = [
        {"cancelled": "1.0"},
        {"cancelled": "1.0", "diverted": "1.0", "dep_time": "2400.0"},
        {"diverted": "1.0", "air_time": ""},
        {"dep_time": "2400.0"},
        {"fl_date": "2018-02-30", "dest": None, "distance": "1e3"},
    ]
    raw_df = make_raw_df(
        spark,
        "flights_wide",
        [make_raw_flight(**overrides) for overrides in row_overrides],
    )
    assert rows(loss_by_carrier(raw_df)) == [("2018.csv", "X1", 5, 1, 1, 1, 1, 1, 0.8)]
    assert rows(
        sort_out(raw_df).select("rejected.missing_fields", "rejected.unreadable_fields")
    ) == [
        (None, None),
        *[("", "dep_time")] * 2,
        ("air_time", ""),
        ("dest", "fl_date,distance"),
    ]


def test_flags_conflicting_records_but_not_exact_duplicates(spark):
    records = [
        *[make_clean_flight(number=2)] * 3,
        make_clean_flight(delay=5),
        make_clean_flight(delay=5),
        make_clean_flight(delay=-1),
    ]
    assert rows(find_conflicting_records(flights(spark, records))) == [
        (*make_clean_flight()[:5], 2, 3, -1, 5)
    ]


def test_air_time_is_outlier_only_beyond_ten_deviations(spark):
    frequent_route_flights = [
        make_clean_flight(air=air_time)
        for air_time in (49, 50, 60, 60, 60, 60, 60, 70, 71)
    ]
    rare_route_flights = [
        make_clean_flight(route="AAA CCC", air=air_time)
        for air_time in (60, 60, 60, 999)
    ]
    outliers_df = find_air_time_outliers(
        flights(spark, frequent_route_flights + rare_route_flights)
    )
    assert rows(outliers_df.select(AIR_TIME)) == [(49,), (71,)]
