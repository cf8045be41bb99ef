"""Tests that full-dataset jobs include the misnamed 2020 file. All rows are synthetic."""

import pytest

from jetstrata.plans import gold, quality
from tests.compare import recorded_writes, rows, count_scans
from tests.made_up import HEADER, RECORD, make_raw_flight, write_source_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write one 2013 flight with a header-only redelivery, and two 2020 flights, one incomplete."""
    overrides_2020 = {"source_file": "20.csv", "fl_date": "2020-05-01"}
    tables = {
        "flights_wide": [make_raw_flight(source_file="2013.csv", fl_date="2013-01-01")],
        "flights_narrow": [
            make_raw_flight(
                **overrides_2020, arr_delay="20", taxi_out="10", wheels_off="0611"
            ),
            make_raw_flight(**overrides_2020, op_carrier=" x1", air_time=None),
        ],
        "carriers_raw": [{"code": "X1", "description": "Zeta Air"}],
        "flight_files": [
            dict(file_name=f, header_line=HEADER) for f in ("2013.csv", "20.csv")
        ],
        "flight_lines": [{"line_id": 1, "file_name": "20.csv", "line_text": RECORD}],
    }
    return write_source_tables(tmp_path_factory.mktemp("years"), tables)


def test_reports_inconsistent_flight_times(spark, data_dir):
    violations_df = quality.flight_time_consistency(spark, data_dir).filter(
        "rows_broken > 0"
    )
    assert rows(violations_df) == [("20.csv", "wheels_off", 1, 1)]


def test_code_spelling_repairs_include_incomplete_flights(spark, data_dir):
    assert rows(quality.code_spelling_repairs(spark, data_dir)) == [
        ("carrier", " x1", "X1", 1)
    ]
    assert quality.code_spelling_repairs(spark, data_dir, years=[2013]).isEmpty()


def test_arrival_punctuality_includes_misnamed_file(spark, data_dir):
    assert rows(gold.gold_arrival_punctuality(spark, data_dir)) == [
        (2020, "X1", 1, 0, 1, 0, 20.0, -20.0)
    ]


def test_gold_full_run_includes_misnamed_file(spark, data_dir):
    row_counts = dict(gold.gold_full_run(spark, data_dir).collect())
    tables = "flights_enriched", "carrier_daily_totals", "service_sketches"
    assert [row_counts[name] for name in tables] == [2, 2, 2]


def test_redelivery_preview_retains_year_with_empty_redelivery(spark, data_dir):
    assert rows(quality.redelivery_changes(spark, data_dir)) == [
        (2013, 2013, 1, 1, 1, 1, 0, 0, False),
        (2020, 2018, 5, 0, 1, 0, 0, 1, True),
        (2020, 2020, 5, 1, 0, 0, 1, 0, True),
    ]


def test_quarantine_scans_raw_rows_once(spark, data_dir):
    with recorded_writes() as plans:
        quality.flights_quarantine(spark, data_dir)
    assert (
        count_scans("flights_wide", plans) + count_scans("flights_narrow", plans) == 1
    )
