"""Tests for landing source data in the bronze layer."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from jetstrata.plans import bronze
from jetstrata.plans.bronze.flight_files import TEXT_DELIVERY_FOLDER, compare_columns
from jetstrata.plans.bronze.folder import resolve_canonical_names
from jetstrata.sources.csv_files import read_headers
from tests.compare import list_data_files, recorded_writes, rows
from tests.made_up import HEADER, RECORD, write_source_tables, write_text_files


def test_misnamed_file_resolves_to_canonical_name_unless_it_exists():
    assert resolve_canonical_names(["20.csv", "2019.csv"]) == {
        "20.csv": "2020.csv",
        "2019.csv": "2019.csv",
    }
    assert resolve_canonical_names(["20.csv", "2020.csv"]) == {
        "20.csv": "20.csv",
        "2020.csv": "2020.csv",
    }


def test_misnamed_file_is_not_baseline_even_when_canonical_file_exists(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path, dict.fromkeys(["20.csv", "2019.csv", "2020.csv"], ["a"])
    )
    comparison_df = compare_columns(read_headers(spark, [input_dir]))
    assert rows(comparison_df.select("baseline_file")) == [("2019.csv",)] * 3


def test_compares_thousands_of_headers_without_collect(spark, tmp_path, monkeypatch):
    files = {f"{i:05}.csv": ["a,b", "1,2"] for i in range(3000)}
    input_dir = write_text_files(
        tmp_path, files | {"odd 1%.csv": ["b,c"], "void.csv": []}
    )
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(0)), "collect", None)
        comparison_df = compare_columns(read_headers(spark, [input_dir]))
    assert comparison_df.count() == 3002
    assert rows(
        comparison_df.filter("NOT matches").drop("baseline_file", "matches")
    ) == [
        ("odd 1%.csv", 2, "a", "c"),
        ("void.csv", 1, "a,b", "_c0"),
    ]


def test_tab_only_line_counts_as_record(spark, tmp_path):
    flight_lines = enumerate([RECORD, "\t", "", "  ", RECORD])
    airport_lines = enumerate(["1,First", "\t", " ", "2,Second"])
    tables = {
        "flight_files": [{"file_name": "a.csv", "header_line": HEADER}],
        "flight_lines": [
            dict(line_id=n, file_name="a.csv", line_text=t) for n, t in flight_lines
        ],
        "airport_lines": [dict(line_no=n, line_text=text) for n, text in airport_lines],
    }
    data_dir = write_source_tables(tmp_path, tables)
    flights_df = bronze.read_flight_csv(spark, data_dir).select("fl_date", "origin")
    assert rows(flights_df) == [("\t", None), *[("2018-05-01", "AAA")] * 2]
    assert bronze.bronze_land_flight_files(spark, data_dir).first().record_count == 3
    assert rows(bronze.airports_schema_report(spark, data_dir))[0] == (
        "_c0",
        "string",
        3,
        0,
    )
    airports_df = bronze.bronze_airports_to_csv(spark, data_dir).select("_c0", "_c1")
    assert rows(airports_df) == [(None, None), (2, "Second")]


def test_read_flight_csv_lands_lines_without_shuffle(spark, sample_dir):
    with recorded_writes() as plans:
        bronze.read_flight_csv(spark, sample_dir)
    assert len(plans) == 1
    assert "partitioning(" not in plans[0]


def test_landing_is_idempotent(spark, awkward_dir, lake):
    first_result = rows(
        bronze.bronze_land_flight_files(spark, awkward_dir, lake.folder)
    )
    assert (
        rows(bronze.bronze_land_flight_files(spark, awkward_dir, lake.folder))
        == first_result
    )
    landed_files = {
        path.name for path in Path(lake.bronze_dir, TEXT_DELIVERY_FOLDER).iterdir()
    }
    assert "2020.csv" in landed_files
    assert "20.csv" not in landed_files


def test_airports_to_csv_raises_if_target_exists(spark, awkward_dir, lake):
    bronze.bronze_airports_to_csv(spark, awkward_dir, lake.folder)
    files_before = list_data_files(lake.folder)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        bronze.bronze_airports_to_csv(spark, awkward_dir, lake.folder)
    assert list_data_files(lake.folder) == files_before
