"""Tests for loading, replacing and resuming the yearly datasets. All input files are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from jetstrata.columns import CARRIER, CARRIER_NAME, DISTANCE
from jetstrata.operators.conform import SchemaMismatchError
from jetstrata.plans.bronze.folder import Bronze
from jetstrata.plans.silver.full_run import build_silver, silver_full_run
from jetstrata.plans.silver.ingest import ingest
from jetstrata.plans.silver.resume import resume_years
from jetstrata.plans.silver.yearly import (
    read_with_file_years,
    reconcile_counts,
    replace_year,
    silver_flights_by_year,
    split_into_years,
    write_union,
    write_years,
    yearly_dataset_name,
)
from jetstrata.session import create_local_dataframe
from jetstrata.sources.csv_files import list_csv_files
from tests.compare import list_data_files, recorded_write_memory, rows
from tests.made_up import (
    BRONZE_FILES,
    HEADER,
    RECORD,
    make_clean_flight,
    flights,
    make_raw_flight,
    make_raw_df,
    write_source_tables,
    write_text_files,
)


@pytest.fixture
def one_flight(spark):
    return make_raw_df(spark, "flights_wide", [make_raw_flight()])


def test_yearly_load_writes_rows_without_buffering(spark, awkward_dir, tmp_path):
    with recorded_write_memory(spark, tmp_path) as memory_peaks:
        silver_flights_by_year(spark, awkward_dir)
    assert memory_peaks == {0}


def test_full_run_writes_flights_without_buffering(spark, tmp_path):
    raw_flights = [
        make_raw_flight(source_file=f"{year}.csv") for year in range(2009, 2020)
    ] * 2
    data_dir = write_source_tables(
        tmp_path, {"flights_wide": raw_flights, "flights_narrow": raw_flights}
    )
    with recorded_write_memory(spark, tmp_path) as memory_peaks:
        report_df = silver_full_run(spark, data_dir)
    assert memory_peaks == {0}
    assert rows(report_df)[-1] == ("flights", 44, 44, 0)


def test_full_run_returns_same_report_on_rerun(spark, lake):
    bronze = Bronze(spark, write_text_files(Path(lake.bronze_dir), BRONZE_FILES))
    for _ in range(2):
        assert rows(build_silver(bronze, lake.silver, [2019, 2020])) == [
            ("airports", 3, 2, 1),
            ("carriers", 2, 1, 1),
            ("df_2019_final", 3, 2, 1),
            ("df_2020_final", 1, 1, 0),
            ("flights", 3, 3, 0),
        ]


def test_full_run_reports_all_validation_errors_before_writing(spark, lake):
    files = BRONZE_FILES | {"flights/2018.csv": [HEADER.replace("DEST,", ""), RECORD]}
    bronze = Bronze(spark, write_text_files(Path(lake.bronze_dir), files))
    with pytest.raises(
        SchemaMismatchError, match="2017.csv: not found; 2018.csv: no DEST"
    ):
        build_silver(bronze, lake.silver, [2017, 2018, 2019])
    assert not Path(lake.silver.folder).exists()


def test_split_into_years_overwrites_all_years_including_empty_ones(spark, lake):
    def split_and_read_years(*file_names):
        raw_df = make_raw_df(
            spark,
            "flights_wide",
            [make_raw_flight(source_file=name) for name in file_names],
        )
        split_into_years(lake.silver, raw_df, [2019, 2020])
        return [
            year for year, *_ in rows(read_with_file_years(lake.silver, [2019, 2020]))
        ]

    assert split_and_read_years("2019.csv", "20.csv", "2019.csv") == [2019, 2019, 2020]
    assert split_and_read_years("2019.csv", "stray.csv") == [2019]
    assert len(list(Path(lake.silver.folder).iterdir())) == 2


def test_write_union_raises_on_schema_mismatch(spark, lake):
    lake.silver.write(flights(spark, [make_clean_flight()]), yearly_dataset_name(2018))
    lake.silver.write(
        flights(spark, [make_clean_flight()]).drop(DISTANCE), yearly_dataset_name(2019)
    )
    with pytest.raises(SchemaMismatchError, match=DISTANCE):
        write_union(lake.silver, [2018, 2019])


def test_reconcile_counts_detects_extra_row(spark, lake, one_flight):
    lake.silver.write(
        flights(spark, [make_clean_flight()] * 2), yearly_dataset_name(2018)
    )
    assert rows(reconcile_counts(one_flight, lake.silver, [2018])) == [
        ("2018", 1, 1, 2, False),
        ("all", 1, 1, 2, False),
    ]


@pytest.mark.parametrize(
    ("lines", "number"),
    [
        ([HEADER, RECORD.replace(",1,", ",7,")], 7),
        ([HEADER, "unreadable"], 1),
        ([HEADER.replace("DEST", "TO"), RECORD.replace(",1,", ",7,")], 1),
    ],
)
def test_replace_year_overwrites_only_when_file_is_valid(
    spark, lake, tmp_path, one_flight, lines, number
):
    write_years(lake.silver, {2013: one_flight, 2014: one_flight})
    other_year_path = lake.silver.path(yearly_dataset_name(2014))
    files_before = list_data_files(other_year_path)
    csv_files = list_csv_files(
        spark, write_text_files(tmp_path / "again", {"2013.csv": lines})
    )

    assert replace_year(lake.silver, 2013, csv_files) == (number == 7)
    stored_rows = rows(read_with_file_years(lake.silver, [2013, 2014]))
    assert stored_rows == [
        (2013, *make_clean_flight(number=number)),
        (2014, *make_clean_flight()),
    ]
    assert list_data_files(other_year_path) == files_before


def test_resume_retries_only_failed_year(lake, one_flight):
    failing_df = one_flight.repartition(2).withColumn(
        "dest", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        resume_years(lake.silver, {2013: one_flight, 2014: failing_df})
    completed_year_path = lake.silver.path(yearly_dataset_name(2013))
    files_before = list_data_files(completed_year_path)

    report_df = resume_years(lake.silver, {2013: one_flight, 2014: one_flight})
    assert rows(report_df) == [(2013, 1, 1, 0, 400), (2014, 2, 1, 0, 400)]
    assert list_data_files(completed_year_path) == files_before


def test_resume_rewrites_year_not_recorded_as_complete(spark, lake, one_flight):
    lake.silver.write(
        flights(spark, [make_clean_flight(miles=9)]), yearly_dataset_name(2014)
    )
    assert rows(resume_years(lake.silver, {2014: one_flight})) == [(2014, 1, 1, 0, 400)]


def test_ingest_reports_rejected_files_and_loads_valid_files(spark, lake, tmp_path):
    files = {
        "good.csv": [HEADER, RECORD],
        "short.csv": [HEADER.removesuffix(",DISTANCE"), RECORD],
        "twice.csv": [f"{HEADER},ORIGIN", RECORD],
    }
    input_dir = write_text_files(tmp_path / "delivery", files)
    carriers_df = create_local_dataframe(
        spark, [("X1", "Zeta Air")], f"{CARRIER} string, {CARRIER_NAME} string"
    )
    result = ingest(lake, [f"{input_dir}/{name}" for name in files], carriers_df)
    assert rows(result.flights) == [("good.csv", *make_clean_flight(), "Zeta Air")]
    assert rows(result.refused) == [
        ("short.csv", "no DISTANCE"),
        ("twice.csv", "more than one ORIGIN"),
    ]
