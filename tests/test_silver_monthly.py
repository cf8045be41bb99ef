"""Tests for incremental updates to the month-partitioned silver table and its gold totals."""

from datetime import date, datetime

import pytest

from jetstrata.columns import DATE, DELAY
from jetstrata.plans.gold.refresh import build_daily_totals, refresh_daily_totals
from jetstrata.plans.silver.monthly import MONTHLY_FLIGHTS, MonthlyFlights
from tests.compare import list_data_files, recorded_writes, rows, count_scans
from tests.made_up import make_raw_flight, make_raw_df

MAY = date(2018, 5, 1)
JUNE = date(2018, 6, 1)
JULY = date(2020, 7, 1)


@pytest.fixture
def table(spark, lake):
    """Build a table with two copies of a flight in May 2018 and one flight in June."""
    table = MonthlyFlights(lake.silver)
    table.rebuild(make_yearly_df(spark, MAY, MAY, JUNE))
    return table


def make_yearly_df(spark, *flight_dates):
    return make_raw_df(
        spark,
        "flights_narrow",
        [make_raw_flight(fl_date=str(day)) for day in flight_dates],
    )


def make_feed_df(spark, *reports):
    messages = [
        make_raw_flight(
            message_id=message_id,
            sent_at=datetime(2020, 7, 2, hour),
            fl_date=str(day),
            dep_delay=str(delay),
        )
        for message_id, hour, day, delay in reports
    ]
    return make_raw_df(spark, "flight_feed", messages)


def read_delays(table):
    return rows(table.read().select(DATE, DELAY))


def list_june_partition_files(lake):
    return {
        file for file in list_data_files(lake.folder) if file.parent.name == "mes=6"
    }


def test_load_year_adds_to_existing_partitions_and_is_idempotent(spark, lake, table):
    june_files = list_june_partition_files(lake)
    new_year_df = make_yearly_df(spark, MAY, JULY, JULY)
    assert table.load_year(new_year_df, 2020) == {(2018, 5), (2020, 7)}
    assert [day for day, _ in read_delays(table)] == [MAY, MAY, MAY, JUNE, JULY, JULY]
    assert list_june_partition_files(lake) == june_files

    files_before = list_data_files(lake.folder)
    assert table.load_year(new_year_df, 2020) == set()
    assert list_data_files(lake.folder) == files_before


def test_reloading_year_clears_partitions_missing_from_source(spark, table):
    assert table.load_year(make_yearly_df(spark, MAY, MAY), 2018) == {(2018, 6)}
    assert read_delays(table) == [(MAY, 0), (MAY, 0)]


def test_load_and_merge_raise_when_table_does_not_exist(spark, lake):
    table = MonthlyFlights(lake.silver)
    with pytest.raises(FileNotFoundError):
        table.load_year(make_yearly_df(spark, MAY), 2018)
    with pytest.raises(FileNotFoundError):
        table.merge_reports(make_feed_df(spark, (1, 1, MAY, 30)))
    assert not table.exists()


def test_merge_scans_existing_partitions_once(spark, table):
    with recorded_writes() as plans:
        table.merge_reports(make_feed_df(spark, (1, 1, MAY, 30)))
    assert count_scans(MONTHLY_FLIGHTS, plans) == 1


def test_merge_upserts_latest_report_per_flight_and_is_idempotent(spark, lake, table):
    june_files = list_june_partition_files(lake)
    reports_df = make_feed_df(
        spark, (9, 1, MAY, 10), (1, 2, MAY, 20), (2, 2, MAY, 30), (3, 1, JULY, 40)
    )
    assert table.merge_reports(reports_df) == {(2018, 5), (2020, 7)}
    assert rows(table.read().select(DATE, DELAY, "message_id", "outcome")) == [
        (MAY, 30, 2, "updated"),
        (JUNE, 0, None, None),
        (JULY, 40, 3, "inserted"),
    ]
    assert list_june_partition_files(lake) == june_files

    files_before = list_data_files(lake.folder)
    assert table.merge_reports(reports_df) == set()
    assert list_data_files(lake.folder) == files_before


def test_correction_is_not_overwritten_by_stale_report_or_reload(spark, table):
    table.merge_reports(make_feed_df(spark, (1, 5, MAY, 30)))
    assert table.merge_reports(make_feed_df(spark, (2, 4, MAY, 10))) == set()
    table.load_year(make_yearly_df(spark, MAY, MAY, JUNE), 2018)
    assert read_delays(table) == [(MAY, 30), (JUNE, 0)]


def test_refresh_rewrites_only_changed_partitions_and_is_idempotent(spark, lake, table):
    build_daily_totals(lake.gold, table)
    june_files = list_june_partition_files(lake)
    changed_months = table.merge_reports(make_feed_df(spark, (1, 1, MAY, 30)))
    for _ in range(2):
        totals_df = refresh_daily_totals(lake.gold, table, changed_months)
        actual = rows(totals_df.select(DATE, "flights", "total_delay", "changed"))
        assert actual == [(MAY, 1, 30, True), (JUNE, 1, 0, False)]
    assert list_june_partition_files(lake) == june_files


def test_refresh_clears_totals_for_emptied_partition(spark, lake, table):
    build_daily_totals(lake.gold, table)
    changed_months = table.load_year(make_yearly_df(spark, MAY, MAY), 2018)
    assert rows(
        refresh_daily_totals(lake.gold, table, changed_months).select(DATE)
    ) == [(MAY,)]
