"""Test aircraft rotation delays against hand-calculated results, using synthetic leg reports."""

from datetime import datetime

import pytest

from jetstrata.columns import FLIGHT_NUMBER
from jetstrata.plans.departures import (
    aircraft_delay_chains,
    aircraft_rotation_breaks,
    airport_turnaround_times,
    late_aircraft_claims,
)
from tests.compare import rows
from tests.made_up import make_raw_flight, write_source_tables


def make_raw_leg(
    hour, route, dep_delay, arr_delay, late_aircraft_delay=None, **overrides
):
    origin, dest = route
    fields = dict(
        origin=origin,
        dest=dest,
        dep_delay=dep_delay,
        arr_delay=arr_delay,
        tail_num="Q1",
    )
    schedule = dict(op_carrier_fl_num=str(hour), crs_dep_time=f"{hour}00.0")
    return make_raw_flight(
        **(fields | schedule | overrides), late_aircraft_delay=late_aircraft_delay
    )


def deliver(folder, reports):
    reports_with_ids = [
        report | {"report_id": report_id} for report_id, report in enumerate(reports)
    ]
    return write_source_tables(folder, {"aircraft_legs": reports_with_ids[::-1]})


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    reports = [
        make_raw_leg(6, "AB", "5", "5"),
        make_raw_leg(6, "AB", "60", "50"),
        make_raw_leg(7, "BX", "99", "99", "99"),
        make_raw_leg(7, "BX", None, None, cancelled="1.0"),
        make_raw_leg(8, "BC", "40", "30", "40", tail_num=" q1"),
        make_raw_leg(10, "CD", "70", "20", "70"),
        make_raw_leg(14, "EF", "25", "25", "25"),
        make_raw_leg(15, "FA", "20", "20", "20", fl_date="2018-05-02"),
        make_raw_leg(16, "AB", "20", "20", "20", tail_num=""),
    ]
    return deliver(tmp_path_factory.mktemp("legs"), reports)


def test_delay_chain_skips_cancelled_leg_and_ends_at_missing_leg(spark, data_dir):
    chains_df = aircraft_delay_chains(spark, data_dir)
    columns = (
        "arrival_delay",
        "delayed_flights",
        "knock_on_minutes",
        "last_scheduled_at",
    )
    assert rows(chains_df.select(FLIGHT_NUMBER, *columns)) == [
        (6, 50, 2, 40 + 30, datetime(2018, 5, 1, 10))
    ]


def test_late_aircraft_claims_are_capped_at_previous_leg_delay(spark, data_dir):
    assert rows(late_aircraft_claims(spark, data_dir)) == [
        (2018, "X1", 4, 2, 1, 155, 70)
    ]


def test_rotation_breaks_only_on_airport_mismatch(spark, data_dir):
    breaks_df = aircraft_rotation_breaks(spark, data_dir)
    columns = "previous_report_id", "last_airport", "gap_minutes"
    assert rows(breaks_df.select(FLIGHT_NUMBER, *columns)) == [(14, 5, "D", 240)]


def test_turnarounds_span_midnight_and_require_valid_times(spark, tmp_path):
    def make_next_day_leg(*args, crs_arr_time):
        return make_raw_leg(*args, crs_arr_time=crs_arr_time, fl_date="2018-05-02")

    reports = [
        make_raw_leg(20, "BA", "0", "10", crs_arr_time="2130.0"),
        make_raw_leg(23, "AB", "5", "-5", crs_arr_time="30.0"),
        make_next_day_leg(1, "BA", "20", None, crs_arr_time="200.0"),
        make_next_day_leg(3, "AB", "0", "90", crs_arr_time="400.0"),
        make_next_day_leg(5, "BA", "0", "0", crs_arr_time="630.0"),
        make_next_day_leg(7, "AB", "0", "0", crs_arr_time="800.0"),
    ]
    assert rows(airport_turnaround_times(spark, deliver(tmp_path, reports))) == [
        (2018, "A", 2, 30, 30, 85),
        (2018, "B", 1, 55, 55, 55),
    ]
