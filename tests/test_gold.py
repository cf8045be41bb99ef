"""Test gold tables against hand-calculated results, using synthetic flights."""

import pytest

from jetstrata.columns import CARRIER, CARRIER_NAME, DATE
from jetstrata.plans import gold, inputs
from jetstrata.plans.gold import carriers, dashboards, traffic
from jetstrata.session import create_local_dataframe
from jetstrata.sources.layer import RowCountError
from tests.compare import rows
from tests.made_up import (
    HEADER,
    RECORD,
    make_clean_flight,
    flights,
    make_raw_flight,
    make_raw_df,
    write_source_tables,
)


def test_join_fanout_fails_row_count_check(spark, lake, awkward_dir, monkeypatch):
    carriers_df = inputs.carriers(spark, awkward_dir)
    airports_df = inputs.airports(spark, awkward_dir)
    single_flight_df = flights(spark, [make_clean_flight()])
    assert (
        dashboards.write_enriched(
            lake.gold, single_flight_df, carriers_df, airports_df
        ).count()
        == 1
    )

    monkeypatch.setattr(dashboards, "one_name_per_carrier", lambda df: df)
    with pytest.raises(RowCountError, match="2 rows for 1 flights"):
        dashboards.write_enriched(lake.gold, single_flight_df, carriers_df, airports_df)
    assert lake.gold.read(dashboards.ENRICHED_FLIGHTS).count() == 1


def test_delay_of_at_least_15_minutes_counts_as_late(spark):
    flights_df = flights(
        spark, [make_clean_flight(delay=delay) for delay in (-9, 14, 15, 60)]
    )
    schema = f"{CARRIER} string, {CARRIER_NAME} string"
    delays_df = carriers.monthly_delays(
        flights_df, create_local_dataframe(spark, [("X1", "B"), ("X1", "A")], schema)
    )
    assert rows(delays_df) == [(2018, 5, "X1", "A", 4, 2, 0.5, 20.0, 60)]


def test_ties_share_rank_and_previous_rank_is_null_after_missing_year(spark):
    delays = {
        2016: {"A": 0, "B": 14, "C": 15},
        2017: {"A": 15, "B": 0},
        2018: {"A": 0, "C": 0},
    }
    records = [
        make_clean_flight(f"{year}-01-01", carrier, delay=delay)
        for year, by_carrier in delays.items()
        for carrier, delay in by_carrier.items()
    ]
    ranking_df = carriers.yearly_ranking(flights(spark, records))
    assert rows(ranking_df.select("ano", CARRIER, "place", "previous_place")) == [
        *((2016, "A", 1, None), (2016, "B", 1, None), (2016, "C", 3, None)),
        *((2017, "A", 2, 1), (2017, "B", 1, 1)),
        *((2018, "A", 1, 2), (2018, "C", 1, None)),
    ]


@pytest.mark.parametrize(("others", "ranked"), [(99, 2), (100, 1)])
def test_ranking_requires_at_least_one_percent_of_flights(spark, others, ranked):
    flights_df = flights(
        spark,
        [make_clean_flight(carrier="A"), *[make_clean_flight(carrier="B")] * others],
    )
    assert carriers.yearly_ranking(flights_df).count() == ranked


def test_late_departure_counts_as_recovered_if_arrival_delay_is_under_15_minutes(spark):
    delays = [("15", "14"), ("15", "15"), ("14", "15"), ("40", "0"), ("99", None)]
    raw_records = [
        make_raw_flight(dep_delay=dep_delay, arr_delay=arr_delay)
        for dep_delay, arr_delay in delays
    ]
    punctuality_df = carriers.arrival_punctuality(
        make_raw_df(spark, "flights_wide", raw_records)
    )
    assert rows(punctuality_df) == [(2018, "X1", 4, 3, 2, 2, 11.0, 10.0)]


def test_scorecard_has_nulls_for_missing_metrics(spark, lake, tmp_path):
    raw_records = [
        make_raw_flight(
            dep_delay="15", weather_delay="7", nas_delay="7", carrier_delay="1"
        ),
        make_raw_flight(dep_time=None, cancelled="1.0"),
        make_raw_flight(op_carrier="ZZ", dep_time=None, cancelled="1.0"),
    ]
    data_dir = write_source_tables(tmp_path, {"flights_wide": raw_records})
    for _ in range(2):
        assert rows(gold.gold_catalog_scorecard(spark, data_dir, lake.folder)) == [
            (2018, "X1", None, 1, 1, 1.0, 1, 0.5, "nas"),
            (2018, "ZZ", None, None, None, None, None, 1.0, None),
        ]
    assert rows(spark.sql("SELECT sum(cancelled) FROM gold.cancellations")) == [(2,)]


def test_resent_file_replaces_its_rows_regardless_of_flight_date(spark, tmp_path):
    files = ["2017.csv", "2018.csv", "2020.csv"]
    tables = {
        "flights_wide": [
            make_raw_flight(source_file=name, dep_delay="99") for name in files[:2]
        ],
        "flights_narrow": [make_raw_flight(source_file="20.csv", fl_date="2020-01-01")],
        "resent_files": [{"file_name": name, "header_line": HEADER} for name in files],
        "resent_lines": [
            dict(line_id=n, file_name=files[n], line_text=RECORD) for n in (0, 2)
        ],
    }
    delays_df = gold.lake_changes_to_gold(spark, write_source_tables(tmp_path, tables))
    assert rows(delays_df.select("ano", "flights", "late_flights")) == [
        (2018, 2, 1),
        (2020, 1, 0),
    ]


def test_delay_buckets_are_grouped_by_scheduled_hour(spark):
    delay_by_dep_time = {
        "05:59": -1,
        "06:14": 14,
        "06:15": 15,
        "06:59": 59,
        "07:00": 60,
        "09:00": 180,
    }
    records = [
        make_clean_flight(clock=dep_time, delay=delay)
        for dep_time, delay in (delay_by_dep_time | {"00:10": 20}).items()
    ]
    assert rows(dashboards.weekday_hour_delays(flights(spark, records))) == [
        (2, 6, 6, 1, 1, 2, 1, 1, 54.5),
        (2, 23, 1, 0, 0, 1, 0, 0, 20.0),
    ]


def test_route_airport_and_grand_total_aggregates(spark):
    flights_df = flights(
        spark,
        [
            make_clean_flight(carrier="B", delay=10),
            make_clean_flight(carrier="A", delay=20),
            make_clean_flight(route="AAA AAA"),
        ],
    )
    assert rows(traffic.route_summary(flights_df)) == [
        (2018, "AAA", "AAA", 1, 1, 400, 60.0, 0.0, "X1", 1.0),
        (2018, "AAA", "BBB", 2, 2, 800, 60.0, 15.0, "A", 0.5),
    ]
    traffic_df = traffic.airport_traffic(flights_df).drop(DATE)
    assert rows(traffic_df) == [("AAA", 3, 1, 3, 10.0), ("BBB", 0, 2, 2, None)]
    grand_total_df = dashboards.delay_cube(flights_df).filter("total_level = 7")
    assert rows(grand_total_df) == [(7, None, None, None, 3, 1, 10.0, 2)]
