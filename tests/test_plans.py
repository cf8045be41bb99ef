"""Test the physical plan properties that job performance depends on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from jetstrata.catalog import JOBS
from jetstrata.columns import DATE, DEP_TIME
from jetstrata.operators.conform import clean
from jetstrata.operators.lookup import broadcast_if_small
from jetstrata.plans import departures, inputs
from jetstrata.plans.departures.knock_on import late_legs
from jetstrata.plans.departures.timing import cancelled_flights
from jetstrata.plans.gold.carriers import delay_causes
from jetstrata.plans.quality.cleaning_loss import loss_by_carrier, sort_out
from jetstrata.plans.quality.consistency import contradictions
from jetstrata.plans.silver.monthly import MonthlyFlights
from jetstrata.session import temporary_settings
from tests.compare import list_data_files, get_physical_plan
from tests.made_up import make_raw_flight, make_raw_df

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


def get_max_method_size(df):
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
                ),
            )
        )


def test_cleaning_uses_single_pruned_scan_and_parses_each_field_once(spark, sample_dir):
    plan = get_physical_plan(inputs.read_clean_flights(spark, sample_dir))
    assert plan.count("ReadSchema") == 1
    assert "taxi_out" not in plan
    assert "PushedFilters: [In(source_file" in plan
    assert plan.count(" as date)") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "step",
    [
        clean,
        cancelled_flights,
        contradictions,
        delay_causes,
        late_legs,
        loss_by_carrier,
        sort_out,
    ],
)
def test_parsing_codegen_stays_within_jit_limit(spark, sample_dir, step):
    assert (
        get_max_method_size(step(inputs.read_raw_flights(spark, sample_dir)))
        <= JIT_METHOD_SIZE_LIMIT
    )


@pytest.mark.parametrize(
    "name",
    [
        "flights_distinct",
        "departure_timestamps",
        "last_flights_each_year",
        "late_streaks",
    ],
)
def test_parsing_fused_with_downstream_steps_stays_within_jit_limit(
    spark, sample_dir, name
):
    assert get_max_method_size(JOBS[name](spark, sample_dir)) <= JIT_METHOD_SIZE_LIMIT


def test_last_flights_use_predicate_pushdown_and_top_n_sort(spark, sample_dir):
    plan = get_physical_plan(departures.last_flights_of_2019(spark, sample_dir))
    assert (
        f"GreaterThan({DATE},{date(2019, 12, 30)}), GreaterThan({DEP_TIME},23:00)"
        in plan
    )
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "thinning"),
    [
        ("last_flights_each_year", "WindowGroupLimit"),
        ("worst_delays_per_airport", "BroadcastHashJoin"),
    ],
)
def test_top_n_jobs_prune_rows_before_first_shuffle(spark, sample_dir, name, thinning):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(JOBS[name](spark, sample_dir)),
        re.MULTILINE,
    )
    assert operators.index(thinning) < operators.index("Exchange")


def test_connections_are_counted_without_a_join(spark, sample_dir):
    assert "Join" not in get_physical_plan(
        departures.airport_connection_counts(spark, sample_dir)
    )


def test_congestion_reads_and_deduplicates_flights_once(spark, sample_dir):
    result_df = departures.departure_congestion(spark, sample_dir)
    result_df.toArrow()
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_reading_one_month_prunes_other_partitions(spark, lake):
    table = MonthlyFlights(lake.silver)
    table.rebuild(
        make_raw_df(
            spark,
            "flights_wide",
            [make_raw_flight(), make_raw_flight(fl_date="2018-6-1")],
        )
    )
    # Corrupt the June partition so that any attempt to read it fails.
    for file in list_data_files(lake.folder):
        if file.parent.name == "mes=6":
            file.write_text("not Parquet")
    assert table.read([(2018, 5)]).count() == 1


def test_write_splits_only_skewed_partitions_across_tasks(spark, lake):
    month = when(col("id") < 10, 1).otherwise(2)
    skewed_df = spark.range(200_000, numPartitions=8).withColumns(
        {"ano": lit(2019), "mes": month}
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        lake.silver.write_by_month(skewed_df, "skewed")
    partition_dirs = [file.parent.name for file in list_data_files(lake.folder)]
    assert partition_dirs.count("mes=1") == 1
    assert partition_dirs.count("mes=2") > 2


@pytest.mark.parametrize(("limit_bytes", "is_broadcast"), [(10**6, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, limit_bytes, is_broadcast):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(500).join(
            broadcast_if_small(spark.range(50), limit_bytes), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 50
