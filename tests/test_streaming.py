"""Tests for exactly-once streaming across restarts and crashes. All reports are synthetic."""

import os
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jetstrata.columns import CARRIER, CARRIER_NAME, DELAY
from jetstrata.session import create_local_dataframe
from jetstrata.sources.tables import SCHEMAS
from jetstrata.streaming import feed
from jetstrata.streaming.files import keep_flights_from_files
from jetstrata.streaming.runner import run_available_now, read_file_stream, replay
from jetstrata.streaming.sinks import append_to, upsert_into
from tests.compare import list_data_files, rows
from tests.made_up import (
    HEADER,
    RECORD,
    make_clean_flight,
    make_raw_flight,
    make_raw_df,
    write_source_tables,
)


class ScheduledStream:
    """Test harness that restarts a streaming query from its checkpoint for each new input file."""

    def __init__(self, lake, keep, table="flight_feed"):
        self.spark = lake.spark
        self.keep = keep
        self.table = table
        self.inbox = f"{lake.folder}/inbox"
        self.checkpoint = f"{lake.folder}/checkpoint"

    def deliver(self, *records, written_at=None):
        files_before = list_data_files(self.inbox)
        input_df = make_raw_df(self.spark, self.table, list(records))
        input_df.coalesce(1).write.mode("append").parquet(self.inbox)
        if written_at:
            [file] = list_data_files(self.inbox) - files_before
            os.utime(file, (written_at.timestamp(),) * 2)
        return self.resume()

    def resume(self):
        stream_df = read_file_stream(
            self.spark, self.inbox, SCHEMAS[self.table], files_per_batch=1
        )
        return run_available_now(self.keep(stream_df), self.checkpoint, state_stores=2)

    def crash_before_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between sink write and commit."""
        last_batch_id = max(
            int(file.name) for file in Path(self.checkpoint, "commits").glob("[0-9]")
        )
        for file in Path(self.checkpoint, "commits").glob(f"*{last_batch_id}*"):
            file.unlink()


def make_feed_message(message_id, sent_hour=12, **overrides):
    return make_raw_flight(
        message_id=message_id, sent_at=datetime(2018, 5, 1, sent_hour), **overrides
    )


def test_replay_runs_multiple_batches_and_preserves_session_config(spark, lake):
    conf_before = spark.conf.getAll
    result_df = replay(spark.range(30), partial(append_to, lake.silver, "numbers"))
    assert rows(result_df) == [(number,) for number in range(30)]
    assert (
        len(list(Path(lake.silver.path("numbers"), "_spark_metadata").glob("[0-9]")))
        == 3
    )
    assert spark.conf.getAll == conf_before


def test_redelivered_message_is_deduplicated_after_crash(spark, lake):
    carriers_df = create_local_dataframe(
        spark, [("X1", "Zeta Air")], f"{CARRIER} string, {CARRIER_NAME} string"
    )
    stream = ScheduledStream(lake, partial(feed.keep_clean_messages, lake, carriers_df))
    stream.deliver(
        make_feed_message(1), make_feed_message(1), make_feed_message(2, air_time=None)
    )
    stream.crash_before_commit()
    result_df = stream.deliver(
        make_feed_message(1), make_feed_message(3, op_carrier="ZZ")
    )
    assert rows(result_df.select("message_id", CARRIER_NAME)) == [
        (1, "Zeta Air"),
        (3, None),
    ]


def test_reads_late_file_with_old_modification_time(lake):
    stream = ScheduledStream(lake, partial(append_to, lake.silver, "deliveries"))
    stream.deliver(make_feed_message(1))
    assert (
        stream.deliver(make_feed_message(2), written_at=datetime(2018, 5, 1)).count()
        == 2
    )


def test_out_of_order_report_does_not_overwrite_latest(lake):
    stream = ScheduledStream(lake, partial(feed.keep_current_flights, lake))
    columns = ("message_id", DELAY, "versions", "first_delay")
    newer = make_feed_message(1, sent_hour=9, dep_delay="30")
    older = make_feed_message(2, sent_hour=8, dep_delay="10")
    assert rows(stream.deliver(newer).select(*columns)) == [(1, 30, 1, 30)]
    stream.crash_before_commit()
    assert rows(stream.deliver(older, newer).select(*columns)) == [(1, 30, 2, 10)]


def test_upsert_writes_incrementally_and_is_idempotent(spark, lake):
    def upsert_counts(reports_df):
        counts_df = reports_df.groupBy("message_id").count()
        return upsert_into(
            lake.silver, "counts", counts_df, ["message_id"], merged_at_once=3
        )

    stream = ScheduledStream(lake, upsert_counts)
    rows_written = []
    for batch_number in range(1, 11):
        files_before = list_data_files(lake.silver.folder)
        result_df = stream.deliver(
            make_feed_message(0), make_feed_message(batch_number)
        )
        assert rows(result_df) == [
            (0, batch_number),
            *((message_id, 1) for message_id in range(1, batch_number + 1)),
        ]
        new_files = list_data_files(lake.silver.folder) - files_before
        rows_written.append(sum(pq.read_metadata(file).num_rows for file in new_files))
        if batch_number == 9:
            stored_rows = rows(lake.silver.read("counts"))
            stream.crash_before_commit()
            stream.resume()
            assert rows(lake.silver.read("counts")) == stored_rows
    # Every third batch is compacted with the previous two, and the ninth with all previous eight.
    assert rows_written == [2, 2, 4, 2, 2, 4, 2, 2, 10, 2]


def test_replay_into_persistent_lake_resumes_from_checkpoint(
    spark, lake, tmp_path_factory
):
    first_dir, second_dir = (
        write_source_tables(
            tmp_path_factory.mktemp("feed"),
            {"flight_feed": [make_feed_message(message_id)]},
        )
        for message_id in (1, 2)
    )
    for data_dir, expected_deliveries in (
        (first_dir, 1),
        (first_dir, 1),
        (second_dir, 2),
    ):
        health_df = feed.stream_feed_health(spark, data_dir, lake.folder)
        assert rows(health_df.select("deliveries").distinct()) == [
            (expected_deliveries,)
        ]
    with pytest.raises(FileExistsError, match="another stream"):
        ScheduledStream(lake, partial(feed.keep_feed_health, lake)).deliver(
            make_feed_message(3)
        )


def test_late_report_merges_episodes_across_gaps_of_exactly_two_hours(lake):
    def make_delayed_departures(*dep_times):
        return [
            make_feed_message(int(dep_time), dep_time=dep_time, dep_delay="20")
            for dep_time in dep_times
        ]

    stream = ScheduledStream(lake, partial(feed.keep_disruption_episodes, lake))
    assert (
        stream.deliver(
            *make_delayed_departures("0600", "0700", "1100", "1200", "1401")
        ).count()
        == 2
    )
    stream.crash_before_commit()
    assert rows(stream.deliver(*make_delayed_departures("0900"))) == [
        ("AAA", datetime(2018, 5, 1, 6), datetime(2018, 5, 1, 12), 5, 20)
    ]


def test_identical_lines_are_preserved_but_batch_retry_adds_no_rows(lake):
    build_sink = partial(keep_flights_from_files, lake, {"a.csv": HEADER})
    stream = ScheduledStream(lake, build_sink, "flight_lines")
    stream.deliver({"line_id": 1, "file_name": "a.csv", "line_text": RECORD})
    stream.crash_before_commit()
    result_df = stream.deliver(
        {"line_id": 2, "file_name": "a.csv", "line_text": RECORD}
    )
    assert rows(result_df) == [("a.csv", *make_clean_flight(), 2018, 5)] * 2


@pytest.mark.parametrize(
    "keep", [feed.keep_hourly_delays, feed.keep_disruption_episodes]
)
def test_first_batch_without_valid_reports_returns_empty_table(lake, keep):
    assert (
        ScheduledStream(lake, partial(keep, lake))
        .deliver(make_feed_message(1, origin=""))
        .isEmpty()
    )
