"""End-to-end tests for the CLI commands, using synthetic input files."""

from datetime import datetime
from pathlib import Path

import pytest

from jetstrata.catalog import JOBS
from jetstrata.cli import main
from jetstrata.columns import CARRIER_NAME, DELAY, YEAR
from jetstrata.plans.silver.monthly import MonthlyFlights
from tests.compare import run_reference_sql, rows
from tests.made_up import (
    BRONZE_FILES,
    HEADER,
    RECORD,
    make_clean_flight,
    make_raw_flight,
    make_raw_df,
    write_text_files,
)


@pytest.fixture
def landed(lake):
    write_text_files(Path(lake.bronze_dir), BRONZE_FILES)
    return lake


def write_correction_message(spark, feed_dir, message_id):
    message = make_raw_flight(
        message_id=message_id, sent_at=datetime(2020, 7, 1), dep_delay="45"
    )
    make_raw_df(spark, "flight_feed", [message]).write.mode("append").parquet(
        str(feed_dir)
    )
    return str(feed_dir)


def test_lists_every_job_with_summary(capsys):
    main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"- `{name}`: " not in readme] == []


def test_pipeline_from_csv_files_to_gold(landed, tmp_path, capsys):
    main(["check", landed.folder])
    assert "OP_UNIQUE_CARRIER" in capsys.readouterr().out
    main(["silver", landed.folder, "--years", "2019-2020"])
    main(["gold", landed.folder])
    monthly_df = landed.gold.read("carrier_monthly_delays").select(
        YEAR, CARRIER_NAME, "flights"
    )
    assert rows(monthly_df) == [(2018, "Zeta Air", 2), (2020, "Zeta Air", 1)]

    input_dir = write_text_files(
        tmp_path / "more", {"a.csv": [HEADER, RECORD], "b.csv": ["FL_DATE"]}
    )
    main(["ingest", landed.folder, input_dir])
    assert "no OP_CARRIER" in capsys.readouterr().out
    assert landed.silver.read("ingested_flights").count() == 1


def test_accepts_custom_bronze_file_names(lake):
    write_text_files(
        Path(lake.bronze_dir),
        {f"my {name}": lines for name, lines in BRONZE_FILES.items()},
    )
    path_args = [
        "--airports=my airports.dat",
        "--carriers=my carriers.csv",
        "--flights=my flights",
    ]
    main(["silver", lake.folder, "--years", "2019", *path_args])
    assert lake.silver.read("flights").count() == 2


def test_pipeline_from_source_tables_to_silver(lake, awkward_dir):
    main(["land", awkward_dir, lake.folder, "--years", "2018-2019"])
    main(["silver", lake.folder, "--years", "2018-2019", "--multiline"])
    expected = run_reference_sql(
        awkward_dir, "SELECT count(*) FROM clean WHERE file_year >= 2018"
    ).iat[0, 0]
    assert lake.silver.read("flights").count() == expected


def test_loads_replaces_and_unions_years(landed, tmp_path):
    files = {"sound.csv": [HEADER, *[RECORD] * 5], "empty.csv": [HEADER]}
    redelivery_dir = write_text_files(tmp_path / "again", files)
    main(["resume", landed.folder, "--years", "2019-2020"])
    main(["replace-year", landed.folder, "2019", f"{redelivery_dir}/sound.csv"])
    with pytest.raises(SystemExit, match="2020 was not replaced"):
        main(["replace-year", landed.folder, "2020", f"{redelivery_dir}/empty.csv"])
    main(["unite", landed.folder, "--years", "2019-2020"])
    assert landed.silver.read("flights").count() == 5 + 1


def test_readme_workflow_propagates_changes_to_gold(spark, landed, tmp_path):
    lake_dir = landed.folder
    feed_dir = write_correction_message(spark, tmp_path / "feed", 1)
    with pytest.raises(SystemExit, match="build silver first"):
        main(["merge-feed", lake_dir, feed_dir])
    redelivered_lines = [HEADER, RECORD, *[RECORD.replace("2018", "2019")] * 3]
    main(["silver", lake_dir, "--years", "2019"])
    main(["add-years", lake_dir, "--years", "2020"])
    main(
        [
            "replace-year",
            lake_dir,
            "2019",
            write_text_files(tmp_path / "again", {"a.csv": redelivered_lines}),
        ]
    )
    main(["merge-feed", lake_dir, feed_dir])
    main(["compact", lake_dir])
    main(["gold", lake_dir])
    query = "SELECT ano, flights, max_delay FROM gold.carrier_monthly_delays"
    main(["sql", lake_dir, query, "--output", str(tmp_path / "answer")])
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert rows(result_df) == [(2018, 1, 45), (2019, 3, 0), (2020, 1, 0)]


def test_silver_rebuild_and_totals_refresh_preserve_corrections(
    spark, landed, tmp_path
):
    main(["silver", landed.folder, "--years", "2019-2020"])
    main(["daily-totals", landed.folder])
    main(
        [
            "merge-feed",
            landed.folder,
            write_correction_message(spark, tmp_path / "feed", 1),
        ]
    )
    main(["silver", landed.folder, "--years", "2019"])
    assert rows(MonthlyFlights(landed.silver).read().select(YEAR, DELAY)) == [
        (2018, 45),
        (2020, 0),
    ]

    main(["daily-totals", landed.folder, "--months", "2018-05"])
    totals_df = landed.gold.read("carrier_daily_totals").select(
        YEAR, "total_delay", "changed"
    )
    assert rows(totals_df) == [(2018, 45, True), (2020, 0, False)]


def test_follow_streams_csv_files_with_different_headers_across_restart(lake, tmp_path):
    def reverse_fields(line):
        return ",".join(line.split(",")[::-1])

    files = {
        "a b.csv": [HEADER, RECORD],
        "c.csv": [reverse_fields(HEADER), reverse_fields(RECORD), "cut"],
    }
    for name, lines in files.items():
        input_dir = write_text_files(tmp_path / "inbox", {name: lines})
        main(["follow", lake.folder, "streamed_flights", input_dir])
    streamed_df = lake.silver.read("streamed_flights")
    assert rows(streamed_df) == [
        (name, *make_clean_flight(), 2018, 5) for name in files
    ]


def test_follow_deduplicates_feed_messages_across_runs(spark, landed, tmp_path):
    main(["silver", landed.folder, "--years", "2019"])
    for message_id in (1, 1, 2):
        input_dir = write_correction_message(spark, tmp_path / "inbox", message_id)
        main(["follow", landed.folder, "feed_messages", input_dir])
    messages_df = landed.silver.read("feed_messages").select("message_id", CARRIER_NAME)
    assert rows(messages_df) == [(1, "Zeta Air"), (2, "Zeta Air")]


def test_run_writes_lake_dataset_and_job_output(spark, lake, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    main(
        [
            "run",
            "silver_carriers",
            awkward_dir,
            "--lake",
            lake.folder,
            "--output",
            output_dir,
        ]
    )
    assert (
        rows(spark.read.parquet(output_dir)) == rows(lake.silver.read("carriers")) != []
    )


def test_user_errors_exit_with_message_instead_of_traceback(landed, awkward_dir):
    with pytest.raises(SystemExit, match="2009.csv: not found"):
        main(["silver", landed.folder])
    with pytest.raises(SystemExit, match="keeps nothing in a lake"):
        main(["run", "late_streaks", awkward_dir, "--lake", landed.folder])
