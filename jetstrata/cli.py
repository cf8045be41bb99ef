"""Command-line interface with one subcommand per pipeline step, plus `run` for individual jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from jetstrata.catalog import JOBS
from jetstrata.columns import FILE_YEAR, YEAR_MONTH
from jetstrata.functions.punctuality import flight_count
from jetstrata.operators.conform import SchemaMismatchError
from jetstrata.plans.bronze.deliveries import land_all
from jetstrata.plans.bronze.flight_files import compare_columns
from jetstrata.plans.bronze.folder import (
    AIRPORTS_FILE,
    CARRIERS_FILE,
    FLIGHTS_FOLDER,
    Bronze,
)
from jetstrata.plans.gold.full_run import build_gold
from jetstrata.plans.gold.refresh import build_daily_totals, refresh_daily_totals
from jetstrata.plans.inputs import YEARS
from jetstrata.plans.silver.dimensions import CARRIERS
from jetstrata.plans.silver.full_run import build_silver
from jetstrata.plans.silver.ingest import ingest
from jetstrata.plans.silver.monthly import MonthlyFlights
from jetstrata.plans.silver.resume import resume_years
from jetstrata.plans.silver.yearly import (
    read_with_file_years,
    replace_year,
    write_union,
)
from jetstrata.session import build_session
from jetstrata.sources.compaction import MAX_ROWS_PER_FILE
from jetstrata.sources.csv_files import find_csv_files
from jetstrata.sources.layer import Lake, Month
from jetstrata.sources.tables import SCHEMAS
from jetstrata.streaming import feed
from jetstrata.streaming.files import (
    STREAMED_FLIGHTS,
    create_flight_sink,
    read_csv_stream,
)
from jetstrata.streaming.runner import run_available_now, read_file_stream
from jetstrata.streaming.sinks import Sink

type Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _write_bronze(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Write the source tables to the bronze layer as CSV files."""
    bronze = Bronze(spark, Lake(spark, given.lake).bronze_dir)
    land_all(spark, given.data, bronze.folder, given.years)
    return compare_columns(bronze.flight_headers()).orderBy("file_name")


def _check_headers(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Compare the headers of the flight files in bronze."""
    return compare_columns(_open_bronze(spark, given).flight_headers()).orderBy(
        "file_name"
    )


def _silver(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Build the silver layer from bronze, including the month-partitioned table that gold reads."""
    silver = Lake(spark, given.lake).silver
    report = build_silver(_open_bronze(spark, given), silver, given.years)
    MonthlyFlights(silver).build_or_load(read_with_file_years(silver, given.years))
    return report


def _resume_load(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Resume a load of the yearly silver datasets, skipping years it has already completed."""
    raw_by_year = _open_bronze(spark, given).flights_by_year(given.years)
    return resume_years(Lake(spark, given.lake).silver, raw_by_year, given.load)


def _replace_year(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Overwrite one year of silver from replacement CSV files if they contain any valid flights."""
    silver = Lake(spark, given.lake).silver
    if not replace_year(silver, given.year, find_csv_files(spark, given.paths)):
        raise SystemExit(f"{given.year} was not replaced")
    flights = read_with_file_years(silver, [given.year])
    table = MonthlyFlights(silver)
    if table.exists():
        table.load_files(flights)
    return flights.groupBy(FILE_YEAR).agg(flight_count())


def _union_years(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Load the yearly silver datasets into the month-partitioned table and write their union."""
    silver = Lake(spark, given.lake).silver
    MonthlyFlights(silver).build_or_load(read_with_file_years(silver, given.years))
    return write_union(silver, given.years).agg(flight_count())


def _compact(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Compact small files in the month-partitioned silver table and report changed partitions."""
    table = MonthlyFlights(Lake(spark, given.lake).silver)
    return _count_flights_by_month(table, table.compact(given.file_rows))


def _run_sql(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a query over the lake's datasets, named like gold.carrier_monthly_delays."""
    lake = Lake(spark, given.lake)
    for layer in lake.silver, lake.gold, lake.quarantine:
        for name in set(layer.names()) - set(feed.CHANGE_KEYS):
            if name.lower() in given.query.lower():
                layer.register(name)
    return spark.sql(given.query)


def _build_gold(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Build the gold tables from the month-partitioned silver table."""
    return build_gold(Lake(spark, given.lake))


def _add_years(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Load bronze years into the month-partitioned silver table and report changed partitions."""
    table = MonthlyFlights(Lake(spark, given.lake).silver)
    raw_by_year = _open_bronze(spark, given).flights_by_year(given.years)
    months = {
        month
        for year, raw in raw_by_year.items()
        for month in table.load_year(raw, year)
    }
    return _count_flights_by_month(table, months)


def _merge_feed(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Merge feed records into the month-partitioned silver table and report changed partitions."""
    table = MonthlyFlights(Lake(spark, given.lake).silver)
    return _count_flights_by_month(
        table, table.merge_reports(spark.read.parquet(*given.paths))
    )


def _build_daily_totals(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Build gold daily totals from the month-partitioned table, or refresh the selected months."""
    lake = Lake(spark, given.lake)
    if given.months:
        return refresh_daily_totals(
            lake.gold, MonthlyFlights(lake.silver), given.months
        )
    return build_daily_totals(lake.gold, MonthlyFlights(lake.silver))


def _run_stream(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Incrementally update a streaming dataset from new files in the input directory."""
    lake = Lake(spark, given.lake)
    if given.dataset == STREAMED_FLIGHTS:
        sink = create_flight_sink(
            lake, read_csv_stream(spark, given.inbox, given.files_per_batch)
        )
    else:
        reports = read_file_stream(
            spark, given.inbox, SCHEMAS["flight_feed"], given.files_per_batch
        )
        sink = _FEED_STREAMS[given.dataset](lake, reports)
    return run_available_now(sink, f"{lake.folder}/checkpoints/{given.dataset}")


def _ingest(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Ingest flight CSV files into silver, enriched with names from the carrier dimension."""
    lake = Lake(spark, given.lake)
    flights, rejected = ingest(lake, given.paths, lake.silver.read(CARRIERS))
    row_counts = flights.groupBy("file_name").agg(count("*").alias("rows_written"))
    return row_counts.unionByName(rejected, allowMissingColumns=True).orderBy(
        "file_name"
    )


def _run_job(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a single job on the source tables."""
    job = JOBS[given.job]
    if given.lake is None:
        return job(spark, given.data)
    if "lake_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{given.job} keeps nothing in a lake; use --output to store its result"
        )
    return job(spark, given.data, lake_dir=given.lake)


def _open_bronze(spark: SparkSession, given: argparse.Namespace) -> Bronze:
    bronze_dir = Lake(spark, given.lake).bronze_dir
    return Bronze(
        spark,
        bronze_dir,
        given.multiline,
        given.airports,
        given.carriers,
        given.flights,
    )


def _count_flights_by_month(table: MonthlyFlights, months: set[Month]) -> DataFrame:
    return (
        table.read(months).groupBy(*YEAR_MONTH).agg(flight_count()).orderBy(*YEAR_MONTH)
    )


def _build_clean_messages_sink(lake: Lake, reports: DataFrame) -> Sink:
    return feed.keep_clean_messages(lake, lake.silver.read(CARRIERS), reports)


def _parse_month(text: str) -> Month:
    first_day = datetime.strptime(text, "%Y-%m")
    return first_day.year, first_day.month


def _parse_year_range(text: str) -> range:
    first, _, last = text.partition("-")
    if not (years := range(int(first), int(last or first) + 1)):
        raise ValueError(text)
    return years


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


_FEED_STREAMS = {
    feed.FEED_MESSAGES: _build_clean_messages_sink,
    feed.CURRENT_FLIGHTS: feed.keep_current_flights,
    feed.HOURLY_DELAYS: feed.keep_hourly_delays,
    feed.FEED_HEALTH: feed.keep_feed_health,
    feed.DISRUPTION_EPISODES: feed.keep_disruption_episodes,
}
_ARGUMENTS = {
    "job": {
        "choices": JOBS,
        "metavar": "job",
        "help": "a name shown by the command 'jobs'",
    },
    "data": {"help": "the folder of the delivered tables"},
    "lake": {"help": "the folder that holds bronze, silver, gold and quarantine"},
    "year": {"type": int, "help": "the year of the dataset"},
    "paths": {"nargs": "+", "help": "files, or folders of files"},
    "dataset": {
        "choices": [*_FEED_STREAMS, STREAMED_FLIGHTS],
        "help": "the dataset to keep",
    },
    "inbox": {
        "help": f"where Parquet reports, or CSV files for {STREAMED_FLIGHTS}, arrive"
    },
    "query": {"help": "a statement in Spark SQL"},
    "--file-rows": {
        "type": int,
        "default": MAX_ROWS_PER_FILE,
        "help": "the most rows in one file",
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "the most files in one batch",
    },
    "--months": {"type": _parse_month, "nargs": "+", "help": "such as 2019-12 2020-07"},
    "--lake": {"help": "keep the datasets that the job writes in this lake"},
    "--years": {
        "type": _parse_year_range,
        "default": YEARS,
        "help": "such as 2020 or 2009-2019",
    },
    "--load": {
        "default": "initial",
        "help": "names the load; a new name starts it afresh",
    },
    "--airports": {
        "default": AIRPORTS_FILE,
        "help": "the name of the airport list in bronze",
    },
    "--carriers": {
        "default": CARRIERS_FILE,
        "help": "the name of the carrier list in bronze",
    },
    "--flights": {
        "default": FLIGHTS_FOLDER,
        "help": "the folder of yearly files in bronze",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "--output": {
        "help": "store the result in this new Parquet folder instead of showing it"
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows of the result to show",
    },
    "--master": {"help": "the Spark master, unless spark-submit names one"},
}
_BRONZE_ARGUMENTS = ["lake", "--airports", "--carriers", "--flights", "--multiline"]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "land": (_write_bronze, ["data", "lake", "--years"]),
    "check": (_check_headers, _BRONZE_ARGUMENTS),
    "silver": (_silver, [*_BRONZE_ARGUMENTS, "--years"]),
    "resume": (_resume_load, [*_BRONZE_ARGUMENTS, "--years", "--load"]),
    "replace-year": (_replace_year, ["lake", "year", "paths"]),
    "unite": (_union_years, ["lake", "--years"]),
    "gold": (_build_gold, ["lake"]),
    "add-years": (_add_years, [*_BRONZE_ARGUMENTS, "--years"]),
    "merge-feed": (_merge_feed, ["lake", "paths"]),
    "daily-totals": (_build_daily_totals, ["lake", "--months"]),
    "compact": (_compact, ["lake", "--file-rows"]),
    "sql": (_run_sql, ["lake", "query"]),
    "follow": (_run_stream, ["lake", "dataset", "inbox", "--files-per-batch"]),
    "ingest": (_ingest, ["lake", "paths"]),
    "run": (_run_job, ["job", "data", "--lake"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jetstrata", description="Run a lake of flight data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that 'run' takes.")
    for name, (action, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(action),
            description=_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        for arg_name in (*arg_names, "--output", "--rows", "--master"):
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        print(
            "\n".join(
                f"{name:31}{_docstring_summary(job)}" for name, job in JOBS.items()
            )
        )
        return

    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        result = args.action(spark, args)
    except (SchemaMismatchError, FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(f"{type(exc).__name__}: {exc}") from exc
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)
