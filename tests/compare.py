"""Helpers for comparing results and inspecting query plans."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from jetstrata.sources.tables import SCHEMAS
from jetstrata.statements import with_shared_ctes, get_job_sql


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, sorted with nulls first."""
    records = map(tuple, df.collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def list_data_files(directory: str) -> set[Path]:
    """List a directory's data files recursively. Spark gives every file it writes a new name."""
    return set(Path(directory).rglob("part-*"))


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def recorded_writes() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


@contextmanager
def recorded_write_memory(spark: SparkSession, log_dir: Path) -> Iterator[set[int]]:
    """Capture each write task's peak execution memory in bytes. The set is populated on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    peak_bytes = set()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield peak_bytes
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_bytes().splitlines():
        metrics = json.loads(line).get("Task Metrics")
        if metrics and metrics["Output Metrics"]["Records Written"]:
            peak_bytes.add(metrics["Peak Execution Memory"])


def count_scans(dataset: str, plans: list[str]) -> int:
    """Count the scans of the named Parquet dataset across the plans."""
    lines = "\n".join(plans).splitlines()
    return sum(
        line.startswith("Location:") and f"/{dataset}.parquet" in line for line in lines
    )


def run_reference_sql(data_dir: str, query: str) -> pd.DataFrame:
    """Run a query with the shared CTEs in DuckDB, independently of Spark."""
    with _connect(data_dir) as conn:
        return conn.execute(with_shared_ctes(query)).df()


def assert_matches_statement(spark: SparkSession, job: Callable, data_dir: str) -> None:
    """Assert that a job matches its SQL in column names, types and rows, including duplicates."""
    with _connect(data_dir) as conn:
        conn.register("actual", job(spark, data_dir).toArrow())
        conn.execute(f"CREATE TABLE expected AS {get_job_sql(job)}")
        actual_types, expected_types = (
            [column[:2] for column in conn.execute(f"DESCRIBE {name}").fetchall()]
            for name in ("actual", "expected")
        )
        assert actual_types == expected_types, data_dir
        actual, expected = (
            conn.execute(f"FROM {name} ORDER BY ALL").df()
            for name in ("actual", "expected")
        )
    for column, data_type in expected_types:
        tolerance = (
            {"rtol": 1e-9, "atol": 1e-9}
            if data_type == "DOUBLE"
            else {"check_exact": True}
        )
        label = f"{column} in {data_dir}"
        pd.testing.assert_series_equal(
            actual[column], expected[column], obj=label, **tolerance
        )


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return conn
