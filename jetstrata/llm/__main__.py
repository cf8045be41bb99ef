"""Run a corpus job and write its report: `python -m jetstrata.llm JOB DATA OUTPUT`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from jetstrata.llm import jobs
from jetstrata.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="jetstrata.llm", description="Run a job on a corpus."
    )
    parser.add_argument("job", choices=jobs.__all__)
    parser.add_argument("data", help="the folder of the corpus tables")
    parser.add_argument("output", help="the new Parquet folder for the report")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    getattr(jobs, args.job)(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
