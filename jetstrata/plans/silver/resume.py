"""Checkpoint a yearly load so that it can resume without reprocessing completed years."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetstrata.columns import DISTANCE, FILE_YEAR
from jetstrata.functions.punctuality import flight_count, total_delay
from jetstrata.plans.silver.yearly import (
    read_with_file_years,
    write_year,
    yearly_dataset_name,
)
from jetstrata.session import create_local_dataframe, run_concurrently
from jetstrata.sources.filesystem import Storage
from jetstrata.sources.layer import Layer


class LoadCheckpoint:
    """A record of which run of a load completed each year, stored alongside the datasets.

    State is encoded in the names of empty marker files, so a crash cannot leave a partial entry.
    """

    def __init__(self, silver: Layer, load: str):
        self._storage = Storage(silver.spark)
        self._folder = f"{silver.folder}/_progress/{load}"

    def begin_run(self) -> int:
        """Record a new run and return its sequential ID, starting at 1."""
        run_id = len(self._facts("runs")) + 1
        self._storage.write_text(f"{self._folder}/runs/{run_id}", "")
        return run_id

    def finish_year(self, year: int, run_id: int) -> None:
        """Mark a year's dataset as complete."""
        self._storage.write_text(f"{self._folder}/years/{year}-{run_id}", "")

    def finished_years(self) -> dict[int, int]:
        """Map each completed year to the latest run that completed it."""
        return dict(
            sorted(
                tuple(map(int, marker.split("-"))) for marker in self._facts("years")
            )
        )

    def _facts(self, marker_type: str) -> list[str]:
        marker_dir = f"{self._folder}/{marker_type}"
        if not self._storage.exists(marker_dir):
            return []
        return [entry.name for entry in self._storage.entries(marker_dir)]


def resume_years(
    silver: Layer, raw_by_year: Mapping[int, DataFrame], load: str = "initial"
) -> DataFrame:
    """Write the years that no previous run of `load` completed, and summarise every stored year.

    A year is complete only once it is checkpointed, so a partially written year is overwritten.
    To reload completed years, use a different `load` name.
    """
    checkpoint = LoadCheckpoint(silver, load)
    run_id = checkpoint.begin_run()
    completed_years = {
        year
        for year in checkpoint.finished_years()
        if silver.exists(yearly_dataset_name(year))
    }

    def load_year(year: int) -> None:
        write_year(silver, year, raw_by_year[year])
        checkpoint.finish_year(year, run_id)

    run_concurrently(
        silver.spark,
        load_year,
        [year for year in raw_by_year if year not in completed_years],
    )

    run_id_by_year = checkpoint.finished_years()
    years_df = create_local_dataframe(
        silver.spark,
        [(year, run_id_by_year[year]) for year in raw_by_year],
        f"{FILE_YEAR} int, written_by_run int",
    )
    totals_df = (
        read_with_file_years(silver, raw_by_year)
        .groupBy(FILE_YEAR)
        .agg(flight_count(), total_delay(), F.sum(DISTANCE).alias("total_distance"))
    )
    return years_df.join(totals_df, FILE_YEAR, "left").fillna(0)
