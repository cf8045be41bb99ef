"""Time-based train/test split used to evaluate all models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetstrata.columns import DATE
from jetstrata.plans import inputs

HOLDOUT_YEAR = 2019


def split_at_year(
    spark: SparkSession, data_dir: str, year: int
) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated clean flights into training (before `year`) and test (in `year`) sets."""
    train_df = inputs.read_clean_flights(spark, data_dir).filter(F.year(DATE) < year)
    test_df = inputs.read_clean_flights(spark, data_dir, F.year(DATE) == year)
    return train_df.distinct(), test_df.distinct()
