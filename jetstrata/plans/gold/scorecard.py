"""Yearly carrier scorecard, built from gold tables registered in the catalog."""

from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from jetstrata.columns import CARRIER, CARRIER_NAME, YEAR
from jetstrata.plans.gold import carriers
from jetstrata.session import run_concurrently
from jetstrata.sources.layer import Lake

_SOURCES = {
    carriers.MONTHLY_DELAYS: carriers.gold_carrier_monthly_delays,
    carriers.YEARLY_RANKING: carriers.gold_carrier_yearly_ranking,
    carriers.CANCELLATIONS: carriers.gold_cancellations,
    carriers.DELAY_CAUSES: carriers.gold_delay_causes,
}
# A session has one `gold` schema, so jobs on different lakes must not register tables concurrently.
_CATALOG_LOCK = Lock()


def carrier_scorecard(spark: SparkSession) -> DataFrame:
    """Return each carrier's yearly flights, late share, rank, cancelled share and main delay cause.

    Reads only the catalog's `gold` schema. A metric is null if its table has no matching row.
    """
    join_keys = [YEAR, CARRIER]
    monthly, ranking, cancellations, causes = (
        spark.table(f"gold.{name}") for name in _SOURCES
    )
    metric_dfs = (
        monthly.groupBy(join_keys).agg(
            F.min(CARRIER_NAME).alias(CARRIER_NAME),
            F.sum("flights").alias("flights"),
            F.sum("late_flights").alias("late_flights"),
            (F.sum("late_flights") / F.sum("flights")).alias("late_share"),
        ),
        ranking.select(*join_keys, "place"),
        cancellations.groupBy(join_keys).agg(
            (F.sum("cancelled") / F.sum("scheduled")).alias("cancelled_share")
        ),
        causes.groupBy(join_keys).agg(
            F.min(struct(-col("delay_minutes"), "cause")).cause.alias("main_cause")
        ),
    )
    return reduce(lambda acc, df: acc.join(df, join_keys, "full"), metric_dfs)


def gold_catalog_scorecard(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write four carrier tables, register them in the `gold` schema and return the scorecard.

    The session can then query them with SQL such as `SELECT * FROM gold.cancellations`.
    """
    lake = Lake(spark, lake_dir)
    jobs = _SOURCES.values()
    gold_tables = run_concurrently(
        spark, lambda job: job(spark, data_dir, lake.folder), jobs
    )
    with _CATALOG_LOCK:
        for name, table in zip(_SOURCES, gold_tables, strict=True):
            lake.gold.register(name, table.schema)
        return carrier_scorecard(spark)
