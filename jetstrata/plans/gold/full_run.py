"""Build the gold layer from persisted silver tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from jetstrata.columns import FLIGHT_COLUMNS
from jetstrata.plans import inputs
from jetstrata.plans.bronze.deliveries import RESENT_FILES
from jetstrata.plans.estimates.sketches import SERVICE_SKETCHES, sketch_services
from jetstrata.plans.gold import carriers, dashboards, refresh, traffic
from jetstrata.plans.silver.dimensions import AIRPORTS, CARRIERS
from jetstrata.plans.silver.monthly import MonthlyFlights, build_monthly_flights
from jetstrata.plans.silver.redelivered import read_redelivery
from jetstrata.session import create_local_dataframe, run_concurrently
from jetstrata.sources.layer import Lake
from jetstrata.sources.tables import read_table


def build_gold(lake: Lake) -> DataFrame:
    """Write all gold tables derived from the monthly silver table and return their row counts.

    Cancellations, delay causes and arrivals are excluded because silver drops their columns.
    """
    silver_table = MonthlyFlights(lake.silver)
    flights = silver_table.read().select(*FLIGHT_COLUMNS)
    carrier_dim, airport_dim = map(lake.silver.read, (CARRIERS, AIRPORTS))
    gold_tables = lake.gold.write_all(
        {
            carriers.MONTHLY_DELAYS: carriers.monthly_delays(flights, carrier_dim),
            carriers.YEARLY_RANKING: carriers.yearly_ranking(flights),
            traffic.AIRPORT_TRAFFIC: traffic.airport_traffic(flights),
            traffic.ROUTE_SUMMARY: traffic.route_summary(flights),
            traffic.CITY_PAIR_TRAFFIC: traffic.city_pair_traffic(flights, airport_dim),
            dashboards.WEEKDAY_HOUR_DELAYS: dashboards.weekday_hour_delays(flights),
            dashboards.DELAY_CUBE: dashboards.delay_cube(flights),
            SERVICE_SKETCHES: sketch_services(flights),
        }
    )
    gold_tables[refresh.DAILY_TOTALS] = refresh.build_daily_totals(
        lake.gold, silver_table
    )
    enriched = dashboards.write_enriched(lake.gold, flights, carrier_dim, airport_dim)
    gold_tables[dashboards.ENRICHED_FLIGHTS] = enriched
    row_counts = run_concurrently(
        lake.spark, lambda table: table.count(), gold_tables.values()
    )
    report = zip(gold_tables, row_counts, strict=True)
    return create_local_dataframe(
        lake.spark, report, "dataset string, rows_written bigint"
    )


def gold_full_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Rebuild silver from the raw data, build the gold tables and return their row counts.

    This is cheaper than running the gold jobs separately, as each of those parses the raw rows.
    If `years` is None, all delivered yearly files are read.
    """
    lake = Lake(spark, lake_dir)
    dims = {
        CARRIERS: inputs.carriers(spark, data_dir),
        AIRPORTS: inputs.airports(spark, data_dir),
    }
    lake.silver.write_all(dims)
    MonthlyFlights(lake.silver).rebuild(inputs.read_raw_flights(spark, data_dir, years))
    return build_gold(lake)


def lake_changes_to_gold(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load 2020, the redelivered years and the feed into silver, then write the monthly delays.

    Each load rewrites only the affected month partitions. Gold is then built from the persisted
    silver table, so its flight counts sum to that table's row count.
    """
    lake = Lake(spark, lake_dir)
    table = build_monthly_flights(spark, data_dir, lake.silver)
    table.load_year(inputs.read_raw_flights(spark, data_dir, [2020]), 2020)
    table.load_files(
        read_redelivery(spark, data_dir, RESENT_FILES, [*inputs.YEARS, 2020]).flights
    )
    table.merge_reports(read_table(spark, data_dir, "flight_feed"))

    flights = table.read().select(*FLIGHT_COLUMNS)
    delays = carriers.monthly_delays(flights, inputs.carriers(spark, data_dir))
    return lake.gold.write(delays, carriers.MONTHLY_DELAYS)
