"""Gold layer tables, published for reports and dashboards."""

from jetstrata.plans.gold.carriers import (
    gold_arrival_punctuality,
    gold_cancellations,
    gold_carrier_monthly_delays,
    gold_carrier_yearly_ranking,
    gold_delay_causes,
)
from jetstrata.plans.gold.dashboards import (
    gold_delay_by_weekday_hour,
    gold_delay_cube,
    gold_flights_enriched,
)
from jetstrata.plans.gold.full_run import gold_full_run, lake_changes_to_gold
from jetstrata.plans.gold.refresh import gold_incremental_refresh
from jetstrata.plans.gold.scorecard import gold_catalog_scorecard
from jetstrata.plans.gold.traffic import (
    gold_airport_daily_traffic,
    gold_city_pair_traffic,
    gold_route_yearly_summary,
)

__all__ = [
    "gold_airport_daily_traffic",
    "gold_arrival_punctuality",
    "gold_cancellations",
    "gold_carrier_monthly_delays",
    "gold_carrier_yearly_ranking",
    "gold_catalog_scorecard",
    "gold_city_pair_traffic",
    "gold_delay_by_weekday_hour",
    "gold_delay_causes",
    "gold_delay_cube",
    "gold_flights_enriched",
    "gold_full_run",
    "gold_incremental_refresh",
    "gold_route_yearly_summary",
    "lake_changes_to_gold",
]
