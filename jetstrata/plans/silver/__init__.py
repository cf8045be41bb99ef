"""Build and maintain the typed, complete datasets of the silver layer."""

from jetstrata.plans.silver.carrier_names import (
    flights_2019_with_carriers,
    silver_flights_carrier_names,
)
from jetstrata.plans.silver.dimensions import (
    airports_edition_merge,
    silver_airports,
    silver_carriers,
)
from jetstrata.plans.silver.full_run import silver_full_run
from jetstrata.plans.silver.ingest import ingest_flight_files
from jetstrata.plans.silver.monthly import (
    silver_add_2020,
    silver_feed_upsert,
    silver_flights_by_month,
)
from jetstrata.plans.silver.yearly import (
    conform_flights,
    silver_flights_by_year,
    silver_flights_union,
    silver_replace_year,
    union_count_reconcile,
)

__all__ = [
    "airports_edition_merge",
    "conform_flights",
    "flights_2019_with_carriers",
    "ingest_flight_files",
    "silver_add_2020",
    "silver_airports",
    "silver_carriers",
    "silver_feed_upsert",
    "silver_flights_by_month",
    "silver_flights_by_year",
    "silver_flights_carrier_names",
    "silver_flights_union",
    "silver_full_run",
    "silver_replace_year",
    "union_count_reconcile",
]
