"""Data quality checks for delivered files and for the rows dropped during cleaning."""

from jetstrata.plans.quality.cleaning_loss import (
    cleaning_loss_by_carrier,
    flights_quarantine,
    midnight_departures_recovered,
)
from jetstrata.plans.quality.code_lists import (
    airports_encoding_repair,
    code_match_audit,
    code_spelling_repairs,
)
from jetstrata.plans.quality.consistency import flight_time_consistency
from jetstrata.plans.quality.duplicates import flight_key_conflicts, flights_distinct
from jetstrata.plans.quality.plausibility import air_time_outliers, route_distance_check
from jetstrata.plans.quality.raw_files import (
    csv_malformed_lines,
    file_month_coverage,
    raw_column_profile,
)
from jetstrata.plans.quality.redelivery import redelivery_changes

__all__ = [
    "air_time_outliers",
    "airports_encoding_repair",
    "cleaning_loss_by_carrier",
    "code_match_audit",
    "code_spelling_repairs",
    "csv_malformed_lines",
    "file_month_coverage",
    "flight_key_conflicts",
    "flight_time_consistency",
    "flights_distinct",
    "flights_quarantine",
    "midnight_departures_recovered",
    "raw_column_profile",
    "redelivery_changes",
    "route_distance_check",
]
