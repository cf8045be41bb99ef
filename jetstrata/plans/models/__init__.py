"""Models trained on flight data."""

from jetstrata.plans.models.air_time import air_time_regression
from jetstrata.plans.models.airports import (
    airport_profile_clusters,
    airport_traffic_forecast,
)
from jetstrata.plans.models.lateness import late_departure_classifier

__all__ = [
    "air_time_regression",
    "airport_profile_clusters",
    "airport_traffic_forecast",
    "late_departure_classifier",
]
