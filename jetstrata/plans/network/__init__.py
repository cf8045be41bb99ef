"""Graph analytics on the flight route network."""

from jetstrata.plans.network.hub import hub_earliest_arrivals, hub_shortest_routes
from jetstrata.plans.network.structure import (
    airport_rank_by_year,
    carrier_network_components,
    route_openings_closures,
)

__all__ = [
    "airport_rank_by_year",
    "carrier_network_components",
    "hub_earliest_arrivals",
    "hub_shortest_routes",
    "route_openings_closures",
]
