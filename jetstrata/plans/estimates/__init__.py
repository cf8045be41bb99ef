"""Approximate aggregations with documented error bounds."""

from jetstrata.plans.estimates.sketches import (
    approx_busiest_routes,
    approx_delay_quantiles,
    approx_distinct_services,
)

__all__ = [
    "approx_busiest_routes",
    "approx_delay_quantiles",
    "approx_distinct_services",
]
