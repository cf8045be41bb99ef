"""Jobs that analyse individual departures and their delays."""

from jetstrata.plans.departures.delays import (
    airport_delay_percentiles,
    airport_rolling_delay,
    late_streaks,
)
from jetstrata.plans.departures.knock_on import knock_on_delay_chains
from jetstrata.plans.departures.last_flights import (
    flights_after_date,
    last_flights_each_year,
    last_flights_of_2019,
    late_departures_sorted,
    worst_delays_per_airport,
)
from jetstrata.plans.departures.rotations import (
    aircraft_delay_chains,
    aircraft_rotation_breaks,
    airport_turnaround_times,
    late_aircraft_claims,
)
from jetstrata.plans.departures.timing import (
    airport_connection_counts,
    cancelled_next_departure,
    departure_congestion,
    departure_timestamps,
)

__all__ = [
    "aircraft_delay_chains",
    "aircraft_rotation_breaks",
    "airport_connection_counts",
    "airport_delay_percentiles",
    "airport_rolling_delay",
    "airport_turnaround_times",
    "cancelled_next_departure",
    "departure_congestion",
    "departure_timestamps",
    "flights_after_date",
    "knock_on_delay_chains",
    "last_flights_each_year",
    "last_flights_of_2019",
    "late_aircraft_claims",
    "late_departures_sorted",
    "late_streaks",
    "worst_delays_per_airport",
]
