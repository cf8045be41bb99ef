"""Structured Streaming jobs that keep datasets up to date as files and reports arrive."""

from jetstrata.streaming.feed import (
    stream_airport_hourly_delays,
    stream_disruption_episodes,
    stream_feed_health,
    stream_feed_with_carriers,
    stream_latest_flight_state,
)
from jetstrata.streaming.files import stream_files_to_silver

__all__ = [
    "stream_airport_hourly_delays",
    "stream_disruption_episodes",
    "stream_feed_health",
    "stream_feed_with_carriers",
    "stream_files_to_silver",
    "stream_latest_flight_state",
]
