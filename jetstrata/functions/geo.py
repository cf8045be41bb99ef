"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import atan2, cos, greatest, lit, radians, sin, sqrt

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(start: Column, end: Column) -> Column:
    """Return the haversine distance in miles between two points, or null if either is null.

    Each point is a struct of `latitude` and `longitude` in degrees.
    """
    start_latitude = radians(start["latitude"])
    end_latitude = radians(end["latitude"])
    delta_longitude = radians(end["longitude"] - start["longitude"])
    haversine = (
        sin((end_latitude - start_latitude) / 2) ** 2
        + cos(start_latitude) * cos(end_latitude) * sin(delta_longitude / 2) ** 2
    )
    # Floating-point error can push the haversine slightly above 1 for antipodal points.
    half_angle = atan2(sqrt(haversine), sqrt(greatest(1 - haversine, lit(0.0))))
    return 2 * EARTH_RADIUS_MILES * half_angle
