"""Coordinate and distance expressions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are in range. This often catches swapped coordinates."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, avoiding pole and antimeridian edge cases."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def max_longitude_delta(
    origin_lat: Column, target_lat: Column, radius_km: float
) -> Column:
    """Return the max longitude offset in degrees at ``target_lat`` within a radius of the origin."""
    radius_term = math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) ** 2
    remainder = radius_term - F.sin(F.radians(target_lat - origin_lat) / 2) ** 2
    haversine = remainder / (
        F.cos(F.radians(origin_lat)) * F.cos(F.radians(target_lat))
    )
    return F.degrees(
        2 * F.asin(F.sqrt(F.greatest(F.least(haversine, F.lit(1.0)), F.lit(0.0))))
    )
