"""Tests for the grid point radius search, using brute force as the reference."""

import numpy as np
import pytest

from gustline.operators.gridding import explode_nearby_grid_points
from gustline.schema import STATIONS
from tests.support import make_dataframe, rows

COORDINATES = [
    (0.0, 0.0),
    (45.55, -122.61),
    (10.0, 180.0),
    (-60.0, -179.97),
    (89.9, 12.3),
    (-90.0, 0.0),
]


def brute_force_grid_points(latitude, longitude, radius_km):
    all_lat_tenths = np.arange(-900, 901)
    lat_tenths, lon_tenths = np.meshgrid(
        all_lat_tenths[abs(all_lat_tenths / 10 - latitude) < 2], np.arange(-1800, 1800)
    )
    grid_lat = np.radians(lat_tenths / 10)
    grid_lon = np.radians(lon_tenths / 10)
    origin_lat = np.radians(latitude)
    cos_term = (
        np.cos(origin_lat) * np.cos(grid_lat) * np.cos(grid_lon - np.radians(longitude))
    )
    in_radius = (
        6371
        * np.arccos(np.clip(np.sin(origin_lat) * np.sin(grid_lat) + cos_term, -1, 1))
        <= radius_km
    )
    return [
        (latitude, longitude, *point)
        for point in zip(lat_tenths[in_radius], lon_tenths[in_radius])
    ]


@pytest.mark.parametrize("radius_km", [3.0, 25.0, 70.0])
def test_no_missing_or_duplicate_points_at_antimeridian_or_poles(spark, radius_km):
    stations_df = make_dataframe(
        spark,
        [dict(zip(("latitude", "longitude"), coords)) for coords in COORDINATES],
        STATIONS,
    )
    result_df = explode_nearby_grid_points(stations_df, radius_km)
    expected = sorted(
        point
        for coords in COORDINATES
        for point in brute_force_grid_points(*coords, radius_km)
    )
    assert (
        rows(result_df, "latitude", "longitude", "lat_tenths", "lon_tenths") == expected
    )
