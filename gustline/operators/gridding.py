"""Interpolate daily gauge rainfall onto a regular grid using inverse distance weighting (IDW)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.defaults import MAP_RADIUS_KM
from gustline.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    is_valid_coordinate,
    max_longitude_delta,
)
from gustline.operators.spreading import join_station_lookup

_STEPS_PER_DEGREE = 10
_POLE, _HALF_TURN, _FULL_TURN = (
    degrees * _STEPS_PER_DEGREE for degrees in (90, 180, 360)
)

# Distances are clamped to this minimum to cap the weight of very close gauges.
_MIN_DISTANCE_KM = 1.0


def explode_nearby_grid_points(locations: DataFrame, radius_km: float) -> DataFrame:
    """Explode each row to the grid points within the radius of its ``latitude`` and ``longitude``.

    Adds ``lat_tenths``, ``lon_tenths`` and ``distance_km``. Points are generated per grid latitude,
    which avoids a join and handles the antimeridian and the poles.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    steps = _STEPS_PER_DEGREE
    grid_point = (F.col("lat_tenths") / steps, F.col("lon_tenths") / steps)
    lat_delta = math.degrees(radius_km / EARTH_RADIUS_KM)
    south = F.greatest(F.floor((latitude - lat_delta) * steps), F.lit(-_POLE))
    north = F.least(F.ceil((latitude + lat_delta) * steps), F.lit(_POLE))
    lon_delta = max_longitude_delta(latitude, grid_point[0], radius_km)
    west = F.floor((longitude - lon_delta) * steps)
    east = F.least(F.ceil((longitude + lon_delta) * steps), west + _FULL_TURN - 1)
    wrapped_lon = (
        F.pmod(F.col("lon_tenths") + _HALF_TURN, F.lit(_FULL_TURN)) - _HALF_TURN
    )
    return (
        locations.withColumn(
            "lat_tenths", F.explode(F.sequence(south.cast("int"), north.cast("int")))
        )
        .withColumn(
            "lon_tenths", F.explode(F.sequence(west.cast("int"), east.cast("int")))
        )
        .withColumn("lon_tenths", wrapped_lon)
        .withColumn("distance_km", great_circle_km(latitude, longitude, *grid_point))
        .filter(F.col("distance_km") <= radius_km)
    )


def rainfall_map(
    daily_rain: DataFrame, stations: DataFrame, radius_km: float = MAP_RADIUS_KM
) -> DataFrame:
    """Interpolate ``rain_in`` per ``day`` at each 0.1-degree grid point with a gauge in range.

    Gauges are weighted by inverse squared distance. Stations with invalid coordinates or no value
    are excluded. Co-located stations are pre-aggregated, and each counts towards ``n_stations``.
    """
    if radius_km <= 0:
        raise ValueError("the radius must be positive")
    locations = stations.select("station_id", "latitude", "longitude")
    observations = daily_rain.select("station_id", "day", "rain_in").dropna()
    site_totals = (
        join_station_lookup(observations, locations, F.year("day"))
        .filter(is_valid_coordinate(F.col("latitude"), F.col("longitude")))
        .groupBy("day", "latitude", "longitude")
        .agg(F.count("*").alias("n_gauges"), F.sum("rain_in").alias("total_in"))
    )
    weight = F.greatest("distance_km", F.lit(_MIN_DISTANCE_KM)) ** -2
    weighted_mean = F.sum(weight * F.col("total_in")) / F.sum(
        weight * F.col("n_gauges")
    )
    return (
        explode_nearby_grid_points(site_totals, radius_km)
        .groupBy("day", "lat_tenths", "lon_tenths")
        .agg(
            F.sum("n_gauges").alias("n_stations"),
            F.round(F.min("distance_km"), 6).alias("nearest_km"),
            weighted_mean.alias("rain_in"),
        )
    )
