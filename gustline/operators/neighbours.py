"""K-nearest-neighbour search over stations.

Stations cluster in towns, so a fixed grid with cells as wide as the search radius would compare
all pairs within a town. Instead, sites are indexed in a multi-resolution grid of cubes. The
smallest cube containing a site and enough stations gives an upper bound on its neighbour distance,
and only cubes of that size within that bound are searched. The result is exact, and the number
of candidates per station does not grow with station density.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.defaults import NEIGHBOUR_COUNT, NEIGHBOUR_RADIUS_KM
from gustline.functions.columns import sum_of
from gustline.functions.geo import cartesian_km, great_circle_km, is_valid_coordinate
from gustline.operators.ranking import top_k
from gustline.operators.spreading import likely_in, salt, salted_join
from gustline.sources.scratch import settle

_SITE_KEY = ("latitude", "longitude")
_AXES = ("x", "y", "z")
_CUBE_KEY = ("level", "cube_x", "cube_y", "cube_z")

# The cube side halves at each level, from the search radius down to a few micrometres.
_LEVELS = 32

# Allows for coordinate rounding error with a 1000x safety margin.
_TOLERANCE_KM = 1e-9


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum_of(component**2 for component in components))


def _cube_side_km(radius_km: float) -> Column:
    return radius_km / F.pow(F.lit(2.0), "level")


def _with_cube(points: DataFrame, radius_km: float) -> DataFrame:
    """Add the indices of the cube containing each point at its ``level``."""
    return points.withColumns(
        {
            f"cube_{axis}": F.floor(F.col(axis) / _cube_side_km(radius_km))
            for axis in _AXES
        }
    )


def _find_deepest_dense_level(
    indexed_points: DataFrame, min_stations: int
) -> DataFrame:
    """Find each site's deepest ``level`` whose cube has at least ``min_stations`` stations, or 0.

    Each cube is limited to ``min_stations`` rows, and the limit also applies before the shuffle.
    A cube below that limit retains all its stations and is too sparse for each of them.
    """
    limited = top_k(indexed_points, ["station_id"], min_stations, _CUBE_KEY)
    sparse = limited.withColumn(
        "n_stations", F.count("*").over(Window.partitionBy(*_CUBE_KEY))
    ).filter(F.col("n_stations") < min_stations)
    sentinel_rows = indexed_points.filter(F.col("level") == 0).withColumn(
        "level", F.lit(_LEVELS + 1)
    )
    return (
        sparse.unionByName(sentinel_rows, allowMissingColumns=True)
        .groupBy(*_SITE_KEY, *_AXES)
        .agg(F.greatest(F.min("level") - 1, F.lit(0)).alias("level"))
    )


def _get_search_cubes(
    indexed_points: DataFrame, min_stations: int, radius_km: float
) -> DataFrame:
    """Return the cubes to search for each site's ``min_stations`` nearest stations."""
    dense_cubes = (
        indexed_points.groupBy(*_CUBE_KEY)
        .agg(
            F.count("*").alias("n_stations"),
            *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
        )
        .filter(F.col("n_stations") >= min_stations)
    )
    farthest_corner_km = _euclidean_norm(
        F.greatest(
            F.col(axis) - F.col(f"min_{axis}"), F.col(f"max_{axis}") - F.col(axis)
        )
        for axis in _AXES
    )
    # A chord is never longer than its arc, so the radius also bounds the Euclidean search distance.
    search_radius_km = F.least(farthest_corner_km, F.lit(radius_km)) + _TOLERANCE_KM
    search_cubes = (
        _with_cube(_find_deepest_dense_level(indexed_points, min_stations), radius_km)
        .join(dense_cubes, list(_CUBE_KEY), "left")
        .select(*_SITE_KEY, *_AXES, "level", search_radius_km.alias("reach_km"))
    )
    side = _cube_side_km(radius_km)
    bound = F.col("reach_km")
    axis_distances = []
    for axis in _AXES:
        coord = F.col(axis)
        cube_min = F.col(f"cube_{axis}") * side
        cube_indices = F.sequence(
            F.floor((coord - bound) / side), F.floor((coord + bound) / side)
        )
        search_cubes = search_cubes.withColumn(f"cube_{axis}", F.explode(cube_indices))
        axis_distances.append(
            F.greatest(cube_min - coord, coord - cube_min - side, F.lit(0.0))
        )
    return search_cubes.filter(_euclidean_norm(axis_distances) <= bound)


def _filter_valid_locations(stations: DataFrame) -> DataFrame:
    return stations.filter(is_valid_coordinate(*map(F.col, _SITE_KEY))).select(
        "station_id", *_SITE_KEY
    )


def find_neighbour_candidates(
    stations: DataFrame,
    k: int = NEIGHBOUR_COUNT,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Return a superset of each site's ``k + 1`` nearest stations, including those at the site."""
    latitude, longitude = map(F.col, _SITE_KEY)
    # Ties are broken by id, so only the lowest ids among co-located stations can be neighbours.
    eligible = top_k(
        _filter_valid_locations(stations), ["station_id"], k + 1, _SITE_KEY
    )
    points = eligible.withColumns(cartesian_km(latitude, longitude))
    levels = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS)))
    indexed_points = _with_cube(
        points.drop("position").withColumn("level", levels), radius_km
    )
    search_cubes = settle(_get_search_cubes(indexed_points, k + 1, radius_km))
    candidates = likely_in(indexed_points, search_cubes, *_CUBE_KEY).select(
        *_CUBE_KEY,
        F.col("station_id").alias("neighbour_id"),
        *(F.col(name).alias(f"to_{name}") for name in (*_SITE_KEY, *_AXES)),
    )
    distance = great_circle_km(
        latitude, longitude, F.col("to_latitude"), F.col("to_longitude")
    )
    # Salt the join to handle skew: an isolated site may search a cube containing an entire town.
    return (
        salted_join(candidates, search_cubes, salt("neighbour_id"), keys=_CUBE_KEY)
        .filter(
            _euclidean_norm(F.col(f"to_{axis}") - F.col(axis) for axis in _AXES)
            <= F.col("reach_km")
        )
        .select(*_SITE_KEY, "neighbour_id", distance.alias("distance_km"))
    )


def nearest_neighbours(
    stations: DataFrame,
    k: int = NEIGHBOUR_COUNT,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Find each station's ``k`` nearest neighbours within ``radius_km``.

    Returns ``station_id``, ``neighbour_id`` and ``distance_km``. Ties are broken by lowest id.
    Stations without valid coordinates are excluded from both sides.
    """
    sort_keys = ["distance_km", "neighbour_id"]
    candidates = find_neighbour_candidates(stations, k, radius_km)
    site_neighbours = top_k(
        candidates.filter(F.col("distance_km") <= radius_km),
        sort_keys,
        k + 1,
        _SITE_KEY,
    )
    pairs = (
        salted_join(
            _filter_valid_locations(stations),
            site_neighbours,
            salt("station_id"),
            keys=_SITE_KEY,
        )
        .filter(F.col("station_id") != F.col("neighbour_id"))
        .select("station_id", "neighbour_id", "distance_km")
    )
    return top_k(pairs, sort_keys, k).drop("position")
