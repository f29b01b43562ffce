"""Job that writes a gridded map of daily rainfall across all stations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START, MAP_RADIUS_KM
from gustline.operators.climate import aggregate_by_local_day
from gustline.operators.gridding import rainfall_map
from gustline.schema import STATIONS
from gustline.sources.inputs import read_files
from gustline.sources.readings_table import scan_readings
from gustline.sources.results import materialize


def build_rainfall_map(
    spark: SparkSession,
    table_path: str,
    stations_path: str,
    map_path: str,
    radius_km: float = MAP_RADIUS_KM,
    since: date = ANALYSIS_START,
) -> DataFrame:
    """Interpolate each local day's rainfall onto a 0.1-degree grid and return the map.

    The output is partitioned by month and overwrites any previous map.
    """
    stations = read_files(spark, stations_path, STATIONS)
    rain_readings = scan_readings(spark, table_path, since).filter(
        F.col("dailyrainin").isNotNull()
    )
    grid_points = rainfall_map(
        aggregate_by_local_day(rain_readings, stations, since), stations, radius_km
    )
    by_month = grid_points.withColumn("month", F.trunc("day", "month")).hint(
        "rebalance", "month"
    )
    return materialize(by_month, map_path, partition_by="month").drop("month")
