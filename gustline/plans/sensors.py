"""Queries on individual readings and sensor health."""

from pyspark.sql import DataFrame, SparkSession

from gustline.jobs.validate import validate_readings
from gustline.operators import (
    cross_checks,
    filters,
    neighbours,
    quality,
    rain,
    ranking,
    signals,
)
from gustline.schema import READING_KEY
from gustline.sources.inputs import input_path, load
from gustline.sources.scratch import create_scratch_folder, settle


def readings_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings within the analysis period."""
    return filters.filter_readings_since(load(spark, data_dir, "readings"))


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with non-null temperature, wind speed and gust."""
    return filters.filter_complete_readings(load(spark, data_dir, "readings"))


def flag_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raining, windy, breezy, cold, warm and complete flags for each reading."""
    conditions = filters.standard_conditions()
    flagged = filters.flag_conditions(load(spark, data_dir, "readings"), conditions)
    return flagged.select(*READING_KEY, *conditions)


def record_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's temperature and wind extremes with their timestamps."""
    return ranking.record_readings(load(spark, data_dir, "readings"))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and mean speed by station and direction sector."""
    return signals.wind_rose(load(spark, data_dir, "readings"))


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-hour pressure change for each reading."""
    return signals.pressure_tendency(load(spark, data_dir, "readings"))


def resample_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperature to five-minute intervals."""
    return signals.resample_temperature(load(spark, data_dir, "readings"))


def rain_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly rainfall from counter deltas, handling resets and hour boundaries."""
    return rain.rain_increments(load(spark, data_dir, "readings"))


def rolling_rain_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's peak rainfall over rolling 1-, 6- and 24-hour windows."""
    return rain.rolling_rain_peaks(load(spark, data_dir, "readings"))


def sensor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize sensor faults: out-of-range values, temperature spikes and counter drops."""
    work_dir = create_scratch_folder(spark, "sensor-quality").path
    readings_path = input_path(data_dir, "readings")
    return validate_readings(
        spark, readings_path, f"{work_dir}/faults", f"{work_dir}/cleaned"
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least two hours in which a thermometer kept reporting the same value."""
    return quality.stuck_sensors(load(spark, data_dir, "readings"))


def firmware_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each station's firmware versions."""
    return quality.firmware_history(load(spark, data_dir, "readings"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five nearest neighbours within 25 km, with their distances."""
    return neighbours.nearest_neighbours(load(spark, data_dir, "stations"))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly temperature with the median of its neighbours."""
    temperatures = settle(
        cross_checks.compute_hourly_temperatures(load(spark, data_dir, "readings"))
    )
    return cross_checks.neighbour_check(
        temperatures, nearest_neighbours(spark, data_dir)
    )
