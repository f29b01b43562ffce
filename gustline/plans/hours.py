"""Queries at UTC hour granularity: rollups, extremes and streaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.defaults import WARM_F
from gustline.operators import filters, rollups, spines, streaks
from gustline.schema import READING_KEY
from gustline.sources.inputs import load


def _load_outdoor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = load(spark, data_dir, "readings")
    return readings.select(*READING_KEY, "tempf", "windspeedmph", "windgustmph")


def _load_observed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.aggregate_observed_hours(load(spark, data_dir, "readings"))


def _load_complete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.aggregate_observed_hours(
        load(spark, data_dir, "readings"), only=filters.is_complete()
    )


def hour_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous hourly time spine for each station."""
    return spines.build_hour_spine(load(spark, data_dir, "readings"))


def join_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the hour spine to temperature and wind readings; unmatched hours get nulls."""
    readings = _load_outdoor_readings(spark, data_dir)
    return spines.join_hours(spines.build_hour_spine(readings), readings)


def join_hours_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the hour spine to complete readings; unmatched hours get nulls."""
    readings = _load_outdoor_readings(spark, data_dir)
    return spines.join_hours_complete(spines.build_hour_spine(readings), readings)


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rain, wind and temperature by station and hour, and add local time."""
    return rollups.with_local_hour(
        rollups.hourly_rollup(load(spark, data_dir, "readings"))
    )


def hourly_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rollup sorted by station and hour for display or export."""
    return rollups.format_hourly_listing(
        rollups.hourly_rollup(load(spark, data_dir, "readings"))
    )


def hourly_rollup_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly rollup from complete readings, including empty hours."""
    return rollups.build_hourly_rollup_complete(load(spark, data_dir, "readings"))


def hourly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly extremes, including ties."""
    return rollups.record_hours(_load_observed_hours(spark, data_dir))


def hourly_extremes_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly extremes, using only complete readings."""
    return rollups.record_hours(_load_complete_hours(spark, data_dir))


def label_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag warm hours and assign an island ID to consecutive hours with the same flag."""
    hourly = hourly_rollup_complete(spark, data_dir)
    labelled = streaks.label_islands(hourly, F.col("max_temp_f") >= WARM_F)
    return labelled.select("station_id", "hour", "flag", "island_id")


def rain_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streaks of rainy hours."""
    return streaks.find_rain_streaks(_load_observed_hours(spark, data_dir))


def longest_rain_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five longest streaks of rainy hours, using only complete readings."""
    return streaks.longest_rain_streaks(_load_complete_hours(spark, data_dir))


def warm_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streaks of hours with a maximum temperature of at least 50 degrees F."""
    return streaks.warm_streaks(_load_complete_hours(spark, data_dir))


def cold_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streaks of hours with a minimum temperature of at most 45 degrees F."""
    return streaks.find_cold_streaks(_load_complete_hours(spark, data_dir))


def breezy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streaks of hours with a mean wind speed of at least 5 mph."""
    return streaks.find_breezy_streaks(_load_complete_hours(spark, data_dir))


def windy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all streaks of hours with a mean wind speed above zero."""
    return streaks.find_windy_streaks(_load_complete_hours(spark, data_dir))


def longest_condition_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest streaks per station and condition (warm, cold, breezy, windy)."""
    conditions = streaks.warm() | streaks.cold() | streaks.breezy() | streaks.windy()
    return streaks.find_longest_condition_streaks(
        _load_complete_hours(spark, data_dir), conditions
    )
