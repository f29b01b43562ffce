"""Queries on local days and months."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import climate, filters, register, rollups, spines, streaks
from gustline.schema import READING_KEY
from gustline.sources.inputs import load


def _load_local_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.aggregate_by_local_day(
        load(spark, data_dir, "readings"), load(spark, data_dir, "stations")
    )


def localize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local time and date of each reading in its station's time zone."""
    reading_keys = load(spark, data_dir, "readings").select(*READING_KEY)
    return register.localize_readings(reading_keys, load(spark, data_dir, "stations"))


def day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date spine for each station."""
    return spines.build_day_spine(load(spark, data_dir, "readings"))


def join_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the date spine to each reading's daily rain counter.

    A day with no readings yields one row with null reading columns.
    """
    readings = filters.filter_readings_since(load(spark, data_dir, "readings"))
    rain_counters = readings.select(*READING_KEY, "dailyrainin")
    return spines.join_days(spines.build_day_spine(readings), rain_counters)


def daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily rainfall per station."""
    return rollups.daily_rainfall(load(spark, data_dir, "readings"))


def wet_dry_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wet and dry days per station and month of the year."""
    return rollups.count_wet_dry_days(daily_rainfall(spark, data_dir))


def rainiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five rainiest days."""
    return rollups.rainiest_days(daily_rainfall(spark, data_dir))


def day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of rainy, dry, windy and cold days."""
    return streaks.day_streaks(load(spark, data_dir, "readings"))


def daily_rainfall_own_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rainfall in each station's time zone, gap-filled over its observed range."""
    return climate.daily_rainfall_own_zone(_load_local_days(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature, wind, peak gust and rain per station and local day."""
    return climate.daily_summary(_load_local_days(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute climate statistics per station and local month."""
    return climate.monthly_summary(_load_local_days(spark, data_dir))


def regional_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily rainfall across each region's stations."""
    stations = load(spark, data_dir, "stations")
    return climate.regional_rainfall(_load_local_days(spark, data_dir), stations)
