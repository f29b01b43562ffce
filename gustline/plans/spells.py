"""Queries on continuous reporting segments, outages, and wind and rain runs."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import availability, intervals, labels, runs, storms
from gustline.operators import segments as segmenting
from gustline.operators.neighbours import nearest_neighbours
from gustline.schema import READING_KEY
from gustline.sources.inputs import load
from gustline.sources.results import materialize
from gustline.sources.scratch import create_scratch_folder


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap in seconds between each reading and the station's previous reading."""
    return segmenting.reading_gaps(load(spark, data_dir, "readings"))


def close_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's validity interval for point-in-time lookups."""
    reading_keys = load(spark, data_dir, "readings").select(*READING_KEY)
    return intervals.close_intervals(reading_keys, "dateutc", "valid_until")


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's continuous reporting segments."""
    return segmenting.segments(load(spark, data_dir, "readings"))


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to its reporting segment."""
    reading_keys = load(spark, data_dir, "readings").select(*READING_KEY)
    return segmenting.assign_segments(reading_keys, segmenting.segments(reading_keys))


def station_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uptime by station and UTC date."""
    return availability.station_uptime(load(spark, data_dir, "readings"))


def concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent station outages by region and UTC date."""
    readings = load(spark, data_dir, "readings")
    stations = load(spark, data_dir, "stations")
    return availability.compute_concurrent_outages(readings, stations)


def run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each reading's ordinal and run IDs."""
    labels_df = labels.run_labels(load(spark, data_dir, "readings"))
    return materialize(labels_df, create_scratch_folder(spark, "run-labels").path)


def attach_run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to their materialized ordinals and run IDs."""
    return labels.attach_run_labels(
        load(spark, data_dir, "readings"), run_labels(spark, data_dir)
    )


def active_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each windy or rainy reading with its materialized run ID."""
    return labels.get_active_readings(attach_run_labels(spark, data_dir))


def wind_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all wind runs lasting at least 30 minutes."""
    return runs.find_wind_runs(load(spark, data_dir, "readings"))


def rain_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rain runs lasting at least 10 minutes."""
    return runs.rain_runs(load(spark, data_dir, "readings"))


def longest_wind_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five longest wind runs."""
    return runs.longest_wind_runs(load(spark, data_dir, "readings"))


def longest_rain_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five longest rain runs."""
    return runs.longest_rain_runs(load(spark, data_dir, "readings"))


def fleet_longest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest runs per kind (wind, rain) across all stations, with their regions."""
    longest_runs = runs.longest_runs(
        runs.find_runs(load(spark, data_dir, "readings")), keys=["kind"]
    )
    return longest_runs.join(
        load(spark, data_dir, "stations"), "station_id", "left"
    ).select(
        "kind",
        "position",
        "station_id",
        "region",
        "started_utc",
        "ended_utc",
        "duration_s",
    )


def wind_driven_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a station's wind and rain runs overlap."""
    return storms.find_wind_driven_rain(load(spark, data_dir, "readings"))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rain run to a system: a connected component of overlapping runs at nearby stations."""
    rain_runs_df = runs.find_runs(load(spark, data_dir, "readings"), [runs.RAIN])
    return storms.rain_systems(
        rain_runs_df, nearest_neighbours(load(spark, data_dir, "stations"))
    )
