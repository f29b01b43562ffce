"""Queries that run the analysis jobs end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.jobs import collect, hourly_table, owner_report, rain_map
from gustline.jobs import hourly_report as hourly_job
from gustline.jobs import station_report as station_job
from gustline.operators.merge import reading_count
from gustline.sources.inputs import input_path, load
from gustline.sources.readings_table import write_readings
from gustline.sources.scratch import create_scratch_folder


def station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station report: row count, longest runs, wet and dry days, and rainiest days."""
    report_path = create_scratch_folder(spark, "station-report").path
    return station_job.station_report(
        spark, input_path(data_dir, "readings"), report_path
    )


def single_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the owner report for the station with the most readings, breaking ties by lowest ID."""
    counts = reading_count(load(spark, data_dir, "readings"))
    station_id, _ = counts.orderBy(F.desc("n_readings"), "station_id").first() or (
        "",
        0,
    )
    readings_path = input_path(data_dir, "readings")
    report_path = create_scratch_folder(spark, "owner-report").path
    return owner_report.single_station_report(
        spark, station_id, readings_path, report_path
    )


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly report: extremes, rain streaks and warm streaks."""
    report_path = create_scratch_folder(spark, "hourly-report").path
    return hourly_job.hourly_report(
        spark, input_path(data_dir, "readings"), report_path
    )


def requests_to_longest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the request log into the historical readings and return each station's longest runs."""
    work_dir = create_scratch_folder(spark, "requests-to-runs").path
    readings_path = f"{work_dir}/readings"
    write_readings(load(spark, data_dir, "readings"), readings_path)
    collect.collect_reports(
        spark, input_path(data_dir, "requests"), readings_path, f"{work_dir}/quarantine"
    )
    return station_job.longest_runs_report(spark, readings_path, f"{work_dir}/report")


def refresh_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the hourly table, refresh it with incoming readings and return the result."""
    work_dir = create_scratch_folder(spark, "refresh-hourly").path
    readings_path = f"{work_dir}/readings"
    hourly_path = f"{work_dir}/hourly"
    write_readings(load(spark, data_dir, "readings"), readings_path)
    hourly_table.build_hourly_table(spark, readings_path, hourly_path)
    incoming_path = input_path(data_dir, "incoming_readings")
    return hourly_table.refresh_hourly_table(
        spark, incoming_path, readings_path, hourly_path
    )


def rainfall_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily rainfall on a 0.1-degree grid for points within 25 km of a gauge."""
    readings_path = input_path(data_dir, "readings")
    stations_path = input_path(data_dir, "stations")
    return rain_map.build_rainfall_map(
        spark, readings_path, stations_path, create_scratch_folder(spark, "map").path
    )
