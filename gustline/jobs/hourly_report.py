"""Hourly report for all stations: hourly tables, record hours, rain and condition streaks."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START, DEFAULT_TIMEZONE, DEFAULT_TOP_K
from gustline.functions.clock import to_epoch_day
from gustline.jobs.concurrency import run_concurrently
from gustline.operators import rollups, streaks
from gustline.operators.ranking import HOURLY_RECORDS, find_extreme_rows
from gustline.sources.readings_table import scan_readings
from gustline.sources.results import materialize


def _to_report_rows(
    df: DataFrame, basis: str, section: Column, hour_col: str, value_col: str
) -> DataFrame:
    return df.select(
        "station_id",
        F.lit(basis).alias("basis"),
        section.alias("section"),
        F.col(hour_col).alias("hour"),
        F.col(value_col).cast("double").alias("value"),
    )


def _build_record_rows(hourly: DataFrame, basis: str) -> DataFrame:
    records = find_extreme_rows(hourly, HOURLY_RECORDS, to_epoch_day("hour"))
    return _to_report_rows(records, basis, F.col("record_type"), "hour", "value")


def _build_streak_rows(streaks_df: DataFrame, basis: str, section: str) -> DataFrame:
    return _to_report_rows(streaks_df, basis, F.lit(section), "first_hour", "n_hours")


def build_hourly_report(
    hourly: DataFrame,
    hourly_complete: DataFrame,
    k: int,
    streak: str,
    conditions: streaks.Conditions,
) -> DataFrame:
    """Combine the report sections into one table of ``basis``, ``section``, ``hour`` and ``value``.

    ``basis`` says whether ``all`` or only ``complete`` readings were used. Record rows hold the
    record's hour and value; streak rows hold the streak's first hour and length.
    """
    condition_streaks = streaks.find_longest_condition_streaks(
        hourly_complete, conditions, k
    )
    sections = [
        _build_record_rows(hourly, "all"),
        _build_record_rows(hourly_complete, "complete"),
        _build_streak_rows(streaks.find_rain_streaks(hourly), "all", "rain streak"),
        _build_streak_rows(
            streaks.longest_rain_streaks(hourly_complete, k), "complete", "rain streak"
        ),
        _build_streak_rows(condition_streaks, "complete", f"{streak} streak"),
    ]
    return reduce(DataFrame.unionByName, sections)


def hourly_report(
    spark: SparkSession,
    table_path: str,
    report_path: str,
    since: date = ANALYSIS_START,
    zone: str = DEFAULT_TIMEZONE,
    k: int = DEFAULT_TOP_K,
    streak: str = "warm",
    condition: Column | str | None = None,
    station: str | None = None,
) -> DataFrame:
    """Build and return the hourly report from a single scan of the readings table.

    Lists rain streaks plus streaks matching ``streak`` or ``condition`` (see
    ``streaks.resolve_condition``). Writes the tables ``hourly``, ``hourly_complete`` and
    ``report`` under ``report_path``, overwriting any previous output.
    """
    conditions = streaks.resolve_condition(streak, condition)
    readings = scan_readings(spark, table_path, since, station=station)
    all_hours, complete_hours = map(
        rollups.fill_hours, rollups.all_and_complete_hours(readings)
    )
    hourly, hourly_complete = run_concurrently(
        spark,
        lambda: materialize(
            rollups.with_local_hour(all_hours, zone), f"{report_path}/hourly"
        ),
        lambda: materialize(complete_hours, f"{report_path}/hourly_complete"),
    )
    return materialize(
        build_hourly_report(hourly, hourly_complete, k, streak, conditions),
        f"{report_path}/report",
    )
