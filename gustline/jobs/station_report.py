"""Standard report for all stations: row count, longest runs, wet and dry days, rainiest days."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.defaults import (
    ANALYSIS_START,
    DEFAULT_TIMEZONE,
    DEFAULT_TOP_K,
    MIN_RAIN_RUN_S,
    MIN_WIND_RUN_S,
    OUTAGE_GAP_S,
)
from gustline.functions.clock import local_date
from gustline.functions.columns import ColumnOrName, as_column, explode_labelled_rows
from gustline.jobs.concurrency import run_concurrently
from gustline.operators import rollups, runs
from gustline.operators.labels import day_openings, run_labels
from gustline.sources.readings_table import scan_readings
from gustline.sources.results import materialize
from gustline.sources.scratch import settle
from gustline.sources.task_sizes import bounded_tasks


def _to_report_rows(
    df: DataFrame,
    section: Column,
    position: ColumnOrName,
    value: str,
    day: Column | None = None,
) -> DataFrame:
    return df.select(
        "station_id",
        section.alias("section"),
        as_column(position).alias("position"),
        (F.lit(None).cast("date") if day is None else day).alias("day"),
        F.col(value).cast("double").alias("value"),
    )


def build_summary_rows(counts: DataFrame, daily: DataFrame, k: int) -> DataFrame:
    """Build all sections of :func:`build_station_report` except the wind and rain runs."""
    day_counts = {
        "wet": {"days": F.col("wet_days")},
        "dry": {"days": F.col("dry_days")},
    }
    monthly = rollups.count_wet_dry_days(daily).select(
        "*", explode_labelled_rows("section", day_counts)
    )
    rainiest_days = rollups.rainiest_days(daily, k)
    sections = [
        _to_report_rows(counts, F.lit("count"), F.lit(1), "n_readings"),
        _to_report_rows(monthly, F.col("section"), "month", "days"),
        _to_report_rows(
            rainiest_days, F.lit("rainiest"), "position", "rain_in", F.col("day")
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def build_station_report(
    counts: DataFrame, longest_runs: DataFrame, daily: DataFrame, zone: str, k: int
) -> DataFrame:
    """Combine the report sections into one table of ``position``, ``day`` and ``value``.

    ========== ================ ============== ==================
    section    position         day            value
    ========== ================ ============== ==================
    count      1                               stored readings
    wind, rain rank             local start    seconds
    wet, dry   month of year                   number of days
    rainiest   rank             date           inches
    ========== ================ ============== ==================
    """
    start_date = local_date("started_utc", zone)
    run_rows = _to_report_rows(
        longest_runs, F.col("kind"), "position", "duration_s", start_date
    )
    return build_summary_rows(counts, daily, k).unionByName(run_rows)


def station_report(
    spark: SparkSession,
    table_path: str,
    report_path: str,
    since: date = ANALYSIS_START,
    zone: str = DEFAULT_TIMEZONE,
    k: int = DEFAULT_TOP_K,
    gap_s: int = OUTAGE_GAP_S,
    min_wind_s: int = MIN_WIND_RUN_S,
    min_rain_s: int = MIN_RAIN_RUN_S,
    station: str | None = None,
) -> DataFrame:
    """Build and return the report from the readings table, overwriting any previous output.

    Writes the tables ``run_labels``, ``longest_wind_runs``, ``longest_rain_runs``,
    ``daily_rainfall`` and ``report`` under ``report_path``; see :func:`build_station_report`.
    """
    readings = scan_readings(spark, table_path, station=station)
    run_kinds = runs.build_run_kinds(min_wind_s, min_rain_s)

    def write_table(df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{report_path}/{name}")

    def write_labels_and_count() -> DataFrame:
        days = settle(day_openings(readings, gap_s))
        write_table(run_labels(readings, gap_s, days), "run_labels")
        return days.groupBy("station_id").agg(F.sum("n_readings").alias("n_readings"))

    def write_longest_runs() -> DataFrame:
        longest_runs = settle(
            runs.longest_runs(runs.find_runs(readings, run_kinds, gap_s), k)
        )
        for kind in run_kinds:
            write_table(
                runs.format_run_listing(longest_runs, kind, zone),
                f"longest_{kind.name}_runs",
            )
        return longest_runs

    def write_daily_rainfall() -> DataFrame:
        recent_readings = scan_readings(spark, table_path, since, station=station)
        return write_table(
            rollups.daily_rainfall(recent_readings, since, zone), "daily_rainfall"
        )

    with bounded_tasks(spark, n_rows=readings.count()):
        results = run_concurrently(
            spark, write_labels_and_count, write_longest_runs, write_daily_rainfall
        )
    return write_table(build_station_report(*results, zone, k), "report")


def longest_runs_report(
    spark: SparkSession,
    table_path: str,
    report_path: str,
    k: int = DEFAULT_TOP_K,
    gap_s: int = OUTAGE_GAP_S,
    min_wind_s: int = MIN_WIND_RUN_S,
    min_rain_s: int = MIN_RAIN_RUN_S,
    station: str | None = None,
) -> DataFrame:
    """Write only each station's longest wind and rain runs to ``report_path`` and return them."""
    readings = scan_readings(spark, table_path, station=station)
    all_runs = runs.find_runs(
        readings, runs.build_run_kinds(min_wind_s, min_rain_s), gap_s
    )
    return materialize(
        runs.longest_runs(all_runs, k).drop("avg_value", "max_value"), report_path
    )
