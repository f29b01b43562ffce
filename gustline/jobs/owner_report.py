"""Single-station report for station owners, with configurable thresholds."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.defaults import (
    ANALYSIS_START,
    DEFAULT_TIMEZONE,
    DEFAULT_TOP_K,
    MIN_RAIN_RUN_S,
    MIN_WIND_RUN_S,
    OUTAGE_GAP_S,
)
from gustline.jobs.concurrency import run_concurrently
from gustline.jobs.station_report import build_summary_rows
from gustline.operators import rollups, runs, streaks
from gustline.operators.merge import reading_count
from gustline.sources.readings_table import scan_readings
from gustline.sources.results import materialize
from gustline.sources.scratch import settle

_SPELL_COLUMNS = ("station_id", "started_utc", "ended_utc", "length")


def _build_numbered_rows(sections: list[tuple[str, DataFrame]]) -> DataFrame:
    """Union the sections and number the rows by section, descending length, then start time.

    A station has at most one streak for every two hours, so the window fits in a single task.
    """
    section_dfs = (
        df.toDF(*_SPELL_COLUMNS).withColumns(
            {"section": F.lit(name), "place": F.lit(index)}
        )
        for index, (name, df) in enumerate(sections)
    )
    window = Window.partitionBy("station_id").orderBy(
        "place", F.desc("length"), "started_utc"
    )
    return reduce(DataFrame.union, section_dfs).select(
        "station_id",
        F.row_number().over(window).alias("line"),
        "section",
        *_SPELL_COLUMNS[1:],
    )


def single_station_report(
    spark: SparkSession,
    station: str,
    table_path: str,
    report_path: str,
    gap_s: int = OUTAGE_GAP_S,
    min_wind_s: int = MIN_WIND_RUN_S,
    min_rain_s: int = MIN_RAIN_RUN_S,
    k: int = DEFAULT_TOP_K,
    streak: str = "cold",
    condition: Column | str | None = None,
    since: date = ANALYSIS_START,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """List one station's longest wind and rain runs, its rain streaks and its cold streaks.

    ``length`` is in seconds for runs and in hours for streaks. The last section accepts any
    ``streak`` or ``condition`` (see ``streaks.resolve_condition``) and uses only complete readings.

    Writes three sorted tables under ``report_path``, overwriting any previous output: ``report``
    (the returned rows), ``summary`` (row count and wet, dry and rainiest days) and ``record_hours``.
    """
    conditions = streaks.resolve_condition(streak, condition)
    readings = scan_readings(spark, table_path, station=station)
    recent_readings = scan_readings(spark, table_path, since, station=station)
    all_runs = runs.find_runs(
        readings, runs.build_run_kinds(min_wind_s, min_rain_s), gap_s
    )
    longest_runs, daily, (hours, complete_hours) = run_concurrently(
        spark,
        partial(settle, runs.longest_runs(all_runs, k)),
        partial(settle, rollups.daily_rainfall(recent_readings, since, zone)),
        partial(rollups.all_and_complete_hours, recent_readings),
    )

    def build_run_section(kind: runs.RunKind) -> tuple[str, DataFrame]:
        return (
            kind.name,
            longest_runs.filter(F.col("kind") == kind.name)[
                [*_SPELL_COLUMNS[:3], "duration_s"]
            ],
        )

    streak_columns = ["station_id", "first_hour", "last_hour", "n_hours"]
    condition_streaks = streaks.find_longest_condition_streaks(
        complete_hours, conditions, k
    )
    sections = [
        *map(build_run_section, runs.RUN_KINDS),
        ("rain streak", streaks.find_rain_streaks(hours)[streak_columns]),
        (f"{streak} streak", condition_streaks[streak_columns]),
    ]
    tables = {
        "report": _build_numbered_rows(sections).orderBy("line"),
        "summary": settle(
            build_summary_rows(reading_count(readings), daily, k)
        ).orderBy("section", "position"),
        "record_hours": rollups.record_hours(hours).orderBy("hour", "record_type"),
    }
    writes = (
        partial(materialize, df, f"{report_path}/{name}") for name, df in tables.items()
    )
    return run_concurrently(spark, *writes)[0]
