"""A gap-filled hourly table, refreshed incrementally from the readings table.

It is partitioned by month and sharded like the readings. A small metadata table inside it stores
each station's first and last hour, so a refresh does not have to scan the history to find them.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START
from gustline.functions.clock import to_epoch_hour, from_epoch_hour, utc_hour
from gustline.functions.columns import explode_labelled_rows
from gustline.operators.filters import filter_readings_since
from gustline.operators.rollups import (
    HOURLY,
    as_hourly,
    fill_hours,
    aggregate_observed_hours,
)
from gustline.operators.spines import get_station_bounds, hour_range
from gustline.operators.spreading import explode_range, likely_in
from gustline.schema import TIMESTAMP, STRING, build_schema
from gustline.sources.dated_table import DatePartitionedTable, partition_by_utc_month
from gustline.sources.inputs import read_files
from gustline.sources.readings_table import ReadingsTable, scan_readings
from gustline.sources.results import materialize
from gustline.sources.scratch import settle
from gustline.sources.task_sizes import bounded_tasks

_HOUR_KEY = ["station_id", "hour"]
_ENDS = build_schema(station_id=STRING, hour=TIMESTAMP)
_CURRENT = "current"


def _get_hourly_table(readings: ReadingsTable, path: str) -> DatePartitionedTable:
    layout = partition_by_utc_month("hour", readings.layout.shards)
    return DatePartitionedTable(readings.spark, path, HOURLY, _HOUR_KEY, layout)


def _compute_hour_bounds(hours: DataFrame) -> DataFrame:
    boundary_hour = F.explode(F.array("first", "last")).alias("hour")
    return get_station_bounds(hours, "hour").select("station_id", boundary_hour)


def _get_calendar_bounds(hourly: DatePartitionedTable) -> DataFrame:
    """Return each station's first and last ``hour``, recomputed after an interrupted write."""
    state_file = hourly.beside_notes("ends_state")
    if state_file.exists() and state_file.read_text() == _CURRENT:
        return read_files(hourly.spark, hourly.beside_notes("ends").path, _ENDS)
    return _compute_hour_bounds(hourly.read())


@contextmanager
def _update_bounds_on_success(
    hourly: DatePartitionedTable, ends: DataFrame, hours: DataFrame
) -> Iterator[None]:
    """Save the new calendar bounds if the ``with`` block writes ``hours`` successfully."""
    hourly.recover()
    state_file = hourly.beside_notes("ends_state")
    new_bounds = settle(_compute_hour_bounds(ends.union(hours[_HOUR_KEY])))
    state_file.write_note("")
    yield
    materialize(new_bounds, hourly.beside_notes("ends").path)
    state_file.write_note(_CURRENT)


def build_hourly_table(
    spark: SparkSession, table_path: str, hourly_path: str, since: date = ANALYSIS_START
) -> DataFrame:
    """Fully rebuild the hourly table from the readings table and return it."""
    readings = scan_readings(spark, table_path, since)
    hourly = _get_hourly_table(ReadingsTable(spark, table_path), hourly_path)
    with bounded_tasks(spark, n_rows=readings.count()):
        hours = fill_hours(settle(aggregate_observed_hours(readings, since)))
        with _update_bounds_on_success(hourly, _get_calendar_bounds(hourly), hours):
            hourly.overwrite(hours)
    return hourly.read()


def _get_calendar_extension_hours(
    stored_hours: DataFrame, affected_hours: DataFrame
) -> DataFrame:
    """Return the hours to add at either end of each station's calendar to cover the affected hours."""
    old_bounds = get_station_bounds(stored_hours, "hour").select(
        "station_id",
        to_epoch_hour("first").alias("old_first"),
        to_epoch_hour("last").alias("old_last"),
    )
    first, last = hour_range()
    extensions = {
        "before": {"from": first, "through": F.coalesce(F.col("old_first") - 1, last)},
        "after": {"from": F.col("old_last") + 1, "through": last},
    }
    ranges = (
        get_station_bounds(affected_hours, "hour")
        .join(old_bounds, "station_id", "left")
        .select("station_id", explode_labelled_rows("end", extensions))
    )
    epoch_hours = explode_range(ranges, "number", F.col("from"), F.col("through"))
    return epoch_hours.select("station_id", from_epoch_hour("number").alias("hour"))


def refresh_hourly_table(
    spark: SparkSession,
    reports_path: str,
    table_path: str,
    hourly_path: str,
    since: date = ANALYSIS_START,
) -> DataFrame:
    """Merge typed reports into the readings table, then update and return the hourly table.

    Only hours with an incoming report are recomputed, and empty hours are added where a station's
    calendar was extended. Both are derived from the reports and the current hourly table, so an
    interrupted refresh can be completed by rerunning it.
    """
    readings = ReadingsTable(spark, table_path).create_if_absent()
    incoming = read_files(spark, reports_path, readings.schema)
    partitions = readings.merge(incoming)

    affected_hours = filter_readings_since(incoming, since).withColumn(
        "hour", utc_hour("dateutc")
    )
    hourly = _get_hourly_table(readings, hourly_path)
    bounds = _get_calendar_bounds(hourly)
    station_hour = ("station_id", to_epoch_hour("dateutc"))
    with bounded_tasks(spark, n_rows=incoming.count()):
        changes = settle(
            aggregate_observed_hours(
                likely_in(readings.read(partitions), incoming, *station_hour), since
            )
            .join(affected_hours.select(*_HOUR_KEY).distinct(), _HOUR_KEY, "semi")
            .join(
                _get_calendar_extension_hours(bounds, affected_hours), _HOUR_KEY, "full"
            )
            .transform(as_hourly)
        )
    with _update_bounds_on_success(hourly, bounds, changes):
        hourly.upsert(changes)
    return hourly.read()
