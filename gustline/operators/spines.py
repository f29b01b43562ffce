"""Day and hour spines that provide a row for every period, including those without readings.

``bounds="padded"`` gives the spine used by the standard reports, which starts at midnight of a
station's first UTC date and ends one period after its last reading. ``bounds="observed"`` runs from
the first period with readings to the last.
"""

from datetime import date
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START, DEFAULT_TIMEZONE
from gustline.functions.clock import (
    from_epoch_day,
    to_epoch_day,
    to_epoch_hour,
    local_date,
    from_epoch_hour,
    utc_date,
    utc_hour,
)
from gustline.operators.filters import filter_complete_readings, filter_readings_since
from gustline.operators.series import PERIODS_PER_BLOCK, with_adjacent_positions
from gustline.operators.spreading import explode_range

Bounds = Literal["padded", "observed"]


def get_station_bounds(df: DataFrame, column: str) -> DataFrame:
    """Return a column's minimum (``first``) and maximum (``last``) per station."""
    return df.groupBy("station_id").agg(
        F.min(column).alias("first"), F.max(column).alias("last")
    )


def _is_padded(bounds: Bounds) -> bool:
    if bounds not in get_args(Bounds):
        raise ValueError(f"bounds must be one of {get_args(Bounds)}, not {bounds!r}")
    return bounds == "padded"


def day_range(
    bounds: Bounds = "padded", zone: str = DEFAULT_TIMEZONE
) -> tuple[Column, Column]:
    """Return a spine's inclusive epoch-day bounds from the ``first`` and ``last`` timestamps."""
    if _is_padded(bounds):
        return to_epoch_day("first"), to_epoch_day("last") + 1
    return F.unix_date(local_date("first", zone)), F.unix_date(local_date("last", zone))


def hour_range(
    bounds: Bounds = "padded", first: str = "first", last: str = "last"
) -> tuple[Column, Column]:
    """Return a spine's inclusive epoch-hour bounds from the ``first`` and ``last`` timestamps."""
    if _is_padded(bounds):
        return 24 * to_epoch_day(first), to_epoch_hour(last) + 1
    return to_epoch_hour(first), to_epoch_hour(last)


def fill_gaps(
    observed: DataFrame, period_index: Column, first: Column, last: Column
) -> DataFrame:
    """Return one row per station and period ``number``, with null values for missing periods.

    The spine runs from ``first``, evaluated on the station's first row, through ``last``, evaluated
    on its last row. Each row is exploded to cover the missing periods after it, which avoids the
    second scan and the join that a separate spine would need.
    """
    source_index = F.col("_own")
    with_adjacent = with_adjacent_positions(
        observed.withColumn("_own", period_index), "_own", PERIODS_PER_BLOCK
    )
    expanded = explode_range(
        with_adjacent,
        "number",
        F.when(F.col("prior").isNull(), first).otherwise(source_index),
        F.coalesce(F.col("next") - 1, last),
    )
    value_columns = (name for name in observed.columns if name != "station_id")
    masked_columns = (
        F.when(F.col("number") == source_index, F.col(name)).alias(name)
        for name in value_columns
    )
    return expanded.select("station_id", "number", *masked_columns)


def build_day_spine(
    readings: DataFrame,
    since: date = ANALYSIS_START,
    until: date | None = None,
    bounds: Bounds = "padded",
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Build a day spine per station. ``until`` stops bad future timestamps from extending it."""
    station_bounds = get_station_bounds(
        filter_readings_since(readings, since, until), "dateutc"
    )
    day = from_epoch_day("number")
    return explode_range(station_bounds, "number", *day_range(bounds, zone)).select(
        "station_id", F.month(day).alias("month"), day.alias("day")
    )


def build_hour_spine(
    readings: DataFrame,
    since: date = ANALYSIS_START,
    until: date | None = None,
    bounds: Bounds = "padded",
) -> DataFrame:
    """Build a UTC hour spine per station."""
    station_bounds = get_station_bounds(
        filter_readings_since(readings, since, until), "dateutc"
    )
    hour = from_epoch_hour("number")
    return explode_range(station_bounds, "number", *hour_range(bounds)).select(
        "station_id", hour.alias("hour"), F.month(utc_date(hour)).alias("month")
    )


def join_days(
    spine: DataFrame, readings: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Left-join the spine to readings on station and local day; empty days get one row of nulls.

    Intended for row-level processing. For daily summaries, aggregate first and join the result.
    """
    with_day = readings.withColumn("day", local_date("dateutc", zone))
    return spine.join(with_day, ["station_id", "day"], "left")


def join_hours(spine: DataFrame, readings: DataFrame) -> DataFrame:
    """Left-join the spine to readings on station and UTC hour; empty hours get one row of nulls."""
    with_hour = readings.withColumn("hour", utc_hour("dateutc"))
    return spine.join(with_hour, ["station_id", "hour"], "left")


def join_hours_complete(spine: DataFrame, readings: DataFrame) -> DataFrame:
    """Like :func:`join_hours`, but treat hours with only incomplete readings as empty."""
    return join_hours(spine, filter_complete_readings(readings))
