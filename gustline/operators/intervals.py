"""Time range joins that Spark would otherwise run as nested loops within each station."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.defaults import DEFAULT_END_DATE
from gustline.functions.clock import to_epoch_day, utc_midnight
from gustline.operators.series import (
    STATION_KEY,
    SeriesOrder,
    latest,
    with_running_aggregates,
)
from gustline.operators.spreading import salted_join


def close_intervals(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    default_end: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Add ``end_col`` as the station's next ``start_col``, or ``default_end`` if there is none."""
    newest_first = SeriesOrder(-F.unix_seconds(start_col), tiers=1)
    closed = with_running_aggregates(
        intervals, newest_first, {end_col: latest(start_col)}
    )
    return closed.withColumn(end_col, F.coalesce(end_col, utc_midnight(default_end)))


def interval_join(
    points: DataFrame, intervals: DataFrame, time_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Add the bounds of each point's station interval, where ``start_col <= time_col < end_col``.

    A station's intervals must not overlap. Both inputs are unioned into one timeline and the
    latest bounds are forward-filled, which avoids a join. Unmatched points are dropped.
    """
    interval_rows = intervals.select(
        "station_id", F.col(start_col).alias("_start"), F.col(end_col).alias("_end")
    )
    timeline = points.unionByName(interval_rows, allowMissingColumns=True)
    # Sort an interval start before any point in the same second.
    sort_key = F.coalesce(
        2 * F.unix_seconds("_start"), 2 * F.unix_seconds(time_col) + 1
    )
    bounds = {start_col: latest("_start"), end_col: latest("_end")}
    return (
        with_running_aggregates(timeline, SeriesOrder(sort_key, tiers=1), bounds)
        .filter(F.col(time_col) < F.col(end_col))
        .select(*points.columns, start_col, end_col)
    )


def overlap_join(
    spells: DataFrame,
    other_spells: DataFrame,
    keys: Sequence[str] = STATION_KEY,
    spread: Column | None = None,
) -> DataFrame:
    """Join spells that have equal keys and overlapping time ranges, with inclusive bounds.

    Both inputs have ``started_utc`` and ``ended_utc``; those of ``other_spells`` are renamed to
    ``other_started_utc`` and ``other_ended_utc``. The join is binned by UTC day, and each pair is
    emitted only on the day its overlap starts, to avoid duplicates. Pass ``spread`` to salt the
    join when a key can have very many ``spells`` in one day.
    """
    covered_days = F.explode(
        F.sequence(to_epoch_day("started_utc"), to_epoch_day("ended_utc"))
    )
    right = other_spells.withColumn("_day", covered_days).withColumnsRenamed(
        {"started_utc": "other_started_utc", "ended_utc": "other_ended_utc"}
    )
    overlap_start = F.greatest("started_utc", "other_started_utc")
    overlap_end = F.least("ended_utc", "other_ended_utc")
    left = spells.withColumn("_day", covered_days)
    join_keys = [*keys, "_day"]
    joined = (
        left.join(right, join_keys)
        if spread is None
        else salted_join(left, right, spread, keys=join_keys)
    )
    return joined.filter(
        (overlap_start <= overlap_end) & (F.col("_day") == to_epoch_day(overlap_start))
    ).drop("_day")
