"""Rainfall totals derived from the deltas of the stations' cumulative counters."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START
from gustline.functions.clock import HOUR_S, seconds_between
from gustline.functions.columns import explode_labelled_rows
from gustline.functions.decimals import DecimalParts, rounded_difference, rounded_range
from gustline.operators.filters import filter_readings_since
from gustline.operators.rollups import aggregate_by_hour
from gustline.operators.series import (
    order_by_time,
    latest,
    with_bounded_window_columns,
    with_running_aggregates,
)

PEAK_WINDOWS_H = (1, 6, 24)


def _select_rain_counter(
    readings: DataFrame, counter_col: str, since: date
) -> DataFrame:
    recent = filter_readings_since(readings, since).filter(
        F.col(counter_col).isNotNull()
    )
    return recent.select("station_id", "dateutc", F.col(counter_col).alias("counter"))


def rain_increments(readings: DataFrame, since: date = ANALYSIS_START) -> DataFrame:
    """Compute hourly rainfall as the sum of daily counter deltas, along with the counter's range.

    Each delta is attributed to the later reading, so no rain is lost at hour boundaries. A
    decrease is treated as a reset, and the full counter value then counts as new rain.
    """
    with_previous = with_running_aggregates(
        _select_rain_counter(readings, "dailyrainin", since),
        order_by_time(),
        {"previous": latest("counter")},
    )
    was_reset = F.col("counter") < F.col("previous")
    baseline = F.when(was_reset, 0.0).otherwise(F.coalesce("previous", "counter"))
    return aggregate_by_hour(
        with_previous.withColumn("base", baseline),
        rain_in=(DecimalParts.of("counter") - DecimalParts.of("base")).sum().rounded(3),
        n_resets=F.count_if(was_reset),
        range_rain_in=rounded_range("counter", 3),
    )


def rolling_rain_peaks(
    readings: DataFrame,
    windows_h: Sequence[int] = PEAK_WINDOWS_H,
    since: date = ANALYSIS_START,
    max_gap_s: int = HOUR_S,
) -> DataFrame:
    """Find each station's peak rainfall per rolling window size, and when it was first reached.

    Rainfall is the increase in the lifetime counter. Decreases are ignored. So are increases
    after a gap longer than ``max_gap_s``, because the time of that rainfall is unknown.
    """

    def with_rolling_totals(df: DataFrame, window: WindowSpec) -> DataFrame:
        def sum_rain_until(seconds_ago: int) -> Column:
            frame = window.rangeBetween(Window.unboundedPreceding, -seconds_ago)
            return F.coalesce(F.sum("thousandths").over(frame), F.lit(0.0))

        is_valid_increase = (F.col("counter") > F.col("previous")) & (
            F.col("step_s") <= max_gap_s
        )
        delta_thousandths = F.rint(1000 * rounded_difference("counter", "previous", 3))
        deltas = df.withColumns(
            {
                "previous": F.lag("counter").over(window),
                "step_s": seconds_between(F.lag("dateutc").over(window), "dateutc"),
            }
        ).withColumn("thousandths", F.when(is_valid_increase, delta_thousandths))
        # Spark recomputes a sliding frame for every row; subtracting running sums is O(1) per row.
        return deltas.withColumns(
            {
                f"rain_{hours}": sum_rain_until(0) - sum_rain_until(hours * HOUR_S)
                for hours in windows_h
            }
        )

    lookback_s = max(windows_h) * HOUR_S + max_gap_s
    totals = with_bounded_window_columns(
        _select_rain_counter(readings, "totalrainin", since),
        with_rolling_totals,
        back_s=lookback_s,
    )

    def find_earliest_peak(hours: int) -> Column:
        negated = -F.col(f"rain_{hours}")
        return F.min(F.struct(negated.alias("negated"), "dateutc")).alias(f"h{hours}")

    peaks = totals.groupBy("station_id").agg(*map(find_earliest_peak, windows_h))
    columns_by_window = {
        hours: {
            "rain_in": F.abs(f"h{hours}.negated") / 1000,
            "ended_utc": F.col(f"h{hours}.dateutc"),
        }
        for hours in windows_h
    }
    return peaks.select(
        "station_id", explode_labelled_rows("window_h", columns_by_window)
    )
