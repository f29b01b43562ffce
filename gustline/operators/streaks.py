"""Streak detection: find consecutive hours or days that meet a condition."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.defaults import (
    ANALYSIS_START,
    BREEZY_MPH,
    COLD_F,
    DEFAULT_TIMEZONE,
    DEFAULT_TOP_K,
    WARM_F,
)
from gustline.functions.clock import (
    from_epoch_day,
    to_epoch_day,
    to_epoch_hour,
    local_date,
    from_epoch_hour,
)
from gustline.functions.columns import indicator, explode_labelled_rows
from gustline.functions.decimals import rounded_mean
from gustline.operators.filters import filter_readings_since
from gustline.operators.ranking import top_k
from gustline.operators.series import (
    PERIODS_PER_BLOCK,
    SeriesOrder,
    with_running_aggregates,
    lowest,
    total,
)
from gustline.operators.stretches import StretchRule, at, length

# Maps each streak label to a predicate on the hourly table.
Conditions = Mapping[str, Column]


def warm(at_least: float = WARM_F) -> dict[str, Column]:
    """Return a labelled condition for hours with a maximum temperature >= ``at_least``."""
    return {f"tempf >= {at_least:g}": F.col("max_temp_f") >= at_least}


def cold(at_most: float = COLD_F) -> dict[str, Column]:
    """Return a labelled condition for hours with a minimum temperature <= ``at_most``."""
    return {f"tempf <= {at_most:g}": F.col("min_temp_f") <= at_most}


def breezy(at_least: float = BREEZY_MPH) -> dict[str, Column]:
    """Return a labelled condition for hours with a mean wind speed >= ``at_least``."""
    return {f"Wind speed >= {at_least:g}": F.col("avg_wind_mph") >= at_least}


def windy() -> dict[str, Column]:
    """Return a labelled condition for hours with a mean wind speed above zero."""
    return {"windy": F.col("avg_wind_mph") > 0}


STANDARD_CONDITIONS = {"warm": warm, "cold": cold, "breezy": breezy, "windy": windy}


def resolve_condition(
    name: str, condition: Column | str | None = None
) -> dict[str, Column]:
    """One of the ``STANDARD_CONDITIONS``, or any other, such as ``"min_temp_f <= 32"``."""
    if condition is not None:
        return {name: F.expr(condition) if isinstance(condition, str) else condition}
    if name not in STANDARD_CONDITIONS:
        raise ValueError(
            f"{name!r} is none of {list(STANDARD_CONDITIONS)}, so it needs a condition"
        )
    return STANDARD_CONDITIONS[name]()


def _find_consecutive_periods(
    periods: DataFrame,
    period_index: Column,
    conditions: Conditions,
    **aggregates: Callable[[str], Column],
) -> DataFrame:
    """Group consecutive periods into streaks for each labelled condition."""
    flags_by_label = {
        label: {"_met": condition} for label, condition in conditions.items()
    }
    spans = (
        periods.withColumns(at(period_index))
        .select(
            "station_id",
            "start",
            "end",
            *aggregates,
            explode_labelled_rows("label", flags_by_label),
        )
        .filter("_met")
    )
    rule = StretchRule(
        gap=2, keys=("station_id", "label"), totals=aggregates, block=PERIODS_PER_BLOCK
    )
    return rule.stretches(spans)


def find_condition_streaks(hourly: DataFrame, conditions: Conditions) -> DataFrame:
    """Find streaks for all conditions in one pass, with minimum mean wind and temperature range.

    A missing hour ends a streak, so ``hourly`` only needs to be gap-filled if a condition
    can be true for an hour with no readings.
    """
    streaks = _find_consecutive_periods(
        hourly,
        to_epoch_hour("hour"),
        conditions,
        avg_wind_mph=F.min,
        min_temp_f=F.min,
        max_temp_f=F.max,
    )
    return streaks.select(
        "station_id",
        "label",
        from_epoch_hour("start").alias("first_hour"),
        from_epoch_hour("end").alias("last_hour"),
        (length() + 1).alias("n_hours"),
        F.col("avg_wind_mph").alias("min_avg_wind_mph"),
        "min_temp_f",
        "max_temp_f",
    )


def warm_streaks(hourly: DataFrame, at_least: float = WARM_F) -> DataFrame:
    """Find streaks of hours with a maximum temperature >= ``at_least``."""
    return find_condition_streaks(hourly, warm(at_least))


def find_cold_streaks(hourly: DataFrame, at_most: float = COLD_F) -> DataFrame:
    """Find streaks of hours with a minimum temperature <= ``at_most``."""
    return find_condition_streaks(hourly, cold(at_most))


def find_breezy_streaks(hourly: DataFrame, at_least: float = BREEZY_MPH) -> DataFrame:
    """Find streaks of hours with a mean wind speed >= ``at_least``."""
    return find_condition_streaks(hourly, breezy(at_least))


def find_windy_streaks(hourly: DataFrame) -> DataFrame:
    """Find streaks of hours with a mean wind speed above zero."""
    return find_condition_streaks(hourly, windy())


def find_longest_condition_streaks(
    hourly: DataFrame, conditions: Conditions, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` longest streaks per station and condition, earliest first on ties."""
    streaks = find_condition_streaks(hourly, conditions)
    return top_k(streaks, [F.desc("n_hours"), "first_hour"], k, ("station_id", "label"))


def _order_by_hour() -> SeriesOrder:
    """Order hours by epoch minute so that each block covers about six weeks."""
    return SeriesOrder(60 * to_epoch_hour("hour"), tiers=1)


def label_islands(hourly: DataFrame, condition: Column) -> DataFrame:
    """Add ``condition`` as ``flag``, and an ``island_id`` for consecutive hours with the same flag.

    The ID is the count of the station's preceding hours with a different flag, treating null as a
    third value. It only identifies an island together with ``flag``. ``hourly`` must have no gaps.
    """
    flag = F.col("flag")
    flag_values = {"_not_true": True, "_not_false": False, "_not_null": None}
    mismatch_counts = {
        name: total(indicator(~flag.eqNullSafe(value)))
        for name, value in flag_values.items()
    }
    candidate_ids = [
        F.when(flag.eqNullSafe(value), F.col(name))
        for name, value in flag_values.items()
    ]
    with_counts = with_running_aggregates(
        hourly.withColumn("flag", condition), _order_by_hour(), mismatch_counts
    )
    return with_counts.withColumn(
        "island_id", F.coalesce(*candidate_ids, F.lit(0))
    ).drop(*mismatch_counts)


def find_rain_streaks(hourly: DataFrame) -> DataFrame:
    """Find streaks of hours with rain.

    ``island_id`` counts the hours without rain before the streak, from midnight of the station's
    first date. It is derived from timestamps, so ``hourly`` does not need to be gap-filled.
    """
    is_rainy = F.col("rain_in") > 0
    with_counts = with_running_aggregates(
        hourly.select("station_id", "hour", "rain_in"),
        _order_by_hour(),
        {"_origin": lowest("hour"), "_rainy_hours": total(indicator(is_rainy))},
    )
    elapsed_hours = to_epoch_hour("hour") - 24 * to_epoch_day(
        F.coalesce("_origin", "hour")
    )
    return (
        with_counts.filter(is_rainy)
        .withColumn("island_id", elapsed_hours - F.coalesce("_rainy_hours", F.lit(0)))
        .groupBy("station_id", "island_id")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.min("rain_in").alias("min_rain_in"),
            F.count("*").alias("n_hours"),
        )
        .select(
            "station_id",
            "first_hour",
            "last_hour",
            "min_rain_in",
            "n_hours",
            "island_id",
        )
    )


def longest_rain_streaks(hourly: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` longest streaks of rainy hours per station, earliest first on ties."""
    return top_k(find_rain_streaks(hourly), [F.desc("n_hours"), "first_hour"], k)


def day_streaks(
    readings: DataFrame, since: date = ANALYSIS_START, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Find streaks of rainy, dry, windy and cold local days.

    A day with no value for the relevant measure ends the streak.
    """
    daily = (
        filter_readings_since(readings, since)
        .groupBy("station_id", local_date("dateutc", zone).alias("day"))
        .agg(
            F.max("dailyrainin").alias("rain_in"),
            rounded_mean("windspeedmph", 3).alias("avg_wind_mph"),
            F.min("tempf").alias("min_temp_f"),
        )
    )
    conditions = {
        "rainy": F.col("rain_in") > 0,
        "dry": F.col("rain_in") == 0,
        "windy": F.col("avg_wind_mph") >= BREEZY_MPH,
        "cold": F.col("min_temp_f") <= COLD_F,
    }
    return _find_consecutive_periods(
        daily, F.unix_date("day").cast("long"), conditions
    ).select(
        "station_id",
        "label",
        from_epoch_day("start").alias("first_day"),
        from_epoch_day("end").alias("last_day"),
        (length() + 1).alias("n_days"),
    )
