"""Row-level filters and condition flags for readings."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START, BREEZY_MPH, COLD_F, VALID_RANGES, WARM_F
from gustline.functions.clock import utc_midnight
from gustline.functions.columns import all_of

# A reading is complete when all of these outdoor sensor measures are non-null.
_OUTDOOR_MEASURES = ("tempf", "windspeedmph", "windgustmph")


def is_complete() -> Column:
    """Return whether temperature, wind speed and gust are all non-null."""
    return all_of(F.col(name).isNotNull() for name in _OUTDOOR_MEASURES)


def is_plausible(measure: str) -> Column:
    """Return whether a measure is within its valid sensor range, or null for a null value."""
    return F.col(measure).between(*VALID_RANGES[measure])


def null_if_implausible(measure: str) -> Column:
    """Return the measure with out-of-range values replaced by null."""
    return F.when(is_plausible(measure), F.col(measure))


def standard_conditions() -> dict[str, Column]:
    """Return the default condition flags. All except ``complete`` propagate nulls."""
    return {
        "raining": F.col("hourlyrainin") > 0,
        "windy": F.col("windspeedmph") > 0,
        "breezy": F.col("windspeedmph") >= BREEZY_MPH,
        "cold": F.col("tempf") <= COLD_F,
        "warm": F.col("tempf") >= WARM_F,
        "complete": is_complete(),
    }


def flag_conditions(
    readings: DataFrame, conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add a boolean column for each named condition, defaulting to the standard conditions."""
    return readings.withColumns(
        dict(standard_conditions() if conditions is None else conditions)
    )


def filter_readings_since(
    readings: DataFrame, since: date = ANALYSIS_START, until: date | None = None
) -> DataFrame:
    """Keep readings on or after the UTC date ``since`` and, if given, before ``until``."""
    recent = readings.filter(F.col("dateutc") >= utc_midnight(since))
    return (
        recent
        if until is None
        else recent.filter(F.col("dateutc") < utc_midnight(until))
    )


def filter_plausible_temperatures(
    readings: DataFrame, since: date = ANALYSIS_START
) -> DataFrame:
    """Keep readings on or after ``since`` whose outdoor temperature is within the valid range."""
    return filter_readings_since(readings, since).filter(is_plausible("tempf"))


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with non-null temperature, wind speed and gust."""
    return readings.filter(is_complete())
