"""Gap-filled hourly and daily rollups.

Hours are UTC and days are local. Periods without data get zero rain and wind; use
``availability.station_uptime`` to distinguish them from measured zeros.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START, DEFAULT_TIMEZONE, DEFAULT_TOP_K
from gustline.functions.clock import (
    from_epoch_day,
    to_epoch_hour,
    local_date,
    local_time,
    from_epoch_hour,
    utc_date,
    utc_hour,
)
from gustline.functions.decimals import rounded_mean, rounded_range
from gustline.operators.filters import is_complete, filter_readings_since
from gustline.operators.ranking import hourly_extremes, top_k
from gustline.operators.spines import Bounds, day_range, fill_gaps, hour_range
from gustline.schema import BIGINT, DOUBLE, TIMESTAMP, INT, STRING, build_schema
from gustline.sources.scratch import settle

HOURLY = build_schema(
    station_id=STRING,
    hour=TIMESTAMP,
    month=INT,
    n_readings=BIGINT,
    rain_in=DOUBLE,
    avg_wind_mph=DOUBLE,
    max_gust_mph=DOUBLE,
    min_temp_f=DOUBLE,
    max_temp_f=DOUBLE,
)

_ZERO_FILL_COLUMNS = ("n_readings", "rain_in", "avg_wind_mph", "max_gust_mph")


def build_hourly_aggregates(only: Column | None = None) -> dict[str, Column]:
    """Build the hourly aggregate expressions over readings that match the ``only`` predicate.

    ``n_readings`` counts readings with a non-null rain counter. ``rain_in`` is the range of that
    counter within the hour, so it misses rain across hour boundaries and reports the previous
    day's total when the counter resets; ``rain.rain_increments`` avoids both problems.
    """

    def masked_col(name: str) -> Column:
        return F.col(name) if only is None else F.when(only, F.col(name))

    return {
        "n_readings": F.count(masked_col("dailyrainin")),
        "rain_in": rounded_range(masked_col("dailyrainin"), 3),
        "avg_wind_mph": rounded_mean(masked_col("windspeedmph"), 3),
        "max_gust_mph": F.max(masked_col("windgustmph")),
        "min_temp_f": F.min(masked_col("tempf")),
        "max_temp_f": F.max(masked_col("tempf")),
    }


def aggregate_by_hour(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Group readings by station and UTC ``hour`` and compute the named aggregates."""
    return readings.groupBy("station_id", utc_hour("dateutc").alias("hour")).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def as_hourly(figures: DataFrame) -> DataFrame:
    """Conform hourly aggregates to the ``HOURLY`` schema, zero-filling counts, rain and wind."""
    zero_filled = {name: F.coalesce(name, F.lit(0)) for name in _ZERO_FILL_COLUMNS}
    return figures.withColumns(
        {"month": F.month(utc_date("hour")), **zero_filled}
    ).select(*HOURLY.names)


def aggregate_observed_hours(
    readings: DataFrame, since: date = ANALYSIS_START, only: Column | None = None
) -> DataFrame:
    """Aggregate by hour without gap filling. Hours whose readings all fail ``only`` are kept."""
    return as_hourly(
        aggregate_by_hour(
            filter_readings_since(readings, since), **build_hourly_aggregates(only)
        )
    )


def all_and_complete_hours(readings: DataFrame) -> list[DataFrame]:
    """Eagerly aggregate observed hours over all readings and over complete ones, in one scan."""
    variants = {
        "all": build_hourly_aggregates(),
        "complete": build_hourly_aggregates(only=is_complete()),
    }
    structs = {
        variant: F.struct(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        for variant, aggregates in variants.items()
    }
    hours = settle(aggregate_by_hour(readings, **structs))
    return [
        as_hourly(hours.select("station_id", "hour", f"{variant}.*"))
        for variant in variants
    ]


def fill_hours(occupied: DataFrame, bounds: Bounds = "padded") -> DataFrame:
    """Add a row for each missing hour in each station's spine."""
    hours = fill_gaps(
        occupied, to_epoch_hour("hour"), *hour_range(bounds, "hour", "hour")
    )
    return as_hourly(hours.withColumn("hour", from_epoch_hour("number")))


def hourly_rollup(
    readings: DataFrame, since: date = ANALYSIS_START, bounds: Bounds = "padded"
) -> DataFrame:
    """Build the gap-filled hourly rollup per station; see :func:`build_hourly_aggregates`."""
    return fill_hours(aggregate_observed_hours(readings, since), bounds)


def build_hourly_rollup_complete(
    readings: DataFrame, since: date = ANALYSIS_START, bounds: Bounds = "padded"
) -> DataFrame:
    """Return the same hours as :func:`hourly_rollup`, aggregating only complete readings."""
    return fill_hours(
        aggregate_observed_hours(readings, since, only=is_complete()), bounds
    )


def record_hours(occupied: DataFrame) -> DataFrame:
    """Compute ``hourly_extremes`` over the padded hour spine, gap-filling only once."""
    occupied = settle(occupied)
    # Every padded spine ends with an empty hour, so its zeros count toward the extremes.
    clamped = {name: F.greatest(name, F.lit(0)) for name in _ZERO_FILL_COLUMNS}
    return hourly_extremes(fill_hours(occupied), occupied.withColumns(clamped))


def with_local_hour(hourly: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Add ``hour_local`` to an hourly table. Two UTC hours share a value when DST ends."""
    other_columns = [name for name in hourly.columns if name != "station_id"]
    return hourly.select(
        "station_id", local_time("hour", zone).alias("hour_local"), *other_columns
    )


def format_hourly_listing(hourly: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Add local time and sort by station and UTC hour, for display or export."""
    return with_local_hour(hourly, zone).orderBy("station_id", "hour")


def daily_rainfall(
    readings: DataFrame,
    since: date = ANALYSIS_START,
    zone: str = DEFAULT_TIMEZONE,
    bounds: Bounds = "padded",
) -> DataFrame:
    """Compute gap-filled daily rainfall per station as the maximum of its daily counter.

    The padded spine starts on a UTC date, so it can miss a station's first local evening.
    """
    observed_days = (
        filter_readings_since(readings, since)
        .groupBy("station_id", local_date("dateutc", zone).alias("day"))
        .agg(
            F.max("dailyrainin").alias("rain_in"),
            F.min("dateutc").alias("first"),
            F.max("dateutc").alias("last"),
        )
    )
    day = from_epoch_day("number")
    return fill_gaps(
        observed_days, F.unix_date("day"), *day_range(bounds, zone)
    ).select(
        "station_id",
        F.month(day).alias("month"),
        day.alias("day"),
        F.coalesce("rain_in", F.lit(0.0)).alias("rain_in"),
    )


def count_wet_dry_days(daily: DataFrame) -> DataFrame:
    """Count wet, dry and total days per station and calendar month, across all years."""
    return daily.groupBy("station_id", "month").agg(
        F.count_if(F.col("rain_in") > 0).alias("wet_days"),
        F.count_if(F.col("rain_in") == 0).alias("dry_days"),
        F.count("*").alias("total_days"),
    )


def rainiest_days(daily: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each station's ``k`` rainiest days, earliest first on ties. May include dry days."""
    return top_k(
        daily.select("station_id", "day", "rain_in"), [F.desc("rain_in"), "day"], k
    )
