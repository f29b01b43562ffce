"""Daily, monthly and regional climate aggregates, using each station's local time zone."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START, COLD_F
from gustline.functions.clock import (
    from_epoch_day,
    to_epoch_day,
    local_date,
    bucket_index,
)
from gustline.operators.filters import null_if_implausible, filter_readings_since
from gustline.operators.register import with_region, with_zone
from gustline.operators.spines import fill_gaps

# Since this date, local midnight in every time zone has fallen on a UTC quarter hour.
_QUARTER_HOURS_SINCE = date(2012, 1, 1)
_QUARTER_HOUR_S = 900


def aggregate_by_local_day(
    readings: DataFrame, stations: DataFrame, since: date = ANALYSIS_START
) -> DataFrame:
    """Return one row of aggregates per station and local ``day`` with at least one reading.

    Readings are pre-aggregated to quarter hours, so only those buckets are joined with the station
    register and converted to local time. Aggregates that the caller does not select are pruned.
    """
    epoch_s = F.unix_seconds("dateutc")
    gust = F.col("windgustmph")
    gust_sort_key = F.struct(gust.alias("mph"), (-epoch_s).alias("negated_second"))
    # Output column -> (partial aggregate over readings, function that merges the buckets).
    aggregates = {
        "n_readings": (F.count("*"), F.sum),
        "last_utc": (F.max("dateutc"), F.max),
        "min_temp_f": (F.min("tempf"), F.min),
        "max_temp_f": (F.max("tempf"), F.max),
        "plausible_low_f": (F.min(null_if_implausible("tempf")), F.min),
        "plausible_high_f": (F.max(null_if_implausible("tempf")), F.max),
        "temp_sum": (F.sum("tempf"), F.sum),
        "temp_count": (F.count("tempf"), F.sum),
        "wind_sum": (F.sum("windspeedmph"), F.sum),
        "wind_count": (F.count("windspeedmph"), F.sum),
        "peak_gust": (F.max(F.when(gust.isNotNull(), gust_sort_key)), F.max),
        "rain_in": (F.max("dailyrainin"), F.max),
        "rain_count": (F.count("dailyrainin"), F.sum),
    }
    bucket_s = _QUARTER_HOUR_S if since >= _QUARTER_HOURS_SINCE else 1
    buckets = (
        filter_readings_since(readings, since)
        .groupBy(
            "station_id",
            F.timestamp_seconds(bucket_index(epoch_s, bucket_s) * bucket_s).alias(
                "slot"
            ),
        )
        .agg(*(partial.alias(name) for name, (partial, _) in aggregates.items()))
    )
    return (
        with_zone(buckets, stations, to_epoch_day("slot"))
        .groupBy("station_id", local_date("slot", F.col("zone")).alias("day"))
        .agg(*(merge(name).alias(name) for name, (_, merge) in aggregates.items()))
    )


def daily_summary(days: DataFrame) -> DataFrame:
    """Summarise temperature, wind, peak gust and rain from :func:`aggregate_by_local_day`.

    Implausible values are not filtered out.
    """
    return days.select(
        "station_id",
        "day",
        "n_readings",
        "min_temp_f",
        "max_temp_f",
        F.try_divide("temp_sum", "temp_count").alias("avg_temp_f"),
        F.try_divide("wind_sum", "wind_count").alias("avg_wind_mph"),
        F.col("peak_gust.mph").alias("max_gust_mph"),
        F.timestamp_seconds(-F.col("peak_gust.negated_second")).alias("gust_at"),
        "rain_in",
    )


def daily_rainfall_own_zone(days: DataFrame) -> DataFrame:
    """Return rainfall from each station's first to last local day; gaps have ``n_values`` of 0."""
    epoch_day = F.unix_date("day")
    return fill_gaps(days, epoch_day, first=epoch_day, last=epoch_day).select(
        "station_id",
        from_epoch_day("number").alias("day"),
        F.coalesce("rain_count", F.lit(0)).alias("n_values"),
        F.coalesce("rain_in", F.lit(0.0)).alias("rain_in"),
    )


def monthly_summary(days: DataFrame, cold_threshold_f: float = COLD_F) -> DataFrame:
    """Aggregate climate metrics per station and calendar month, ignoring implausible temperatures."""
    return days.groupBy("station_id", F.trunc("day", "month").alias("month_start")).agg(
        F.count("*").alias("n_days"),
        F.count_if(F.col("rain_in") > 0).alias("wet_days"),
        F.count_if(F.col("plausible_low_f") <= cold_threshold_f).alias("cold_days"),
        F.sum("rain_in").alias("rain_in"),
        F.avg("plausible_low_f").alias("avg_low_f"),
        F.avg("plausible_high_f").alias("avg_high_f"),
    )


def regional_rainfall(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate daily rainfall per region, including the exact median and the wettest station.

    The median is computed from a histogram of distinct amounts. Gauges report in thousandths of an
    inch, so its cardinality stays low regardless of how many stations a region has.
    """
    rainfall = days.select("station_id", "day", "rain_in").filter(
        F.col("rain_in").isNotNull()
    )
    histogram = (
        with_region(rainfall, stations, F.year("day"))
        .groupBy("region", "day", "rain_in")
        .agg(F.count("*").alias("n"), F.min("station_id").alias("station_id"))
    )
    running_window = Window.partitionBy("region", "day").orderBy("rain_in")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("n").over(running_window),
            "n_all": F.sum("n").over(full_window),
        }
    )
    rain = F.col("rain_in")
    twice_cumulative_count = 2 * F.col("reached")
    lower_median = F.min(F.when(twice_cumulative_count >= F.col("n_all"), rain))
    upper_median = F.min(F.when(twice_cumulative_count > F.col("n_all"), rain))
    return cumulative_counts.groupBy("region", "day").agg(
        F.sum("n").alias("n_stations"),
        F.sum(F.when(rain > 0, F.col("n")).otherwise(0)).alias("wet_stations"),
        ((lower_median + upper_median) / 2).alias("median_rain_in"),
        F.max(rain).alias("max_rain_in"),
        F.max_by("station_id", rain).alias("wettest_station"),
    )
