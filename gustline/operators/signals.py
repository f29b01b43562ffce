"""Time series and distributions derived from individual sensors: pressure, temperature and wind."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.defaults import OUTAGE_GAP_S
from gustline.functions.clock import HOUR_S, seconds_between, bucket_index
from gustline.functions.decimals import rounded_difference
from gustline.operators.filters import is_plausible
from gustline.operators.series import with_bounded_window_columns

CALM_SECTOR = -1


def pressure_tendency(
    readings: DataFrame, period_s: int = 3 * HOUR_S, tolerance_s: int = 1800
) -> DataFrame:
    """Compute the change in relative pressure over a period for each plausible pressure reading.

    The baseline is the latest reading at least ``period_s`` older. If it is more than
    ``period_s + tolerance_s`` older, ``earlier_utc`` and ``change_inhg`` are null.
    """

    def with_baseline(df: DataFrame, window: WindowSpec) -> DataFrame:
        baseline_frame = window.rangeBetween(Window.unboundedPreceding, -period_s)
        return df.withColumns(
            {
                "earlier_utc": F.last("dateutc").over(baseline_frame),
                "earlier_inhg": F.last("baromrelin").over(baseline_frame),
            }
        )

    lookback_s = period_s + tolerance_s
    pressures = readings.filter(is_plausible("baromrelin"))
    in_lookback = seconds_between("earlier_utc", "dateutc") <= lookback_s
    return with_bounded_window_columns(
        pressures, with_baseline, back_s=lookback_s
    ).select(
        "station_id",
        "dateutc",
        F.when(in_lookback, F.col("earlier_utc")).alias("earlier_utc"),
        F.when(in_lookback, rounded_difference("baromrelin", "earlier_inhg", 3)).alias(
            "change_inhg"
        ),
    )


def resample_temperature(
    readings: DataFrame, step_s: int = 300, gap_s: int = OUTAGE_GAP_S
) -> DataFrame:
    """Resample temperature to a regular grid, interpolating linearly but never across an outage."""
    current_s = F.unix_seconds("dateutc")
    previous_s = F.col("previous_second")

    def with_previous(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "previous_second": F.unix_seconds(F.lag("dateutc").over(window)),
                "previous_f": F.lag("tempf").over(window),
            }
        )

    pairs = with_bounded_window_columns(
        readings.filter(F.col("tempf").isNotNull()), with_previous, back_s=gap_s
    )
    # Emit the grid points in (previous, current]; after an outage, only an exact timestamp match.
    exclusive_start_s = F.when(current_s - previous_s < gap_s, previous_s).otherwise(
        current_s - 1
    )
    first_step = bucket_index(exclusive_start_s, step_s) + 1
    last_step = bucket_index(current_s, step_s)

    grid_s = F.col("step") * step_s
    is_interpolated = grid_s != current_s
    weight = F.try_divide(grid_s - previous_s, current_s - previous_s)
    interpolated_temp = (
        F.col("previous_f") + (F.col("tempf") - F.col("previous_f")) * weight
    )
    return (
        pairs.filter(first_step <= last_step)
        .withColumn("step", F.explode(F.sequence(first_step, last_step)))
        .select(
            "station_id",
            F.timestamp_seconds(grid_s).alias("grid_utc"),
            F.when(is_interpolated, interpolated_temp)
            .otherwise(F.col("tempf"))
            .alias("tempf"),
            is_interpolated.alias("interpolated"),
        )
    )


def wind_rose(readings: DataFrame, n_sectors: int = 16) -> DataFrame:
    """Compute wind frequency and mean speed per station and sector; 0 is north, -1 is calm."""
    speed = F.col("windspeedmph")
    nearest_sector = (
        F.floor(F.col("winddir") / (360 / n_sectors) + 0.5).cast("int") % n_sectors
    )
    sector = F.when(speed == 0, CALM_SECTOR).when(
        (speed > 0) & is_plausible("winddir"), nearest_sector
    )
    sector_stats = (
        readings.withColumn("sector", sector)
        .filter(F.col("sector").isNotNull())
        .groupBy("station_id", "sector")
        .agg(F.count("*").alias("n_readings"), F.avg(speed).alias("avg_wind_mph"))
    )
    share = F.col("n_readings") / F.sum("n_readings").over(
        Window.partitionBy("station_id")
    )
    return sector_stats.select(
        "station_id", "sector", "n_readings", share.alias("share"), "avg_wind_mph"
    )
