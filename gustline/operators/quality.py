"""Data quality checks on readings, based on fixed limits and each station's own history."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gustline.defaults import OUTAGE_GAP_S, VALID_RANGES
from gustline.functions.clock import HOUR_S, to_epoch_day, seconds_between
from gustline.functions.columns import any_of, explode_labelled_rows
from gustline.functions.decimals import exceeds_by
from gustline.operators.filters import is_plausible, null_if_implausible
from gustline.operators.series import (
    order_by_time,
    latest,
    with_bounded_window_columns,
    with_running_aggregates,
)
from gustline.operators.spreading import deal
from gustline.operators.stretches import StretchRule, at, length
from gustline.schema import READING_KEY

SPIKE_THRESHOLD_F = 20.0
STUCK_THRESHOLD_S = 2 * HOUR_S


def _as_faults(df: DataFrame, field: str, fault: str) -> DataFrame:
    return df.select(
        *READING_KEY,
        F.lit(field).alias("field"),
        F.lit(fault).alias("fault"),
        F.col(field).alias("value"),
    )


def detect_range_faults(readings: DataFrame) -> DataFrame:
    """Detect values outside the valid sensor ranges."""
    checks = {
        name: {"value": F.col(name).cast("double"), "failed": ~is_plausible(name)}
        for name in VALID_RANGES
    }
    return (
        readings.filter(any_of(check["failed"] for check in checks.values()))
        .select(*READING_KEY, explode_labelled_rows("field", checks))
        .filter("failed")
        .select(*READING_KEY, "field", F.lit("range").alias("fault"), "value")
    )


def detect_temperature_spikes(
    readings: DataFrame,
    threshold_f: float = SPIKE_THRESHOLD_F,
    gap_s: int = OUTAGE_GAP_S,
) -> DataFrame:
    """Detect in-range temperatures over ``threshold_f`` above or below both adjacent readings."""

    def with_adjacent_temps(df: DataFrame, window: WindowSpec) -> DataFrame:
        def get_adjacent_temp(offset: int) -> Column:
            elapsed_s = F.abs(
                seconds_between(F.lag("dateutc", offset).over(window), "dateutc")
            )
            return F.when(elapsed_s < gap_s, F.lag("tempf", offset).over(window))

        return df.withColumns(
            {"before": get_adjacent_temp(1), "after": get_adjacent_temp(-1)}
        )

    is_peak = exceeds_by("tempf", "before", threshold_f) & exceeds_by(
        "tempf", "after", threshold_f
    )
    is_dip = exceeds_by("before", "tempf", threshold_f) & exceeds_by(
        "after", "tempf", threshold_f
    )
    in_range = readings.filter(is_plausible("tempf"))
    spikes = with_bounded_window_columns(
        in_range, with_adjacent_temps, back_s=gap_s, ahead_s=gap_s
    ).filter(is_peak | is_dip)
    return _as_faults(spikes, "tempf", "spike")


def detect_counter_drops(readings: DataFrame) -> DataFrame:
    """Detect readings where the lifetime rain counter is below its previous value."""
    counter_readings = readings.filter(F.col("totalrainin").isNotNull())
    with_previous = with_running_aggregates(
        counter_readings, order_by_time(), {"previous": latest("totalrainin")}
    )
    drops = with_previous.filter(F.col("totalrainin") < F.col("previous"))
    return _as_faults(drops, "totalrainin", "counter_drop")


def detect_sensor_faults(readings: DataFrame) -> DataFrame:
    """Return one row per reading, field and fault: ``range``, ``spike`` or ``counter_drop``."""
    return (
        detect_range_faults(readings)
        .unionByName(detect_temperature_spikes(readings))
        .unionByName(detect_counter_drops(readings))
    )


def clean_readings(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Null out the out-of-range values and the spikes listed in ``faults``, keeping all rows."""
    spikes = faults.filter(F.col("fault") == "spike").select(*READING_KEY, "fault")
    return (
        readings.withColumns({name: null_if_implausible(name) for name in VALID_RANGES})
        .join(spikes, list(READING_KEY), "left")
        .withColumn("tempf", F.when(F.col("fault").isNull(), F.col("tempf")))
        .select(*readings.columns)
    )


def _find_constant_stretches(
    readings: DataFrame, field: str, gap_s: int | None, keep: Column | None = None
) -> DataFrame:
    """Find the intervals over which a field is constant, ignoring readings where it is null."""
    spans = readings.filter(F.col(field).isNotNull()).withColumns(
        {
            **at(F.unix_seconds("dateutc")),
            "block": to_epoch_day("dateutc"),
            "n_readings": F.lit(1),
        }
    )
    rule = StretchRule(
        gap=gap_s, same=(field,), totals={"n_readings": F.sum}, keep=keep
    )
    return rule.stretches(deal(spans, "station_id", "block", n_rows=readings.count()))


def stuck_sensors(
    readings: DataFrame,
    measure: str = "tempf",
    min_duration_s: int = STUCK_THRESHOLD_S,
    gap_s: int = OUTAGE_GAP_S,
) -> DataFrame:
    """Find the intervals in which a station kept reporting but a measure stayed constant."""
    return _find_constant_stretches(
        readings, measure, gap_s, keep=length() >= min_duration_s
    ).select(
        "station_id",
        F.timestamp_seconds("start").alias("started_utc"),
        F.timestamp_seconds("end").alias("ended_utc"),
        measure,
        "n_readings",
    )


def firmware_history(readings: DataFrame) -> DataFrame:
    """Build each station's SCD Type 2 firmware history. The current row has a null ``valid_to``."""
    return _find_constant_stretches(readings, "stationtype", gap_s=None).select(
        "station_id",
        F.timestamp_seconds("start").alias("valid_from"),
        F.timestamp_seconds("next_start").alias("valid_to"),
        "stationtype",
        "n_readings",
    )
