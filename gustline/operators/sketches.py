"""Approximate aggregates based on mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import utc_date
from gustline.functions.columns import explode_labelled_rows

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
PERCENTILE_MEASURES = ("tempf", "windspeedmph", "windgustmph")

# 2**14 registers: 8 to 16 kB per sketch, with a standard error below 1%.
_SKETCH_LG_K = 14


def approx_percentiles(
    readings: DataFrame,
    measures: Sequence[str] = PERCENTILE_MEASURES,
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate quantiles per station and measure, with relative rank error <= ``1 / accuracy``."""
    probabilities = list(QUANTILES.values())
    station_stats = readings.groupBy("station_id").agg(
        *(F.count(name).alias(f"n_{name}") for name in measures),
        *(
            F.percentile_approx(name, probabilities, accuracy).alias(name)
            for name in measures
        ),
    )
    columns_by_measure = {
        name: {
            "n_values": F.col(f"n_{name}"),
            **{
                label: F.col(name)[index].cast("double")
                for index, label in enumerate(QUANTILES)
            },
        }
        for name in measures
    }
    return station_stats.select(
        "station_id", explode_labelled_rows("measure", columns_by_measure)
    ).filter("n_values > 0")


def build_daily_station_sketches(readings: DataFrame) -> DataFrame:
    """Count readings and build HLL sketches of active and raining stations per UTC date."""
    station_days = readings.groupBy(
        utc_date("dateutc").alias("date_utc"), F.xxhash64("station_id").alias("station")
    ).agg(
        F.count("*").alias("n_readings"),
        F.bool_or(F.col("hourlyrainin") > 0).alias("rained"),
    )
    raining_station = F.when(F.col("rained"), F.col("station"))
    return station_days.groupBy("date_utc").agg(
        F.sum("n_readings").alias("n_readings"),
        F.hll_sketch_agg("station", _SKETCH_LG_K).alias("active"),
        F.hll_sketch_agg(raining_station, _SKETCH_LG_K).alias("raining"),
    )


def active_stations(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct station counts per day and month by merging the daily sketches."""
    periods = {
        "day": {"period_start": F.col("date_utc")},
        "month": {"period_start": F.trunc("date_utc", "month")},
    }
    return (
        daily_sketches.select("*", explode_labelled_rows("grain", periods))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias("active_stations"),
            F.hll_sketch_estimate(F.hll_union_agg("raining")).alias("raining_stations"),
        )
    )
