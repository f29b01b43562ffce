"""Cluster days into weather types, such as wet and windy or cold and calm."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START, DEFAULT_TIMEZONE
from gustline.functions.clock import to_epoch_hour, local_date
from gustline.functions.columns import clip_symmetric, bit_mask
from gustline.operators.filters import filter_plausible_temperatures
from gustline.sources.scratch import settle

DAY_FEATURES = ("avg_temp_f", "temp_range_f", "avg_wind_mph", "rain_in")

# Prevents overflow when an extreme value is squared.
_MAX_FEATURE_VALUE = 1e100


def build_day_features(
    readings: DataFrame,
    since: date = ANALYSIS_START,
    zone: str = DEFAULT_TIMEZONE,
    min_hours: int = 12,
) -> DataFrame:
    """Build features per station and local day, for days with at least ``min_hours`` distinct hours."""
    valid_readings = filter_plausible_temperatures(readings, since).dropna(
        subset=["windspeedmph", "dailyrainin"]
    )
    # A day has at most 25 consecutive hours, so each maps to a distinct bit.
    hour_bit = bit_mask(to_epoch_hour("dateutc"))
    return (
        valid_readings.groupBy("station_id", local_date("dateutc", zone).alias("day"))
        .agg(
            F.bit_count(F.bit_or(hour_bit)).alias("n_hours"),
            F.avg("tempf").alias("avg_temp_f"),
            (F.max("tempf") - F.min("tempf")).alias("temp_range_f"),
            F.avg("windspeedmph").alias("avg_wind_mph"),
            F.max("dailyrainin").alias("rain_in"),
        )
        .filter(F.col("n_hours") >= min_hours)
        .drop("n_hours")
    )


def cluster_days(days: DataFrame, n_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Add ``day_type`` by running k-means on :func:`build_day_features` scaled to unit variance."""
    days = settle(days)
    features = [clip_symmetric(name, _MAX_FEATURE_VALUE) for name in DAY_FEATURES]
    stddevs = days.agg(
        *(F.when(F.min(f) < F.max(f), F.stddev_pop(f)) for f in features)
    ).first()
    scaled_features = [
        feature / stddev for feature, stddev in zip(features, stddevs) if stddev
    ]
    if not scaled_features:
        return days.withColumn("day_type", F.lit(0))

    assembled = days.withColumn("features", array_to_vector(F.array(*scaled_features)))
    estimator = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=1e-2, predictionCol="day_type"
    )
    return estimator.fit(assembled).transform(assembled).drop("features")
