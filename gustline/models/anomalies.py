"""Detect sensor faults that pass range checks, such as thermometer drift or a blocked rain gauge.

A healthy sensor correlates with the same sensor at nearby stations, and with other sensors at its
own station. For every station and sensor, a small linear model is trained on the earlier part of
the station's history. Each hour is then scored by its residual divided by the model's training
RMSE. The models are fitted from moments computed in a single partial aggregation.

A fault present since installation is not detected here; see ``bias.estimate_thermometer_bias``.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START, VALID_RANGES
from gustline.functions.clock import HOUR_S
from gustline.functions.columns import clip_symmetric, explode_labelled_rows
from gustline.models.holdout import hold_out_latest
from gustline.operators.cross_checks import join_neighbour_hours
from gustline.operators.filters import null_if_implausible, filter_readings_since
from gustline.operators.rollups import aggregate_by_hour
from gustline.operators.series import with_bounded_window_columns
from gustline.operators.spreading import hour_bucket, salted_join
from gustline.sources.scratch import settle


class SensorModelSpec(NamedTuple):
    """Predictors and noise floor for a sensor's model.

    Attributes:
        companion: a correlated measure from the same station.
        stand_in: a fallback predictor for hours in which no neighbour reports.
        noise: the lower bound on the model's RMSE, in the sensor's unit.
    """

    companion: str
    stand_in: str
    noise: float


SENSOR_MODEL_SPECS = {
    "tempf": SensorModelSpec("tempinf", "humidity", noise=0.5),
    "humidity": SensorModelSpec("tempinf", "tempf", noise=2.0),
    "baromrelin": SensorModelSpec("baromabsin", "windspeedmph", noise=0.01),
    "windspeedmph": SensorModelSpec("baromrelin", "windgustmph", noise=0.5),
    "hourlyrainin": SensorModelSpec("humidity", "baromrelin", noise=0.01),
}

OUTLIER_THRESHOLD = 5.0
DRIFT_THRESHOLD = 2.5
DRIFT_HOURS = 12
MIN_TRAINING_HOURS = 12

_MODEL_KEY = ("station_id", "sensor", "basis")

# Light L2 regularisation, which also stabilises the fit when the predictors are collinear.
_RIDGE_PENALTY = 0.05


def build_hourly_sensor_features(
    readings: DataFrame, neighbours: DataFrame, since: date = ANALYSIS_START
) -> DataFrame:
    """Return one row per station, hour and sensor, with the ``observed`` mean and its predictors.

    ``nearby`` is the neighbour median. When it is available, the model predicts the deviation from
    it. The predictors are ``u`` (the companion) and ``v`` (the median, or else the fallback).
    """
    measures = set(SENSOR_MODEL_SPECS).union(
        *((s.companion, s.stand_in) for s in SENSOR_MODEL_SPECS.values())
    )
    means = {
        m: F.avg(null_if_implausible(m) if m in VALID_RANGES else m)
        for m in sorted(measures)
    }
    hourly = settle(aggregate_by_hour(filter_readings_since(readings, since), **means))
    neighbour_medians = (
        join_neighbour_hours(hourly, neighbours)
        .groupBy("station_id", "hour")
        .agg(
            *(
                F.median(f"neighbour_{name}").alias(f"nearby_{name}")
                for name in SENSOR_MODEL_SPECS
            )
        )
    )

    def build_sensor_columns(sensor: str, spec: SensorModelSpec) -> dict[str, Column]:
        neighbour_median = F.col(f"nearby_{sensor}")
        return {
            "basis": F.when(neighbour_median.isNull(), "own sensors").otherwise(
                "neighbours"
            ),
            "observed": F.col(sensor),
            "nearby": F.coalesce(neighbour_median, F.lit(0.0)),
            "u": F.col(spec.companion),
            "v": F.coalesce(neighbour_median, spec.stand_in),
            "noise": F.lit(spec.noise),
        }

    sensor_columns = {
        sensor: build_sensor_columns(sensor, spec)
        for sensor, spec in SENSOR_MODEL_SPECS.items()
    }
    return (
        hold_out_latest(hourly)
        .join(neighbour_medians, ["station_id", "hour"], "left")
        .select(
            "station_id",
            "hour",
            "held_out",
            explode_labelled_rows("sensor", sensor_columns),
        )
        .filter(F.col("observed").isNotNull())
    )


def fit_sensor_models(
    features: DataFrame, min_training_hours: int = MIN_TRAINING_HOURS
) -> DataFrame:
    """Fit the ridge regression ``observed - nearby = level + by_u * u + by_v * v`` per model key."""
    training = (
        features.filter(~F.col("held_out"))
        .dropna(subset=["u", "v"])
        .withColumn("y", F.col("observed") - F.col("nearby"))
    )
    moments = training.groupBy(*_MODEL_KEY, "noise").agg(
        F.count("*").alias("n_hours"),
        *(F.avg(name).alias(name) for name in "uvy"),
        *(
            F.covar_pop(*pair).alias(pair)
            for pair in ("uu", "uv", "vv", "uy", "vy", "yy")
        ),
    )
    u, v, y, uu, uv, vv, uy, vy, yy = map(F.col, "u v y uu uv vv uy vy yy".split())
    penalised_uu = uu * (1 + _RIDGE_PENALTY) + 1e-12
    penalised_vv = vv * (1 + _RIDGE_PENALTY) + 1e-12
    determinant = penalised_uu * penalised_vv - uv * uv
    slopes = {
        "by_u": F.try_divide(penalised_vv * uy - uv * vy, determinant),
        "by_v": F.try_divide(penalised_uu * vy - uv * uy, determinant),
    }
    beta_u, beta_v = map(F.col, slopes)
    explained_var = 2 * (beta_u * uy + beta_v * vy) - (
        beta_u**2 * uu + 2 * beta_u * beta_v * uv + beta_v**2 * vv
    )
    return (
        moments.filter(F.col("n_hours") >= min_training_hours)
        .withColumns(slopes)
        .select(
            *_MODEL_KEY,
            (y - beta_u * u - beta_v * v).alias("level"),
            *slopes,
            F.sqrt(F.greatest(yy - explained_var, F.col("noise") ** 2)).alias(
                "usual_error"
            ),
        )
    )


def detect_anomalies(
    readings: DataFrame,
    neighbours: DataFrame,
    since: date = ANALYSIS_START,
    outlier_threshold: float = OUTLIER_THRESHOLD,
    drift_threshold: float = DRIFT_THRESHOLD,
    drift_hours: int = DRIFT_HOURS,
    min_training_hours: int = MIN_TRAINING_HOURS,
) -> DataFrame:
    """Compute hourly anomaly scores for each station's main sensors.

    ``score`` is the standardised residual, ``(observed - expected) / usual_error``. ``drift_score``
    is its rolling mean over ``drift_hours`` after clipping, with missing scores counted as 0.
    ``verdict`` is ``drift``, ``outlier`` or ``normal``, or ``unscored`` if the history is too short
    or a predictor is missing.
    """
    features = settle(build_hourly_sensor_features(readings, neighbours, since))
    with_coefficients = salted_join(
        features,
        fit_sensor_models(features, min_training_hours),
        hour_bucket(),
        "left",
        _MODEL_KEY,
    )
    predicted_deviation = (
        F.col("level") + F.col("by_u") * F.col("u") + F.col("by_v") * F.col("v")
    )
    scored = with_coefficients.withColumn(
        "expected", F.col("nearby") + predicted_deviation
    ).withColumn(
        "score", (F.col("observed") - F.col("expected")) / F.col("usual_error")
    )

    lookback_s = (drift_hours - 1) * HOUR_S

    def with_drift_score(df: DataFrame, window: WindowSpec) -> DataFrame:
        # Clip the scores so that a single outlier is not flagged as drift.
        rolling_sum = F.sum(clip_symmetric("score", outlier_threshold)).over(
            window.rangeBetween(-lookback_s, 0)
        )
        return df.withColumn("drift_score", rolling_sum / drift_hours)

    verdict = (
        F.when(F.col("score").isNull(), "unscored")
        .when(F.abs("drift_score") >= drift_threshold, "drift")
        .when(F.abs("score") >= outlier_threshold, "outlier")
        .otherwise("normal")
    )
    return with_bounded_window_columns(
        scored,
        with_drift_score,
        lookback_s,
        instant="hour",
        keys=("station_id", "sensor"),
    ).select(
        "station_id",
        "hour",
        "sensor",
        "basis",
        "observed",
        "expected",
        "score",
        "drift_score",
        verdict.alias("verdict"),
    )
