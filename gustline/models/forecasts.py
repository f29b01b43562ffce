"""Short-range rain and temperature forecasts, each using a single fleet-wide model.

There is one example per station and hour. Features use no data after the end of that hour, and
missing sensor values are imputed with neutral defaults. Training saves a model, which scoring
loads in a separate step.
"""

import math
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gustline.defaults import ANALYSIS_START
from gustline.functions.clock import HOUR_S, to_epoch_hour
from gustline.functions.columns import clip_symmetric
from gustline.models.holdout import hold_out_latest
from gustline.operators.filters import (
    null_if_implausible,
    filter_plausible_temperatures,
    filter_readings_since,
)
from gustline.operators.rollups import aggregate_by_hour
from gustline.operators.series import with_bounded_window_columns
from gustline.sources.scratch import settle

FORECAST_HOURS = 3

# Light regularisation keeps the fit solvable when a feature is constant.
_REG_PARAM = 1e-3

# Temperature changes are clipped to this for training, so that a spike cannot dominate the fit.
MAX_CHANGE_F = 25.0


def _first_non_null(value: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), F.col("dateutc")))


def _last_non_null(value: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), F.col("dateutc")))


def _value_at_hour_offset(name: str, offset_h: int, window: WindowSpec) -> Column:
    return F.max(name).over(window.rangeBetween(offset_h * HOUR_S, offset_h * HOUR_S))


def _daily_cycle_features() -> list[Column]:
    angle = to_epoch_hour("hour") % 24 * (2 * math.pi / 24)
    return [F.sin(angle), F.cos(angle), F.sin(2 * angle), F.cos(2 * angle)]


def _assemble_features(features: Iterable[Column]) -> Column:
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def rain_hours(readings: DataFrame, since: date = ANALYSIS_START) -> DataFrame:
    """Build ``features`` and the next-hour label ``rained`` (nullable) for hours with a rain rate."""
    rain_rate = F.col("hourlyrainin")
    pressure = null_if_implausible("baromrelin")
    is_raining = (rain_rate > 0).cast("double")
    in_last_quarter_hour = F.unix_seconds("dateutc") % HOUR_S >= HOUR_S * 3 // 4
    hours = aggregate_by_hour(
        filter_readings_since(readings, since),
        wet_at_all=F.max(is_raining),
        wet_share=F.avg(is_raining),
        wet_closing_share=F.avg(F.when(in_last_quarter_hour, is_raining)),
        last_rate=_last_non_null(rain_rate),
        humidity=_last_non_null(null_if_implausible("humidity")),
        pressure=_last_non_null(pressure),
        pressure_change=_last_non_null(pressure) - _first_non_null(pressure),
        wind=F.avg(null_if_implausible("windspeedmph")),
    ).filter(F.col("wet_at_all").isNotNull())

    def with_label(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "rained", _value_at_hour_offset("wet_at_all", 1, window) > 0
        )

    features = [
        F.col("wet_at_all"),
        F.col("wet_share"),
        F.coalesce("wet_closing_share", "wet_share"),
        F.col("last_rate") > 0,
        clip_symmetric("last_rate", 1.0),
        clip_symmetric(F.col("humidity") - 70.0, 50.0),
        clip_symmetric(F.col("pressure") - 29.92, 1.5),
        clip_symmetric("pressure_change", 0.1),
        clip_symmetric(F.col("wind") - 4.0, 30.0),
        *_daily_cycle_features(),
    ]
    return with_bounded_window_columns(
        hours, with_label, back_s=0, ahead_s=HOUR_S, instant="hour"
    ).select(
        "station_id", "hour", "rained", _assemble_features(features).alias("features")
    )


def train_rain_model(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to labelled :func:`rain_hours` rows and save it to a new path."""
    labelled = examples.select(
        "features", F.col("rained").cast("double").alias("label")
    )
    estimator = LogisticRegression(family="binomial", regParam=_REG_PARAM, tol=1e-4)
    estimator.fit(labelled).save(model_path)


def predict_rain(hours: DataFrame, model_path: str) -> DataFrame:
    """Predict the next-hour rain ``probability`` for :func:`rain_hours` rows with a saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(hours)
    rain_probability = vector_to_array(F.col("probability"))[1]
    return scored.select(*hours.columns, rain_probability.alias("probability")).drop(
        "features"
    )


def temperature_hours(
    readings: DataFrame,
    since: date = ANALYSIS_START,
    ahead_h: int = FORECAST_HOURS,
    largest_change_f: float = MAX_CHANGE_F,
) -> DataFrame:
    """Build ``features`` and the target ``actual_f`` (nullable) for hours with a mean ``temp_f``."""
    if not 0 < ahead_h < 24:
        raise ValueError(f"ahead_h must lie from 1 to 23, not {ahead_h}")
    irradiance = F.col("solarradiation") / 1000
    hours = aggregate_by_hour(
        filter_plausible_temperatures(readings, since),
        temp_f=F.avg("tempf"),
        first_f=_first_non_null(F.col("tempf")),
        last_f=_last_non_null(F.col("tempf")),
        sun=F.avg(irradiance),
        sun_change=_last_non_null(irradiance) - _first_non_null(irradiance),
        humidity=F.avg(null_if_implausible("humidity")),
    )
    offsets = {
        "actual_f": ahead_h,
        "one_ago_f": -1,
        "three_ago_f": -3,
        "six_ago_f": -6,
        "yesterday_now_f": -24,
        "yesterday_ahead_f": ahead_h - 24,
    }

    def with_lags_and_target(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                name: _value_at_hour_offset("temp_f", offset_h, window)
                for name, offset_h in offsets.items()
            }
        )

    def clipped_change(start_col: str, end_col: str = "temp_f") -> Column:
        return clip_symmetric(F.col(end_col) - F.col(start_col), largest_change_f)

    # Yesterday's change captures the station's daily cycle. If missing, fall back to the fleet's.
    is_yesterday_missing = (
        (F.col("yesterday_ahead_f") - F.col("yesterday_now_f")).isNull().cast("double")
    )
    features = [
        clipped_change("temp_f", "last_f"),
        clipped_change("first_f"),
        clipped_change("one_ago_f"),
        clipped_change("three_ago_f"),
        clipped_change("six_ago_f"),
        clipped_change("yesterday_now_f"),
        clipped_change("yesterday_now_f", "yesterday_ahead_f"),
        clip_symmetric("sun", 1.5),
        clip_symmetric("sun_change", 1.5),
        clip_symmetric(F.col("humidity") - 70.0, 50.0),
        *_daily_cycle_features(),
        *(is_yesterday_missing * harmonic for harmonic in _daily_cycle_features()),
    ]
    return with_bounded_window_columns(
        hours,
        with_lags_and_target,
        back_s=24 * HOUR_S,
        ahead_s=ahead_h * HOUR_S,
        instant="hour",
    ).select(
        "station_id",
        "hour",
        "temp_f",
        "actual_f",
        _assemble_features(features).alias("features"),
    )


def train_temperature_model(
    examples: DataFrame, model_path: str, largest_change_f: float = MAX_CHANGE_F
) -> None:
    """Fit the temperature change in :func:`temperature_hours` in one pass; save to a new path."""
    target_change = clip_symmetric(
        F.col("actual_f") - F.col("temp_f"), largest_change_f
    )
    estimator = LinearRegression(solver="normal", regParam=_REG_PARAM)
    estimator.fit(examples.select("features", target_change.alias("label"))).save(
        model_path
    )


def predict_temperature(hours: DataFrame, model_path: str) -> DataFrame:
    """Compute ``predicted_f`` for :func:`temperature_hours` rows with a saved model."""
    scored = LinearRegressionModel.load(model_path).transform(hours)
    predicted = F.col("temp_f") + F.col("prediction")
    return scored.select(*hours.columns, predicted.alias("predicted_f")).drop(
        "features"
    )


def _backtest(
    examples: DataFrame,
    model_path: str,
    train: Callable[[DataFrame, str], None],
    predict: Callable[[DataFrame, str], DataFrame],
    prediction_col: str,
) -> DataFrame:
    examples = settle(examples)
    if examples.isEmpty():
        return examples.drop("features").withColumn(prediction_col, F.lit(0.0))
    split = settle(hold_out_latest(examples))
    train(split.filter(~F.col("held_out")), model_path)
    return predict(split.filter("held_out").drop("held_out"), model_path)


def backtest_rain(readings: DataFrame, model_path: str) -> DataFrame:
    """Hold out each station's latest 20%, train and save the rain model, and score the holdout."""
    examples = rain_hours(readings).dropna(subset="rained")
    return _backtest(
        examples, model_path, train_rain_model, predict_rain, "probability"
    )


def backtest_temperature(
    readings: DataFrame, model_path: str, largest_change_f: float = MAX_CHANGE_F
) -> DataFrame:
    """Backtest the temperature model in the same way as :func:`backtest_rain`."""
    hours = temperature_hours(readings, largest_change_f=largest_change_f)
    train = partial(train_temperature_model, largest_change_f=largest_change_f)
    examples = hours.dropna(subset="actual_f")
    return _backtest(examples, model_path, train, predict_temperature, "predicted_f")
