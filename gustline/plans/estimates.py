"""Queries based on approximate aggregations and statistical or ML models."""

from pyspark.sql import DataFrame, SparkSession

from gustline.models import anomalies, bias, forecasts, indoor
from gustline.models import day_types as clustering
from gustline.operators import sketches
from gustline.operators.neighbours import nearest_neighbours
from gustline.sources.inputs import load
from gustline.sources.results import materialize
from gustline.sources.scratch import create_scratch_folder


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate temperature and wind percentiles for each station."""
    return sketches.approx_percentiles(load(spark, data_dir, "readings"))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and monthly counts of active and raining stations from stored daily sketches."""
    daily_sketches = sketches.build_daily_station_sketches(
        load(spark, data_dir, "readings")
    )
    return sketches.active_stations(
        materialize(daily_sketches, create_scratch_folder(spark, "sketches").path)
    )


def rain_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-hour rain probabilities on the latest 20% of each station's hours."""
    model_path = create_scratch_folder(spark, "rain-model").path
    return forecasts.backtest_rain(load(spark, data_dir, "readings"), model_path)


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three-hour-ahead temperature forecasts on the latest 20% of each station's hours."""
    model_path = create_scratch_folder(spark, "temperature-model").path
    return forecasts.backtest_temperature(load(spark, data_dir, "readings"), model_path)


def day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station-day with sufficient data to one of four clusters."""
    return clustering.cluster_days(
        clustering.build_day_features(load(spark, data_dir, "readings"))
    )


def indoor_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress indoor temperature on outdoor temperature for each station."""
    return indoor.indoor_response(load(spark, data_dir, "readings"))


def thermometer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each thermometer's bias from its offsets to neighbouring stations."""
    neighbours = nearest_neighbours(load(spark, data_dir, "stations"))
    links = bias.build_thermometer_links(load(spark, data_dir, "readings"), neighbours)
    return bias.estimate_thermometer_bias(links)


def reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores per sensor against station and neighbour baselines."""
    neighbours = nearest_neighbours(load(spark, data_dir, "stations"))
    return anomalies.detect_anomalies(load(spark, data_dir, "readings"), neighbours)
