"""Tests for sketches and models, evaluated against exact results or holdout data."""

import math
import random

import numpy as np
import pytest

from gustline.models import anomalies, bias, day_types, forecasts
from gustline.operators import sketches
from gustline.operators.neighbours import nearest_neighbours
from gustline.plans import estimates, estimates_sql
from gustline.schema import STATIONS
from gustline.sources.inputs import load
from tests.support import (
    DAY,
    assert_tables_equal,
    at,
    make_dataframe,
    reading,
    rows,
    run_sql,
)

HOUR = 3600


def test_approx_percentiles_are_within_rank_error_bound(spark):
    rng = random.Random(0)
    values = {
        "many": [rng.gauss(50, 20) for _ in range(60_000)],
        "ties": [1.0] * 50,
        "one": [7.0],
    }
    records = [
        reading(0, station=name, tempf=v)
        for name in values
        for v in [*values[name], None]
    ]
    actual = rows(
        sketches.approx_percentiles(make_dataframe(spark, records).repartition(16))
    )
    assert [row[:3] for row in actual] == [
        (s, "tempf", len(values[s])) for s in sorted(values)
    ]
    for station, _, count, *percentiles in actual:
        sorted_values = np.sort(values[station])
        for quantile, estimate in zip(sketches.QUANTILES.values(), percentiles):
            ranks = np.flatnonzero(sorted_values == estimate) + 1
            assert abs(ranks - quantile * count).min() <= count / 1000 + 1


def test_approx_station_counts_are_exact_at_low_cardinality(spark, odd_fleet):
    actual = estimates.approx_active_stations(spark, odd_fleet).toArrow()
    assert_tables_equal(actual, run_sql(odd_fleet, estimates_sql.EXACT_ACTIVE_STATIONS))


def test_monthly_counts_merge_overlapping_daily_sketches(spark):
    records = [
        reading(day * DAY, station=str(i), hourlyrainin=float(i % 4 == 0))
        for day in (0, 1)
        for i in range(10_000 * day, 30_000 + 10_000 * day)
    ]
    actual = rows(
        sketches.active_stations(
            sketches.build_daily_station_sketches(make_dataframe(spark, records))
        )
    )
    day = (30_000, 30_000, 7_500)
    month = (60_000, 40_000, 10_000)
    assert [row[2:] for row in actual] == [
        pytest.approx(n, rel=0.03) for n in (day, day, month)
    ]


def test_rain_forecast_beats_base_rate_on_holdout(spark, odd_fleet):
    result = estimates.rain_next_hour(spark, odd_fleet).toArrow()
    holdout = run_sql(odd_fleet, estimates_sql.HELD_OUT_RAIN_HOURS)
    assert_tables_equal(result.drop_columns("probability"), holdout)
    labels = result["rained"].to_numpy().astype(float)
    probs = result["probability"].to_numpy()
    assert ((probs >= 0) & (probs <= 1)).all()
    assert np.mean((probs - labels) ** 2) < 0.85 * labels.var()


def test_temperature_forecast_beats_persistence_baseline_on_holdout(spark, samples):
    sample_dir = str(samples / "sf0.01")
    result = estimates.temperature_forecast(spark, sample_dir).toArrow()
    holdout = run_sql(sample_dir, estimates_sql.HELD_OUT_TEMPERATURE_HOURS)
    assert_tables_equal(
        result.drop_columns("predicted_f"), holdout, ["temp_f", "actual_f"]
    )
    current, actual, predicted = (
        result[name].to_numpy() for name in result.column_names[2:]
    )
    assert abs(predicted - actual).mean() < 0.7 * abs(current - actual).mean()


@pytest.mark.parametrize(
    "hours_of", [forecasts.rain_hours, forecasts.temperature_hours]
)
def test_features_do_not_leak_future_data(spark, hours_of):
    rng = random.Random(0)
    records = [
        reading(
            second, tempf=rng.randrange(30, 70), hourlyrainin=rng.choice([0.0, 0.1])
        )
        for second in range(0, 2 * DAY, 600)
    ]
    truncated_features = rows(
        hours_of(make_dataframe(spark, records[: 30 * 6])), "hour", "features"
    )
    full_features = rows(hours_of(make_dataframe(spark, records)), "hour", "features")
    assert len(truncated_features) == 30
    assert truncated_features == full_features[:30]


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    def forecast(last_f):
        temperatures = [50 + 10 * math.sin(hour / 4) for hour in range(52)] + [last_f]
        records = [
            reading(hour * HOUR, tempf=value) for hour, value in enumerate(temperatures)
        ]
        result_df = forecasts.backtest_temperature(
            make_dataframe(spark, records), str(tmp_path / str(last_f))
        )
        return [predicted for _, predicted in rows(result_df, "hour", "predicted_f")]

    assert forecast(30.0) == pytest.approx(forecast(70.0))


@pytest.mark.parametrize("rate", [0.0, 0.1])
def test_models_handle_zero_variance_input(spark, tmp_path, rate):
    sensors = {
        "tempf": 50.0,
        "windspeedmph": 1.0,
        "hourlyrainin": rate,
        "dailyrainin": 0.0,
    }
    readings_df = make_dataframe(
        spark, [reading(hour * HOUR, **sensors) for hour in range(13)]
    )
    rain_df = forecasts.backtest_rain(readings_df, str(tmp_path / "rain"))
    assert rows(rain_df, "probability") == [(float(rate > 0),)] * 2
    temperature_df = forecasts.backtest_temperature(
        readings_df, str(tmp_path / "temperature")
    )
    assert rows(temperature_df, "predicted_f") == [(50.0,)] * 2
    assert rows(
        day_types.cluster_days(day_types.build_day_features(readings_df)), "day_type"
    ) == [(0,)]


def test_day_types_form_compact_clusters(spark, samples):
    sample_dir = str(samples / "sf0.01")
    actual = estimates.day_types(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, estimates_sql.DAY_FEATURES)
    assert_tables_equal(
        actual.drop_columns("day_type"), expected, day_types.DAY_FEATURES
    )

    points = np.column_stack([actual[name] for name in day_types.DAY_FEATURES])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = actual["day_type"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.7 * (points**2).sum()


def test_extreme_outlier_day_forms_separate_cluster(spark):
    records = [
        reading(
            hour * HOUR, station=str(mph), tempf=50.0, windspeedmph=mph, dailyrainin=0.0
        )
        for mph in (1.0, 1.7e308)
        for hour in range(12)
    ]
    result_df = day_types.cluster_days(
        day_types.build_day_features(make_dataframe(spark, records))
    )
    assert rows(result_df, "day_type") == [(0,), (1,)]


def test_thermometer_links_match_reference_sql(spark, odd_fleet):
    neighbours_df = nearest_neighbours(load(spark, odd_fleet, "stations"))
    links_df = bias.build_thermometer_links(
        load(spark, odd_fleet, "readings"), neighbours_df
    )
    assert_tables_equal(
        links_df.toArrow(),
        run_sql(odd_fleet, estimates_sql.THERMOMETER_LINKS),
        ["offset_f"],
    )


def test_anomaly_detection_flags_only_injected_faults(spark):
    rng = random.Random(0)
    nearby_stations = ["drifting", "blocked", "c", "d", "e", "f"]
    fault_hour = 200
    records = []
    for hour in range(240):
        true_f = 50 + 10 * math.sin(hour * math.pi / 12)
        true_rain = 0.2 * (hour % 30 < 6)
        for station in [*nearby_stations, "remote and drifting"]:
            drift_f = max(0, hour - fault_hour) / 4 * station.endswith("drifting")
            is_blocked = station == "blocked" and hour >= fault_hour
            spike_f = 40 * (station == "c" and hour == 220)
            sensors = {
                "tempf": true_f + drift_f + spike_f + rng.gauss(0, 0.3),
                "tempinf": 58 + true_f / 5 + rng.gauss(0, 0.1),
                "humidity": round(120 - true_f),
                "hourlyrainin": (
                    0.0 if is_blocked else true_rain * rng.uniform(0.9, 1.1)
                ),
            }
            records.append(reading(hour * HOUR, station=station, **sensors))
    locations = [
        {"station_id": station, "latitude": 45 + i / 100, "longitude": 9.0}
        for i, station in enumerate(nearby_stations)
    ]

    neighbours_df = nearest_neighbours(make_dataframe(spark, locations, STATIONS))
    scored_df = anomalies.detect_anomalies(
        make_dataframe(spark, records), neighbours_df
    )
    flagged = rows(
        scored_df.filter("verdict IN ('drift', 'outlier')"),
        "station_id",
        "sensor",
        "hour",
    )
    assert {row[:2] for row in flagged} == {
        ("blocked", "hourlyrainin"),
        ("c", "tempf"),
        ("drifting", "tempf"),
        ("remote and drifting", "tempf"),
    }
    assert min(hour for *_, hour in flagged) >= at(fault_hour * HOUR)
    assert [hour for station, _, hour in flagged if station == "c"] == [at(220 * HOUR)]
