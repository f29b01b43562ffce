"""Tests for report invariants that must hold for any input."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gustline.operators import labels, rollups, runs, segments, streaks
from gustline.sources.inputs import load
from gustline.sources.scratch import settle
from tests.support import assert_tables_equal, rows


@pytest.fixture
def readings(spark, odd_fleet):
    return load(spark, odd_fleet, "readings")


@pytest.mark.parametrize(
    "report", [runs.find_runs, labels.run_labels, rollups.hourly_rollup]
)
def test_result_is_independent_of_row_order_and_other_stations(readings, report):
    is_odd = F.col("station_id").contains("odd")
    shuffled_subset_df = readings.filter(is_odd).repartition(7, F.xxhash64("dateutc"))
    expected_df = settle(report(readings)).filter(is_odd)
    assert_tables_equal(report(shuffled_subset_df).toArrow(), expected_df.toArrow())


def test_gaps_sum_to_station_time_span(readings):
    gap_totals_df = (
        segments.reading_gaps(readings).groupBy("station_id").agg(F.sum("gap_s"))
    )
    span = F.unix_seconds(F.max("dateutc")) - F.unix_seconds(F.min("dateutc"))
    assert rows(gap_totals_df) == rows(
        readings.groupBy("station_id").agg(span.alias("span_s"))
    )


def test_run_labels_and_find_runs_produce_same_intervals(readings):
    labelled_df = labels.attach_run_labels(readings, labels.run_labels(readings))
    grouped_by_run = labels.get_active_readings(labelled_df).groupBy(
        "station_id", "kind", "run_id"
    )
    intervals_df = grouped_by_run.agg(
        F.min("dateutc").alias("started_utc"), F.max("dateutc").alias("ended_utc")
    )
    any_duration_kinds = [replace(kind, min_duration_s=0) for kind in runs.RUN_KINDS]
    columns = ("station_id", "kind", "started_utc", "ended_utc")
    assert rows(intervals_df, *columns) == rows(
        runs.find_runs(readings, any_duration_kinds), *columns
    )


def test_streak_lengths_sum_to_qualifying_hour_count(readings):
    hourly_df = rollups.aggregate_observed_hours(readings)
    [(streak_hours,)] = rows(
        streaks.find_cold_streaks(hourly_df).agg(F.sum("n_hours").alias("total"))
    )
    assert streak_hours == hourly_df.filter("min_temp_f <= 45").count() > 0
