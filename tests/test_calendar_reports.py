"""Tests for daily and hourly rollups, extremes and streaks against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gustline.functions.clock import to_epoch_day
from gustline.operators import (
    climate,
    rain,
    ranking,
    register,
    rollups,
    spines,
    spreading,
    streaks,
)
from gustline.schema import STATIONS
from tests.support import at, make_dataframe, reading, rows

METRIC_COLUMNS = (
    "n_readings",
    "rain_in",
    "avg_wind_mph",
    "max_gust_mph",
    "min_temp_f",
    "max_temp_f",
)


def hour(hour_of_day):
    return at(f"2023-01-25 {hour_of_day:02d}:00")


@pytest.fixture
def rainy_days(spark):
    counters = {
        "2000-01-01 00:00:00": 9.0,
        "2023-01-25 03:00:00": 0.30,
        "2023-01-25 20:00:00": 0.10,
        "2023-01-26 07:59:40": 0.25,
        "2023-01-27 20:00:00": 0.00,
    }
    return make_dataframe(
        spark, [reading(time, dailyrainin=inches) for time, inches in counters.items()]
    )


@pytest.fixture
def one_night(spark):
    columns = ("dailyrainin", "windspeedmph", "windgustmph", "tempf")
    values = {
        "00:10": (0.10, 2.0, 5.0, 44.0),
        "00:50": (0.15, 4.0, 9.0, 46.0),
        "02:05": (0.20, 6.0, 9.0, None),
        "02:30": (0.30, 1.0, 3.0, 51.0),
    }
    return make_dataframe(
        spark,
        [reading(f"2023-01-25 {t}", **dict(zip(columns, values[t]))) for t in values],
    )


@pytest.mark.parametrize(
    "bounds, inches_by_day, tally",
    [
        ("padded", {25: 0.25, 26: 0, 27: 0, 28: 0}, (1, 3, 4)),
        ("observed", {24: 0.30, 25: 0.25, 26: 0, 27: 0}, (2, 2, 4)),
    ],
)
def test_days_without_data_count_as_dry(rainy_days, bounds, inches_by_day, tally):
    daily_df = rollups.daily_rainfall(rainy_days, bounds=bounds)
    assert {
        day.day: inches for day, inches in rows(daily_df, "day", "rain_in")
    } == inches_by_day
    assert rows(rollups.count_wet_dry_days(daily_df)) == [("a", 1, *tally)]
    top_days = rows(rollups.rainiest_days(daily_df, k=3), "position", "day")
    assert [day.day for _, day in top_days] == list(inches_by_day)[:3]


def test_until_excludes_far_future_timestamps_from_spines(spark):
    readings_df = make_dataframe(
        spark, map(reading, ["2023-01-25 03:00", "9999-01-01"])
    )
    assert spines.build_day_spine(readings_df, until=date(2030, 1, 1)).count() == 2
    assert spines.build_hour_spine(readings_df, until=date(2030, 1, 1)).count() == 5
    assert (
        spines.build_hour_spine(
            readings_df, until=date(2030, 1, 1), bounds="observed"
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="bounds"):
        spines.build_hour_spine(readings_df, bounds="tight")


def test_empty_hours_have_zero_rain_and_wind_and_null_temperature(one_night):
    empty_metrics = (0, 0.0, 0.0, 0.0, None, None)
    expected = [
        (hour(0), 2, 0.05, 3.0, 9.0, 44.0, 46.0),
        (hour(1), *empty_metrics),
        (hour(2), 2, 0.1, 3.5, 9.0, 51.0, 51.0),
        (hour(3), *empty_metrics),
    ]
    assert rows(rollups.hourly_rollup(one_night), "hour", *METRIC_COLUMNS) == expected
    expected[2] = (hour(2), 1, 0.0, 1.0, 3.0, 51.0, 51.0)
    assert (
        rows(rollups.build_hourly_rollup_complete(one_night), "hour", *METRIC_COLUMNS)
        == expected
    )


def test_hourly_listing_is_sorted_by_time(one_night):
    listing_df = rollups.format_hourly_listing(
        rollups.hourly_rollup(one_night).repartition(3)
    )
    assert [row.hour_local.hour for row in listing_df.collect()] == [16, 17, 18, 19]


def test_rain_increments_handle_counter_reset_unlike_max_minus_min(spark):
    counters = {-60: 0.35, 0: 0.40, 60: 0.01}
    readings_df = make_dataframe(
        spark, [reading(t, dailyrainin=inches) for t, inches in counters.items()]
    )
    assert rows(rain.rain_increments(readings_df))[-1] == ("a", at(0), 0.06, 1, 0.39)


def test_rolling_window_start_is_exclusive(spark):
    counters = {0: 1.0, 1800: 1.1, 5400: 1.3, 9001: 9.0, 9060: 0.0}
    readings_df = make_dataframe(
        spark, [reading(t, totalrainin=inches) for t, inches in counters.items()]
    )
    assert rows(rain.rolling_rain_peaks(readings_df, [1, 2])) == [
        ("a", 1, 0.2, at(5400)),
        ("a", 2, 0.3, at(5400)),
    ]


def test_hourly_extremes_include_ties(one_night):
    extremes_df = ranking.hourly_extremes(rollups.hourly_rollup(one_night))
    assert rows(extremes_df, "hour", "record_type") == [
        (hour(0), "max wind gust"),
        (hour(0), "min temp"),
        (hour(2), "max temp"),
        (hour(2), "max wind gust"),
        (hour(2), "max wind speed"),
        (hour(2), "rain"),
    ]


def test_finds_rain_streak_when_wet_and_dry_hours_share_island_id(one_night):
    hourly_df = rollups.hourly_rollup(one_night)
    islands = rows(
        streaks.label_islands(hourly_df, F.col("rain_in") > 0), "hour", "island_id"
    )
    assert [island_id for _, island_id in islands] == [0, 1, 1, 2]
    expected = [("a", hour(0), hour(0), 0.05, 1, 0), ("a", hour(2), hour(2), 0.1, 1, 1)]
    assert rows(streaks.find_rain_streaks(hourly_df)) == expected
    assert (
        rows(streaks.find_rain_streaks(rollups.aggregate_observed_hours(one_night)))
        == expected
    )


def test_streaks_support_custom_labelled_conditions(one_night):
    builtin_conditions = (
        streaks.warm() | streaks.cold() | streaks.breezy() | streaks.windy()
    )
    conditions = builtin_conditions | {"mild gusts": F.col("max_gust_mph") < 10}
    streaks_df = streaks.find_longest_condition_streaks(
        rollups.hourly_rollup(one_night), conditions, k=1
    )
    assert rows(streaks_df, "label", "first_hour", "n_hours") == [
        ("mild gusts", hour(0), 4),
        ("tempf <= 45", hour(0), 1),
        ("tempf >= 50", hour(2), 1),
        ("windy", hour(0), 1),
    ]


def test_localize_handles_dst_transitions(spark):
    timestamps = [
        "2023-03-12 09:30",
        "2023-03-12 10:30",
        "2023-11-05 08:30",
        "2023-11-05 09:30",
    ]
    localized_df = register.localize(make_dataframe(spark, map(reading, timestamps)))
    actual = rows(localized_df, "dateutc", "local_time", "utc_offset_s")
    assert [(t.hour, s // 3600) for _, t, s in actual] == [
        (1, -8),
        (3, -7),
        (1, -7),
        (1, -8),
    ]


@pytest.mark.parametrize(
    "zone, last_second, since",
    [
        ("Asia/Kathmandu", "2023-02-01 18:14:59", date(2023, 1, 1)),
        ("Africa/Monrovia", "1971-02-02 00:44:29", date(1971, 1, 1)),
    ],
)
def test_local_day_boundary_is_accurate_to_the_second(spark, zone, last_second, since):
    offset_s = int((at(last_second) - at(0)).total_seconds())
    stations_df = make_dataframe(
        spark, [{"station_id": "a", "time_zone": zone}], STATIONS
    )
    daily_df = climate.aggregate_by_local_day(
        make_dataframe(spark, map(reading, [offset_s, offset_s + 1])),
        stations_df,
        since,
    )
    assert [(day.day, count) for day, count in rows(daily_df, "day", "n_readings")] == [
        (1, 1),
        (2, 1),
    ]


def test_station_lookup_shuffle_join_matches_broadcast_join(spark):
    readings_df = make_dataframe(
        spark,
        [reading(t, station=station_id) for station_id in "ab" for t in (0, 1, 10**6)],
    )
    regions_df = make_dataframe(
        spark, [{"station_id": "a", "region": "north"}], STATIONS
    ).select("station_id", "region")
    shuffle_joined_df = spreading.join_station_lookup(
        readings_df, regions_df, to_epoch_day("dateutc"), broadcast_limit=0
    )
    assert rows(shuffle_joined_df) == rows(
        spreading.join_station_lookup(readings_df, regions_df, to_epoch_day("dateutc"))
    )
    assert rows(shuffle_joined_df, "region") == [("north",)] * 3 + [(None,)] * 3
