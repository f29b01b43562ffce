"""Test catalog queries on small inputs against hand-computed results, including boundaries and ties.

All requests are synthetic. Second 0 is 2023-02-01 10:00 UTC, or 02:00 in Los Angeles.
"""

from datetime import date

import pytest
from pytest import approx

from gustline.plans.catalog import QUERIES
from gustline.sources.inputs import SCHEMAS
from tests.support import DAY, at, make_log_rows, reading, rows, write_parquet_file

HOUR = 3600
COMPLETE_MEASURES = {"tempf": 40.0, "windspeedmph": 0.0, "windgustmph": 0.0}


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes the input tables and returns a query runner for them."""

    def write_inputs(**inputs):
        for name, schema in SCHEMAS.items():
            write_parquet_file(
                tmp_path / f"{name}.parquet", inputs.get(name, []), schema
            )
        return lambda name, *columns: rows(
            QUERIES[name](spark, str(tmp_path)), *columns
        )

    return write_inputs


def feb(day):
    return date(2023, 2, day)


def make_series(measure, values, **others):
    return [
        reading(second, **{measure: value}, **others)
        for second, value in values.items()
    ]


def steady(start, duration_s, **fields):
    """Build constant-valued readings at most 200 seconds apart, spanning exactly ``duration_s``."""
    return [
        reading(start + t, **fields) for t in [*range(0, duration_s, 200), duration_s]
    ]


def make_request(second, extra_params=""):
    return f"/?dateutc={at(second):%Y-%m-%d+%H:%M:%S}{extra_params}"


def placed(station, km_north, **fields):
    return {
        "station_id": station,
        "latitude": km_north / 111.195,
        "longitude": 0.0,
        **fields,
    }


def test_feed_health_counts_duplicate_rows_once(given):
    log = make_log_rows(
        "request",
        [
            make_request(0),
            make_request(0),
            make_request(-297),
            make_request(-295),
            None,
            make_request(9, "&broken"),
        ],
    )
    assert given(requests=log + log[:1])("feed_health") == [("a", 7, 6, 2, 1, 2, 1)]


def test_field_census_lists_keys_per_firmware(given):
    requests_a = make_log_rows(
        "request", ["/?stationtype=X&pm25=1&pm25=2", "uv=1&=", "stationtype=X&broken"]
    )
    requests_b = make_log_rows(
        "request", ["stationtype=Y&stationtype=X"], station="b", first_seq=5
    )
    assert given(requests=requests_a * 2 + requests_b)("field_census") == [
        ("", "", 1, 1, False, at(2)),
        ("", "uv", 1, 1, True, at(2)),
        ("X", "pm25", 1, 1, False, at(1)),
        ("X", "stationtype", 2, 2, True, at(1)),
    ]


def test_correction_audit_compares_consecutive_versions(given):
    existing = [reading(0, seq=2, tempf=40.0, uv=1), reading(20, seq=3, tempf=1.0)]
    corrections = [reading(0, seq=seq, tempf=41.0, humidity=50) for seq in (5, 5, 6)]
    incoming = [
        reading(0, seq=1, tempf=40.0),
        reading(20, seq=3, tempf=2.0),
        *corrections,
    ]
    assert given(readings=existing, incoming_readings=incoming)("correction_audit") == [
        ("a", at(0), 2, "uv", None, 1.0, "filled"),
        ("a", at(0), 5, "humidity", None, 50.0, "filled"),
        ("a", at(0), 5, "tempf", 40.0, 41.0, "changed"),
        ("a", at(0), 5, "uv", 1.0, None, "erased"),
    ]


def test_reconciliation_covers_only_time_range_of_latest_copy(given):
    copy_values = [(1, -20, "1"), (2, 0, "4e1"), (2, 40, "40"), (2, 60, "--")]
    copies = [
        {
            "station_id": "a",
            "copied_at": at(copied_at),
            "dateutc": str(at(second)),
            "tempf": raw_temp,
        }
        for copied_at, second, raw_temp in copy_values
    ]
    existing = [
        *make_series("tempf", dict.fromkeys([-20, 0, 20, 80], 40.0)),
        reading(60, tempf=4.0, uv=1),
    ]
    assert given(readings=existing, collector_copies=copies)("reconcile_copies") == [
        ("a", at(20), "only_stored", None),
        ("a", at(40), "only_copy", None),
        ("a", at(60), "different", 2),
    ]


def test_requests_extend_one_run_and_split_another(given):
    existing = steady(0, 1600, seq=5, windspeedmph=1.0, hourlyrainin=0.1)
    payloads = [
        make_request(200),
        make_request(800, "&windspeedmph=2"),
        make_request(1800, "&windspeedmph=2"),
    ]
    query = given(
        readings=existing, requests=make_log_rows("request", payloads, first_seq=4)
    )
    assert query("requests_to_longest_runs") == [
        ("a", "rain", 1, at(0), at(600), 600),
        ("a", "rain", 2, at(1000), at(1600), 600),
        ("a", "wind", 1, at(0), at(1800), 1800),
    ]


def test_firmware_period_spans_outages_and_nulls(given):
    versions = {0: "A", 20: None, 3 * DAY: "A", 4 * DAY: "", 5 * DAY: "A"}
    assert given(readings=make_series("stationtype", versions))("firmware_history") == [
        ("a", at(0), at(4 * DAY), "A", 2),
        ("a", at(4 * DAY), at(5 * DAY), "", 1),
        ("a", at(5 * DAY), None, "A", 1),
    ]


def test_stuck_sensor_requires_two_hours_without_outage(given):
    stuck = [*steady(0, 7200, tempf=40.0), reading(100)]
    too_short = steady(DAY, 7199, tempf=40.0)
    with_outage = steady(2 * DAY, 4000, tempf=40.0) + steady(
        2 * DAY + 4300, 4000, tempf=40.0
    )
    query = given(readings=stuck + too_short + with_outage)
    assert query("stuck_sensors") == [("a", at(0), at(7200), 40.0, 37)]


def test_wind_rose_rounds_to_nearest_compass_point(given):
    winds = [
        (0.0, None),
        (2.0, 11),
        (4.0, 349),
        (6.0, 360),
        (1.0, 12),
        (9.0, 361),
        (-1.0, 0),
    ]
    readings = [
        reading(t, windspeedmph=mph, winddir=direction)
        for t, (mph, direction) in enumerate(winds)
    ]
    assert given(readings=readings)("wind_rose") == [
        ("a", -1, 1, 0.2, 0.0),
        ("a", 0, 3, 0.6, 4.0),
        ("a", 1, 1, 0.2, 1.0),
    ]


def test_pressure_tendency_looks_back_180_to_210_minutes(given):
    pressures = {
        0: 30.0,
        1: 0.0,
        10_799: 29.0,
        10_800: 30.0005,
        12_600: 29.9,
        12_601: 29.0,
    }
    assert given(readings=make_series("baromrelin", pressures))(
        "pressure_tendency"
    ) == [
        ("a", at(0), None, None),
        ("a", at(10_799), None, None),
        ("a", at(10_800), at(0), 0.001),
        ("a", at(12_600), at(0), -0.1),
        ("a", at(12_601), None, None),
    ]


def test_resampling_does_not_interpolate_across_outages(given):
    temperatures = {0: 1.0, 250: 10.0, 300: None, 450: 30.0, 750: 0.0, 1049: 299.0}
    assert given(readings=make_series("tempf", temperatures))(
        "resample_temperature"
    ) == [
        ("a", at(0), 1.0, False),
        ("a", at(300), 15.0, True),
        ("a", at(900), approx(150.0), True),
    ]


def test_neighbour_check_requires_three_neighbours_and_flags_deviation_over_five_degrees(
    given,
):
    hourly_temps = {
        "a": [45.2, None, 46.001, 40.0, None],
        "b": [39.0, 39.0, 39.0, 39.0, 39.0],
        "c": [40.2, 40.0, 40.0, 40.0, 40.0],
        "d": [50.0, 50.0, 50.0, 999.0, 50.0],
        "e": [None, None, 42.0, None, None],
        "far": [0.0] * 5,
    }
    readings = [
        reading(hour * HOUR, station=station, tempf=value)
        for station, values in hourly_temps.items()
        for hour, value in enumerate(values)
    ]
    stations = list(map(placed, hourly_temps, [0, 1, 2, 3, 24.9, 25.1]))
    actual = given(readings=readings, stations=stations)("neighbour_check")
    assert [row[1:] for row in actual if row[0] == "a"] == [
        (at(0), 45.2, 40.2, 3, False),
        (at(HOUR), None, 40.0, 3, None),
        (at(2 * HOUR), 46.001, 41.0, 4, True),
    ]


def test_record_readings_keeps_ties_and_out_of_range_values_but_drops_nulls(given):
    readings = [
        *make_series("tempf", {0: -9999.0, 20: 50.0}),
        *make_series("windspeedmph", {40: 0, DAY: 0}),
    ]
    assert given(readings=readings)("record_readings") == [
        ("a", "max temp", at(20), 50.0),
        ("a", "max wind speed", at(40), 0.0),
        ("a", "max wind speed", at(DAY), 0.0),
        ("a", "min temp", at(0), -9999.0),
    ]


def test_flags_use_inclusive_thresholds_and_are_null_for_missing_measures(given):
    readings = [
        reading(0, hourlyrainin=0.0, windspeedmph=5.0, windgustmph=0.0, tempf=45.0),
        reading(1, hourlyrainin=0.01, windspeedmph=4.9, tempf=50.0),
        reading(2),
    ]
    assert [row[2:] for row in given(readings=readings)("flag_conditions")] == [
        (False, True, True, True, False, True),
        (True, True, False, False, True, False),
        (None, None, None, None, None, False),
    ]


def test_indoor_regression_requires_thirty_readings_and_two_distinct_outdoor_values(
    given,
):
    temps_by_station = {
        "fitted": [(0, 59), (0, 61), (10, 61), (10, 63)] * 8 + [(141, 0)],
        "level": [(0, 68), (10, 68)] * 15,
        "few": [(n, n) for n in range(29)],
        "stuck": [(5, n) for n in range(40)],
    }
    readings = [
        reading(second, station=station, tempf=outdoor, tempinf=indoor)
        for station, temp_pairs in temps_by_station.items()
        for second, (outdoor, indoor) in enumerate(temp_pairs)
    ]
    assert given(readings=readings)("indoor_response") == [
        ("fitted", 32, approx(0.2), approx(60), approx(0.5)),
        ("level", 30, approx(0), approx(68), None),
    ]


def test_rain_run_requires_ten_minutes_without_nulls_or_outages(given):
    rates = {0: 0.05, 299: 0.12345, 598: 0.22655, 600: 0.2, 601: None}
    too_short = steady(602, 599, hourlyrainin=1.0)
    after_outage = reading(1501, hourlyrainin=1.0)
    query = given(
        readings=[*make_series("hourlyrainin", rates), *too_short, after_outage]
    )
    local_times = [at("2023-02-01 02:00"), at("2023-02-01 02:10")]
    assert query("rain_runs") == [
        ("a", at(0), *local_times, 0.2, 0.2266, 600, "00:10:00")
    ]


def test_run_ranking_breaks_ties_by_start_time_then_station(given):
    durations = [700, 600, 800, 700, 600, 600, 90_000]
    readings_a = [
        row
        for n, s in enumerate(durations)
        for row in steady(n * HOUR, s, hourlyrainin=0.1)
    ]
    readings_b = steady(2 * HOUR, 800, station="B", hourlyrainin=0.1)
    query = given(
        readings=readings_a + readings_b, stations=[placed("a", 0, region="coast")]
    )
    assert query(
        "longest_rain_runs", "station_id", "position", "started_utc", "duration"
    )[1:] == [
        ("a", 1, at(6 * HOUR), "25:00:00"),
        ("a", 2, at(2 * HOUR), "00:13:20"),
        ("a", 3, at(0), "00:11:40"),
        ("a", 4, at(3 * HOUR), "00:11:40"),
        ("a", 5, at(HOUR), "00:10:00"),
    ]
    assert query(
        "fleet_longest_runs", "position", "station_id", "region", "started_utc"
    ) == [
        (1, "a", "coast", at(6 * HOUR)),
        (2, "B", None, at(2 * HOUR)),
        (3, "a", "coast", at(2 * HOUR)),
        (4, "a", "coast", at(0)),
        (5, "a", "coast", at(3 * HOUR)),
    ]


def test_rain_system_transitively_links_adjacent_runs_of_neighbours(given):
    starts = {"a": 0, "b": 600, "c": 1200, "d": 1801, "unlisted": 0}
    readings = [
        row
        for name in starts
        for row in steady(starts[name], 600, station=name, hourlyrainin=0.1)
    ]
    query = given(
        readings=readings, stations=list(map(placed, "abcd", [0, 20, 40, 60]))
    )
    assert query(
        "rain_systems",
        "station_id",
        "system_station_id",
        "system_started_utc",
        "n_runs",
    ) == [
        *((name, "a", at(0), 3) for name in "abc"),
        ("d", "d", at(1801), 1),
        ("unlisted", "unlisted", at(0), 1),
    ]


def test_validity_interval_ends_at_next_reading_of_same_station(given):
    readings = [reading(0), reading(400 * DAY), reading(20, station="b")]
    assert given(readings=readings)("close_intervals") == [
        ("a", at(0), at(400 * DAY)),
        ("a", at(400 * DAY), at("2050-01-01")),
        ("b", at(20), at("2050-01-01")),
    ]


def test_day_with_missing_measure_ends_streak(given):
    rain = make_series("dailyrainin", {0: 0.1, DAY: 0.2, 3 * DAY: 0.1, 4 * DAY: 0.0})
    wind = make_series("windspeedmph", {1: 4.999, 2: 5.0, DAY + 1: 4.9994})
    cold = make_series("tempf", {22 * HOUR - 1: 45.0, 22 * HOUR: 45.0, 2 * DAY: 45.1})
    assert given(readings=rain + wind + cold)("day_streaks") == [
        ("a", "cold", feb(1), feb(2), 2),
        ("a", "dry", feb(5), feb(5), 1),
        ("a", "rainy", feb(1), feb(2), 2),
        ("a", "rainy", feb(4), feb(4), 1),
        ("a", "windy", feb(1), feb(1), 1),
    ]


def test_daily_and_monthly_aggregates_use_station_time_zone(given):
    readings = [
        reading("2023-01-31 15:59:59"),
        reading(
            "2023-01-31 16:00",
            tempf=45.0,
            windspeedmph=1.0,
            windgustmph=9.0,
            dailyrainin=0.5,
        ),
        reading(0, tempf=55.0, windspeedmph=2.0, windgustmph=9.0, dailyrainin=0.25),
        reading(2 * DAY, tempf=-9999.0, dailyrainin=0.0),
        reading(2 * DAY + 1, tempf=65.0),
    ]
    query = given(readings=readings, stations=[placed("a", 0, time_zone="ROC")])
    assert set(query("localize_readings", "zone", "utc_offset_s")) == {
        ("ROC", 8 * HOUR)
    }
    assert query("daily_summary") == [
        ("a", date(2023, 1, 31), 1, *[None] * 7),
        ("a", feb(1), 2, 45.0, 55.0, 50.0, 1.5, 9.0, at("2023-01-31 16:00"), 0.5),
        ("a", feb(3), 2, -9999.0, 65.0, -4967.0, None, None, None, 0.0),
    ]
    assert query("monthly_summary") == [
        ("a", date(2023, 1, 1), 1, 0, 0, None, None, None),
        ("a", feb(1), 2, 1, 1, 0.5, 55.0, 60.0),
    ]
    assert query("daily_rainfall_own_zone") == [
        ("a", date(2023, 1, 31), 0, 0.0),
        ("a", feb(1), 2, 0.5),
        ("a", feb(2), 0, 0.0),
        ("a", feb(3), 1, 0.0),
    ]


def test_regional_rainfall_uses_median_of_gauges(given):
    rain = {"a": 0.0, "b": 1.0, "c": 1.0, "d": 0.5, "e": None, "unlisted": 0.25}
    readings = [
        reading(0, station=name, dailyrainin=inches) for name, inches in rain.items()
    ]
    stations = [placed(name, 0, region="coast") for name in "abcde"]
    assert given(readings=readings, stations=stations)("regional_rainfall") == [
        ("coast", feb(1), 4, 3, 0.75, 1.0, "b"),
        ("unknown", feb(1), 1, 1, 0.25, 0.25, "unlisted"),
    ]


def test_calendar_joins_keep_empty_periods(given):
    timestamps = ["2023-02-01 00:59:59", "2023-02-01 02:00:00"]
    readings = [
        reading(timestamps[0], **COMPLETE_MEASURES),
        reading(timestamps[1], tempf=41.0),
        reading("2000-01-01"),
    ]
    readings += make_series("dailyrainin", {0: 0.1, 22 * HOUR - 1: 0.2}, station="b")
    query = given(readings=readings)

    def get_station_a_hours(name):
        actual = query(name, "station_id", "hour", "dateutc", "tempf")
        return [
            (hour.hour, time, tempf)
            for station, hour, time, tempf in actual
            if station == "a"
        ]

    expected = [
        (0, at(timestamps[0]), 40.0),
        (1, None, None),
        (2, at(timestamps[1]), 41.0),
        (3, None, None),
    ]
    assert get_station_a_hours("join_hours") == expected
    expected[2] = (2, None, None)
    assert get_station_a_hours("join_hours_complete") == expected
    # In local time, station "a"'s readings fall on the evening before its first UTC date.
    assert query("join_days", "station_id", "day", "dailyrainin") == [
        ("a", feb(1), None),
        ("a", feb(2), None),
        ("b", feb(1), 0.1),
        ("b", feb(1), 0.2),
        ("b", feb(2), None),
        ("b", feb(3), None),
    ]


def test_longest_rain_streaks_exclude_incomplete_readings(given):
    counters = {
        0: 0.1,
        60: 0.1005,
        2 * HOUR: 0.2,
        2 * HOUR + 60: 0.5,
        3 * HOUR: 0.5,
        11_000: 0.0,
    }
    incomplete = make_series("dailyrainin", {HOUR: 0.1, HOUR + 60: 0.2})
    query = given(
        readings=make_series("dailyrainin", counters, **COMPLETE_MEASURES) + incomplete
    )
    assert query("longest_rain_streaks") == [
        ("a", 1, at(2 * HOUR), at(3 * HOUR), 0.3, 2, 11),
        ("a", 2, at(0), at(0), 0.001, 1, 10),
    ]


def test_empty_hours_tie_when_extreme_is_zero(given):
    readings = [
        reading("2023-02-01 00:10", tempf=40.0, windspeedmph=-1.0, windgustmph=3.0),
        reading("2023-02-01 01:10", tempf=90.0, windspeedmph=9.0),
    ]
    actual = given(readings=readings)("hourly_extremes_complete", "record_type", "hour")
    assert [(record_type, hour.hour) for record_type, hour in actual] == [
        ("max temp", 0),
        ("max wind gust", 0),
        ("max wind speed", 1),
        ("max wind speed", 2),
        ("min temp", 0),
        *(("rain", hour) for hour in range(3)),
    ]


def test_rainfall_map_weights_gauges_by_inverse_squared_distance(given):
    gauges = {
        "a": (0, 1.0),
        "twin": (0, 0.0),
        "b": (2, 5.0),
        "dumb": (1, None),
        "far": (25.1, 9.0),
    }
    readings = [
        reading(0, station=name, dailyrainin=rain) for name, (_, rain) in gauges.items()
    ]
    stations = [placed(name, km) for name, (km, _) in gauges.items()]
    actual = given(readings=readings, stations=stations)("rainfall_map")
    assert [row for row in actual if row[1:3] == (0, 0)] == [
        (feb(1), 0, 0, 3, 0.0, approx(1, 1e-5))
    ]
