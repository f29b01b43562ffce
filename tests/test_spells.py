"""Test segments, runs and storms against hand-computed results."""

from gustline.operators import availability, labels, runs, segments, storms
from gustline.schema import STATIONS
from tests.support import DAY, at, make_dataframe, reading, rows

OPEN_END = at("2050-01-01")


def steady(start, end, station="a", **fields):
    """Return one reading per minute from `start` to `end` inclusive, both in seconds."""
    return [
        reading(second, station=station, **fields)
        for second in range(start, end + 1, 60)
    ]


def test_gap_of_exactly_five_minutes_starts_new_segment(spark):
    readings_df = make_dataframe(spark, map(reading, [0, 20, 319, 619, 639]))
    assert [gap for *_, gap in rows(segments.reading_gaps(readings_df))] == [
        0,
        20,
        299,
        300,
        20,
    ]
    segments_df = segments.segments(readings_df)
    assert rows(segments_df) == [
        ("a", at(0), at(619), 0),
        ("a", at(619), OPEN_END, 300),
    ]
    assigned = rows(
        segments.assign_segments(readings_df, segments_df), "dateutc", "segment_start"
    )
    assert [start for _, start in assigned] == [at(0)] * 3 + [at(619)] * 2


def test_reading_at_default_end_date_has_no_segment_but_is_labelled(spark):
    readings_df = make_dataframe(
        spark, map(reading, ["2049-12-31 23:59:40", "2050-01-01 00:00:00"])
    )
    assigned_df = segments.assign_segments(readings_df, segments.segments(readings_df))
    assert rows(assigned_df, "dateutc") == [(at("2049-12-31 23:59:40"),)]
    assert rows(labels.run_labels(readings_df), "ordinal", "wind_run_id") == [
        (1, 0),
        (2, 0),
    ]


def test_zero_speed_null_or_outage_ends_wind_run(spark):
    speeds = {0: 2.0, 20: 3.0, 40: 0.0, 60: None, 80: 4.0, 400: 5.0, 420: 0.0}
    readings_df = make_dataframe(
        spark, [reading(second, windspeedmph=mph) for second, mph in speeds.items()]
    )
    labels_df = labels.run_labels(readings_df)
    assert [row[1] for row in rows(labels_df, "ordinal", "wind_run_id")] == [
        0,
        0,
        2,
        3,
        2,
        5,
        6,
    ]
    active_df = labels.get_active_readings(
        labels.attach_run_labels(readings_df, labels_df)
    )
    assert rows(active_df, "run_id", "value") == [
        (0, 2.0),
        (0, 3.0),
        (2, 4.0),
        (5, 5.0),
    ]
    runs_df = runs.find_wind_runs(readings_df, min_duration_s=0)
    assert rows(runs_df, "started_utc", "duration_s", "avg_value") == [
        (at(0), 20, 2.5),
        (at(80), 0, 4.0),
        (at(400), 0, 5.0),
    ]


def test_run_longer_than_24_hours_ranks_first(spark):
    intervals = [(0, 1740), (10_000, 11_800), (20_000, 107_000)]
    readings_df = make_dataframe(
        spark,
        [r for interval in intervals for r in steady(*interval, windspeedmph=1.0)],
    )
    assert rows(
        runs.longest_wind_runs(readings_df), "position", "duration", "started_local"
    ) == [
        (1, "24:10:00", at("2023-02-01 07:33:20")),
        (2, "00:30:00", at("2023-02-01 04:46:40")),
    ]


def test_run_ids_are_stable_across_days(spark):
    calm_then_windy = steady(0, 540, windspeedmph=0.0) + steady(
        600, 3 * DAY, windspeedmph=1.0
    )
    labels_df = labels.run_labels(make_dataframe(spark, calm_then_windy))
    assert rows(labels_df.groupBy("wind_run_id").count()) == [
        (0, 10),
        (10, 3 * 1440 - 9),
    ]


def test_storm_requires_minimum_wind_and_rain_durations(spark):
    wind = {"windspeedmph": 1.0}
    wind_and_rain = {"windspeedmph": 1.0, "hourlyrainin": 0.2}
    long_wind = steady(0, 1740, **wind, windgustmph=50.0)
    long_wind += steady(1800, 1920, **wind_and_rain, windgustmph=9.0)
    long_rain = steady(1980, 2400, hourlyrainin=0.7)
    short_wind = steady(10_000, 11_200, **wind_and_rain)
    storms_df = storms.find_wind_driven_rain(
        make_dataframe(spark, long_wind + long_rain + short_wind)
    )
    assert rows(storms_df) == [("a", at(1800), at(1920), 120, 9.0, 0.2)]


def test_uptime_splits_at_midnight_and_includes_dates_without_readings(spark):
    times = ["2023-02-01 23:59:00", "2023-02-02 00:02:00", "2023-02-04 00:00:00"]
    uptime_df = availability.station_uptime(make_dataframe(spark, map(reading, times)))
    assert [row[2:] for row in rows(uptime_df)] == [
        (1, 60, 0),
        (1, 120, 1),
        (0, 0, 0),
        (1, 0, 0),
    ]


def test_adjacent_outages_are_not_concurrent(spark):
    times = {"a": [0, 600, 1200], "b": [1200, 1800], "c": [1799, 2400]}
    readings_df = make_dataframe(
        spark, [reading(t, station=name) for name in times for t in times[name]]
    )
    outages_df = availability.compute_concurrent_outages(
        readings_df, make_dataframe(spark, [], STATIONS)
    )
    assert rows(outages_df) == [("unknown", at(0).date(), 3, 2, 2401)]
