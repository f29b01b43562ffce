"""Test streaming jobs across micro-batches and crash recovery, using synthetic requests."""

import random
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gustline.operators.runs import find_runs
from gustline.schema import CAPTURES, INCOMING_READINGS, REQUESTS, STATIONS
from gustline.sources.readings_table import ReadingsTable, scan_readings, write_readings
from gustline.streaming import captures, collector, feed_rates, live_tables, silence
from gustline.streaming.feed import FileStreamSource
from gustline.streaming.replay import replay
from gustline.streaming.upkeep import CompactionScheduler
from tests.support import (
    DAY,
    at,
    list_data_files,
    make_dataframe,
    make_log_rows,
    reading,
    rows,
    write_parquet_file,
)

MIDNIGHT = 14 * 3600


class CrashingStreamSource(FileStreamSource):
    """Stream source that fails after processing a micro-batch, just before Spark commits it."""

    def for_each_batch(self, spark, schema, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise ConnectionError("lost the cluster")

        return super().for_each_batch(spark, schema, process_then_fail)


@pytest.fixture
def feed(tmp_path):
    return FileStreamSource(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stream(spark, feed):
    """Return a factory for runners that land records, crash before commit and retry the batch."""
    crashing_source = CrashingStreamSource(feed.landing, feed.checkpoint)

    def make_runner(job, *args, schema=INCOMING_READINGS):
        def run_batch(*records):
            write_parquet_file(Path(feed.landing), records, schema)
            with pytest.raises(StreamingQueryException, match="lost the cluster"):
                job(spark, crashing_source, *args).awaitTermination()
            job(spark, feed, *args).awaitTermination()

        return run_batch

    return make_runner


def request(second):
    return f"/?dateutc={at(second):%Y-%m-%d+%H:%M:%S}&tempf={second}"


def test_parsed_readings_are_appended_once_across_restarts(spark, feed, output):
    for seconds in ([0, 0], [20], []):
        for second in seconds:
            write_parquet_file(
                Path(feed.landing),
                make_log_rows("request", [request(second), "x"]),
                REQUESTS,
            )
        query = collector.stream_readings(spark, replace(feed, max_files=1), output)
        query.awaitTermination()
        assert sum(
            progress.numInputRows > 0 for progress in query.recentProgress
        ) == len(seconds)
    assert rows(spark.read.parquet(output), "tempf") == [(0.0,), (0.0,), (20.0,)]


def test_replay_delivers_all_rows_when_ingest_seq_exceeds_double_precision(
    spark, tmp_path, table
):
    readings_df = make_dataframe(spark, [reading(i, seq=2**60 + i) for i in range(5)])
    start_query = partial(collector.stream_upsert, spark, table_path=table)
    replay(readings_df, str(tmp_path), start_query, order="ingest_seq")
    assert scan_readings(spark, table).count() == 5


def test_running_stream_processes_new_files(spark, feed, table):
    write_parquet_file(
        Path(feed.landing),
        [reading(0, seq=2, tempf=2.0), reading(DAY)],
        INCOMING_READINGS,
    )
    query = collector.stream_upsert(spark, replace(feed, every_s=1), table)
    try:
        query.processAllAvailable()
        next_day_files = {
            name for name in list_data_files(table) if "2023-02-02" in name
        }
        write_parquet_file(
            Path(feed.landing), [reading(0, tempf=1.0), reading(20)], INCOMING_READINGS
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(scan_readings(spark, table), "tempf") == [(2.0,), (None,), (None,)]
    assert next_day_files <= list_data_files(table)


def test_status_does_not_double_count_retries_or_updates(spark, stream, table, output):
    write_readings(make_dataframe(spark, [reading(0)]), table)
    run_batch = stream(collector.stream_status, table, output)
    run_batch(reading(20, seq=2))
    assert rows(spark.read.parquet(output), "n_readings", "dateutc") == [(2, at(20))]
    run_batch(reading(40, seq=3), reading(0, seq=4))
    assert rows(spark.read.parquet(output), "n_readings", "dateutc") == [(3, at(0))]


def test_collector_quarantines_once_and_compacts_when_due(spark, stream, table, output):
    for second in (-DAY, 20 - DAY):
        ReadingsTable(spark, table).append(
            make_dataframe(spark, [reading(second, seq=0)])
        )
    paths = (table, f"{table}-quarantine", output)
    invalid, first, second = make_log_rows(
        "request", ["/robots.txt", request(0), request(20)]
    )

    stream(collector.collector_service, *paths, 3600, schema=REQUESTS)(invalid, first)
    assert len(list_data_files(table)) == 3
    stream(collector.collector_service, *paths, 0, schema=REQUESTS)(invalid, second)
    assert len(list_data_files(table)) == 2
    assert rows(spark.read.parquet(paths[1]), "request") == [("/robots.txt",)]
    assert rows(spark.read.parquet(output), "n_readings", "tempf") == [(4, 20.0)]


def test_subsequent_compactions_only_check_recently_written_partitions(
    spark, feed, table
):
    readings_table = ReadingsTable(spark, table)

    def write_small_files(start):
        return [
            partition
            for n in range(2)
            for partition in readings_table.merge(
                make_dataframe(spark, [reading(start + n)])
            )
        ]

    CompactionScheduler(
        readings_table, feed, every_s=0, whole_table_first=True
    ).after_batch([])
    write_small_files(0)
    CompactionScheduler(
        readings_table, feed, every_s=3600, whole_table_first=True
    ).after_batch(write_small_files(DAY))
    assert len(list_data_files(table)) == 4
    CompactionScheduler(
        readings_table, feed, every_s=0, whole_table_first=True
    ).after_batch([])
    assert sorted(Path(name).parent.name[-2:] for name in list_data_files(table)) == [
        "01",
        "01",
        "02",
    ]


def test_forward_fill_spans_batches_and_never_fills_backwards(spark, stream, table):
    run_batch = stream(collector.stream_carry_forward, table)
    unfillable = reading(0, seq=1)
    fillable = reading(40, seq=3)
    run_batch(unfillable, reading(20, seq=2, uv=2), fillable)
    run_batch(reading(0, station="b"), fillable)
    run_batch(unfillable, reading(60, seq=4), reading(80, seq=5, uv=5))
    stored = rows(scan_readings(spark, table), "station_id", "ingest_seq", "uv")
    assert [uv for *_, uv in stored] == [None, 2, 2, 2, 5, None]


def test_captures_are_forward_filled_and_deduplicated_across_batches(
    spark, stream, table, output
):
    query_strings = [
        "uv=1",
        request(0)[2:],
        "uv=2",
        request(20)[2:],
        "dateutc=now&uv=3",
        request(40)[2:],
    ]
    payloads = [f"GET /?stationtype=A&{params} HTTP/1.1\n" for params in query_strings]
    missing_timestamp, first, correction, second, bad_timestamp, third = make_log_rows(
        "capture", payloads
    )
    write_readings(
        make_dataframe(spark, [reading(20, seq=4, uv=9), reading(60, uv=9)]), table
    )
    run_batch = stream(captures.capture_service, table, output, schema=CAPTURES)
    run_batch(missing_timestamp, first, correction, second, bad_timestamp)
    run_batch(missing_timestamp, correction, second, third, third)
    stored = rows(scan_readings(spark, table), "dateutc", "ingest_seq", "uv")
    assert stored == [(at(0), 3, 2), (at(20), 4, 2), (at(40), 6, 3), (at(60), 1, 9)]
    quarantined = rows(spark.read.parquet(output), "ingest_seq", "reason")
    assert quarantined == [(1, "missing_timestamp"), (5, "bad_timestamp")]


def test_correction_lowers_hourly_maximum(spark, stream, table, output):
    run_batch = stream(live_tables.stream_hourly_rollup, table, output)
    run_batch(reading(0, windgustmph=80.0), reading(20, windgustmph=8.0), reading(DAY))
    assert rows(spark.read.parquet(output), "max_gust_mph") == [(0.0,), (80.0,)]
    next_day_files = {name for name in list_data_files(output) if "2023-02-02" in name}
    run_batch(reading(0, seq=2))
    assert rows(spark.read.parquet(output), "max_gust_mph") == [(0.0,), (8.0,)]
    assert next_day_files <= list_data_files(output)


def test_local_day_aggregates_both_utc_date_partitions(
    spark, stream, tmp_path, table, output
):
    write_readings(make_dataframe(spark, []), table, shards=3)
    tokyo_station = {"station_id": "a", "time_zone": "Asia/Tokyo"}
    stations_path = write_parquet_file(tmp_path / "stations", [tokyo_station], STATIONS)
    run_batch = stream(live_tables.stream_daily_rainfall, table, output, stations_path)
    other_readings = [reading(MIDNIGHT, station=name) for name in "bcdef"]
    run_batch(
        reading(MIDNIGHT - 60, dailyrainin=0.2),
        reading(MIDNIGHT, dailyrainin=9.0),
        *other_readings,
    )
    run_batch(reading(MIDNIGHT, seq=2, dailyrainin=0.1))
    daily_rows = rows(spark.read.parquet(output), "station_id", "n_readings", "rain_in")
    assert daily_rows == [("a", 2, 0.2)] + [(name, 1, 0.0) for name in "bcdef"]


def test_late_reading_merges_stored_and_new_segments(spark, stream, table, output):
    write_readings(make_dataframe(spark, [reading(MIDNIGHT - 150)]), table)
    run_batch = stream(live_tables.stream_segments, table, output)
    run_batch(reading(MIDNIGHT + 150))
    assert spark.read.parquet(output).count() == 2
    run_batch(reading(MIDNIGHT - 1))
    expected = [("a", at(MIDNIGHT - 150), at(MIDNIGHT + 150), 3)]
    assert rows(spark.read.parquet(output).drop("date_utc")) == expected


def test_long_segment_is_extended_without_reading_old_partitions(
    spark, stream, feed, table, output
):
    run_batch = stream(live_tables.stream_segments, table, output, DAY - 1)
    run_batch(reading(0, station="b"), *(reading(n * DAY // 2) for n in range(12)))
    unaffected_files = {
        name for name in list_data_files(output) if "2023-02-01" in name
    }
    for folder in (Path(table), Path(feed.checkpoint, "memory", "pieces")):
        for file in folder.glob("date_utc=2023-02-0[1-4]/part-*"):
            # Corrupt the file so that any batch that reads it fails.
            file.write_bytes(b"not parquet")
    run_batch(reading(6 * DAY))
    assert rows(live_tables.live_segments_table(spark, output).read()) == [
        ("a", at(0), at(6 * DAY), 13),
        ("b", at(0), at(0), 1),
    ]
    assert unaffected_files and unaffected_files <= list_data_files(output)


def test_live_runs_match_full_recompute_after_every_batch(spark, feed, table, output):
    rng, gap_s = random.Random(1), 30_000
    for batch_id, (first_slot, batch_size) in enumerate(
        [(0, 150), (0, 60), (30, 25), (12, 9)]
    ):
        batch = [
            reading(
                rng.randrange(first_slot, 40) * 10_000,
                batch_id * 1000 + i,
                rng.choice("abc"),
                windspeedmph=rng.choice([0.0, *map(float, range(1, 12))]),
                hourlyrainin=rng.choice([None, 0.1, 0.2]),
            )
            for i in range(batch_size)
        ]
        write_parquet_file(Path(feed.landing), batch, INCOMING_READINGS)
        live_tables.stream_runs(
            spark, feed, table, output, gap_s, shards=2
        ).awaitTermination()
        expected_df = find_runs(scan_readings(spark, table), gap_s=gap_s).drop(
            "avg_value"
        )
        assert rows(
            live_tables.live_runs_table(spark, output, shards=2).read()
        ) == rows(expected_df)


def test_run_split_by_correction_is_deleted(spark, stream, table, output):
    run_batch = stream(live_tables.stream_runs, table, output)
    run_batch(
        *(
            reading(MIDNIGHT + offset, hourlyrainin=0.1)
            for offset in range(-400, 401, 100)
        )
    )
    assert rows(spark.read.parquet(output), "kind", "duration_s") == [("rain", 800)]
    run_batch(reading(MIDNIGHT, seq=2, hourlyrainin=0.0))
    assert spark.read.parquet(output).isEmpty()


def test_alert_stays_open_while_station_is_silent(spark, stream, output):
    def read_alerts():
        return rows(silence.alerts_table(spark, output).read())

    run_batch = stream(silence.stream_silence_alerts, output, schema=REQUESTS)
    run_batch(reading(0.5), *(reading(t, station="steady") for t in (100, 300.499999)))
    assert read_alerts() == []
    run_batch(reading(300.5, station="steady"))
    assert read_alerts() == [("a", at(0.5), None)]
    run_batch(reading(400), reading(-1000))
    assert read_alerts() == [("a", at(0.5), at(400))]


def test_feed_rates_count_each_request_once_across_restarts(spark, feed, output):
    valid, invalid, late = make_log_rows(
        "request", [request(0), "/robots.txt", request(-600)]
    )
    for records in ([valid, invalid, invalid], [valid, late]):
        write_parquet_file(Path(feed.landing), records, REQUESTS)
        feed_rates.stream_feed_rates(spark, feed, output).awaitTermination()
    assert rows(feed_rates.feed_rates_table(spark, output).read()) == [
        ("a", at(0), 3, 1, 1)
    ]


def test_feed_rates_include_logs_arriving_one_day_late(spark, stream, output):
    run_batch = stream(feed_rates.stream_feed_rates, output, schema=REQUESTS)
    run_batch(reading(0, seq=1), reading(DAY, seq=3))
    run_batch(reading(1, seq=2), reading(0, station="b"))
    counts_df = feed_rates.feed_rates_table(spark, output).read()
    assert rows(counts_df, "station_id", "window_start", "n_requests") == [
        ("a", at(0), 2),
        ("a", at(DAY), 1),
        ("b", at(0), 1),
    ]
