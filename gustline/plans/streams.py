"""Queries that replay a recorded feed through a streaming job and return its output table.

The feed is replayed in several batches, and the stream is stopped and restarted between them.
"""

from pyspark.sql import DataFrame, SparkSession

from gustline.schema import READINGS
from gustline.sources.inputs import input_path, load, read_files
from gustline.sources.readings_table import ReadingsTable, write_readings
from gustline.sources.scratch import create_scratch_folder
from gustline.streaming import captures, collector, feed_rates, live_tables, silence
from gustline.streaming.replay import replay


def _create_workspace(spark: SparkSession, purpose: str) -> tuple[str, str, str]:
    """Create a scratch directory and return its root, readings table and stream output paths."""
    work_dir = create_scratch_folder(spark, purpose).path
    return work_dir, f"{work_dir}/readings", f"{work_dir}/output"


def stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log through the parser and return the appended typed readings."""
    work_dir, _, output_path = _create_workspace(spark, "stream-readings")
    requests = load(spark, data_dir, "requests")
    replay(
        requests,
        work_dir,
        lambda feed: collector.stream_readings(spark, feed, output_path),
    )
    return read_files(spark, output_path, READINGS)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of incoming readings and return the readings table."""
    work_dir, readings_path, _ = _create_workspace(spark, "stream-upsert")
    incoming_readings = load(spark, data_dir, "incoming_readings")
    replay(
        incoming_readings,
        work_dir,
        lambda feed: collector.stream_upsert(spark, feed, readings_path),
    )
    return ReadingsTable(spark, readings_path).read()


def stream_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming readings, forward-fill missing fields and return the readings table."""
    work_dir, readings_path, _ = _create_workspace(spark, "stream-carry-forward")
    replay(
        load(spark, data_dir, "incoming_readings"),
        work_dir,
        lambda feed: collector.stream_carry_forward(spark, feed, readings_path),
        order="ingest_seq",
    )
    return ReadingsTable(spark, readings_path).read()


def stream_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming readings into the historical readings and return each station's status."""
    work_dir, readings_path, status_path = _create_workspace(spark, "stream-status")
    write_readings(load(spark, data_dir, "readings"), readings_path)
    incoming_readings = load(spark, data_dir, "incoming_readings")
    replay(
        incoming_readings,
        work_dir,
        lambda feed: collector.stream_status(spark, feed, readings_path, status_path),
    )
    return collector.status_table(spark, status_path).read()


def collector_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the request log with the collector service and return the updated readings table."""
    work_dir, readings_path, status_path = _create_workspace(spark, "collector-service")
    write_readings(load(spark, data_dir, "readings"), readings_path)
    replay(
        load(spark, data_dir, "requests"),
        work_dir,
        lambda feed: collector.collector_service(
            spark, feed, readings_path, f"{work_dir}/quarantine", status_path
        ),
    )
    return ReadingsTable(spark, readings_path).read()


def capture_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream captures into the historical readings and return the updated table."""
    work_dir, readings_path, quarantine_path = _create_workspace(
        spark, "capture-service"
    )
    write_readings(load(spark, data_dir, "readings"), readings_path)
    replay(
        load(spark, data_dir, "captures"),
        work_dir,
        lambda feed: captures.capture_service(
            spark, feed, readings_path, quarantine_path
        ),
        order="ingest_seq",
    )
    return ReadingsTable(spark, readings_path).read()


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming readings and return the hourly rollup table."""
    work_dir, readings_path, hourly_path = _create_workspace(spark, "stream-hourly")
    incoming_readings = load(spark, data_dir, "incoming_readings")
    replay(
        incoming_readings,
        work_dir,
        lambda feed: live_tables.stream_hourly_rollup(
            spark, feed, readings_path, hourly_path
        ),
    )
    return live_tables.live_hourly_table(spark, hourly_path).read()


def stream_daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming readings and return the table of rainfall by local date."""
    work_dir, readings_path, daily_path = _create_workspace(spark, "stream-daily")
    stations_path = input_path(data_dir, "stations")
    replay(
        load(spark, data_dir, "incoming_readings"),
        work_dir,
        lambda feed: live_tables.stream_daily_rainfall(
            spark, feed, readings_path, daily_path, stations_path
        ),
    )
    return live_tables.live_daily_table(spark, daily_path).read()


def stream_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming readings and return the table of reporting segments."""
    work_dir, readings_path, segments_path = _create_workspace(spark, "stream-segments")
    incoming_readings = load(spark, data_dir, "incoming_readings")
    replay(
        incoming_readings,
        work_dir,
        lambda feed: live_tables.stream_segments(
            spark, feed, readings_path, segments_path
        ),
    )
    return live_tables.live_segments_table(spark, segments_path).read()


def stream_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming readings and return the table of wind and rain runs."""
    work_dir, readings_path, runs_path = _create_workspace(spark, "stream-runs")
    incoming_readings = load(spark, data_dir, "incoming_readings")
    replay(
        incoming_readings,
        work_dir,
        lambda feed: live_tables.stream_runs(spark, feed, readings_path, runs_path),
    )
    return live_tables.live_runs_table(spark, runs_path).read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and return alerts for stations that stop reporting."""
    work_dir, _, alerts_path = _create_workspace(spark, "stream-silence")
    requests = load(spark, data_dir, "requests")
    replay(
        requests,
        work_dir,
        lambda feed: silence.stream_silence_alerts(spark, feed, alerts_path),
    )
    return silence.alerts_table(spark, alerts_path).read()


def stream_feed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed requests, rejects and late reports per station and 15-minute window."""
    work_dir, _, rates_path = _create_workspace(spark, "stream-feed-rates")
    requests = load(spark, data_dir, "requests")
    replay(
        requests,
        work_dir,
        lambda feed: feed_rates.stream_feed_rates(spark, feed, rates_path),
    )
    return feed_rates.feed_rates_table(spark, rates_path).read()
