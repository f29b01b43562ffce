"""Analysis tables maintained incrementally from a stream of typed reports and corrections.

A correction can lower a maximum or split a run, which a running aggregate cannot handle. Each
batch is therefore upserted into a readings table, and the affected hours or days are recomputed
for each station. The first batch also backfills from any existing readings. From then on the
stream must be that table's only writer.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from gustline.defaults import ANALYSIS_START, OUTAGE_GAP_S
from gustline.functions.clock import (
    DAY_S,
    HOUR_S,
    to_epoch_day,
    to_epoch_hour,
    bucket_index,
)
from gustline.operators import runs, segments
from gustline.operators.climate import aggregate_by_local_day
from gustline.operators.filters import filter_readings_since
from gustline.operators.register import localize_readings
from gustline.operators.rollups import HOURLY, aggregate_observed_hours
from gustline.operators.spreading import likely_in, join_station_lookup
from gustline.operators.stretches import StretchRule
from gustline.schema import (
    BIGINT,
    DOUBLE,
    TIMESTAMP,
    READING_KEY,
    STATIONS,
    STRING,
    build_schema,
)
from gustline.sources.dated_table import (
    DatePartitionedTable,
    PartitionLayout,
    Partition,
    partition_by_utc_date,
)
from gustline.sources.inputs import read_files
from gustline.sources.readings_table import ReadingsTable
from gustline.sources.scratch import cached
from gustline.sources.task_sizes import bounded_tasks
from gustline.streaming.feed import FileStreamSource
from gustline.streaming.upkeep import CompactionScheduler

DAILY_RAIN_SCHEMA = build_schema(
    station_id=STRING,
    day=DateType(),
    n_readings=BIGINT,
    rain_in=DOUBLE,
    last_utc=TIMESTAMP,
)
SEGMENTS_SCHEMA = build_schema(
    station_id=STRING, segment_start=TIMESTAMP, last_utc=TIMESTAMP, n_readings=BIGINT
)
RUNS_SCHEMA = build_schema(
    station_id=STRING,
    kind=STRING,
    started_utc=TIMESTAMP,
    ended_utc=TIMESTAMP,
    duration_s=BIGINT,
    max_value=DOUBLE,
)

# Upper bound on a time zone's UTC offset change within one day.
_CLOCK_CHANGE_S = 3 * HOUR_S
_MAX_EPOCH_S = ((date.max - date(1970, 1, 1)).days + 1) * DAY_S - 1


def _start_merge_stream(
    feed: FileStreamSource,
    readings: ReadingsTable,
    refresh: Callable[[DataFrame, list[Partition]], None],
) -> StreamingQuery:
    """Merge each batch, then call ``refresh`` with its keys and the affected partitions."""
    has_history = bool(readings.periods())
    compactor = CompactionScheduler(readings, feed)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_partitions = readings.merge(batch)
        if batch_id == 0 and has_history:
            keys = readings.read().select(*READING_KEY)
            with bounded_tasks(readings.spark, n_rows=keys.count()):
                refresh(keys, readings.partitions_of(keys))
        else:
            refresh(batch.select(*READING_KEY), affected_partitions)
        compactor.after_batch(affected_partitions)

    return feed.for_each_batch(readings.spark, readings.schema, process_batch)


def live_hourly_table(
    spark: SparkSession, path: str, shards: int = 1
) -> DatePartitionedTable:
    """Return the output table of :func:`stream_hourly_rollup`, sharded like the readings table."""
    return DatePartitionedTable(
        spark,
        path,
        HOURLY,
        ["station_id", "hour"],
        partition_by_utc_date("hour", shards),
    )


def stream_hourly_rollup(
    spark: SparkSession,
    feed: FileStreamSource,
    table_path: str,
    output_path: str,
    since: date = ANALYSIS_START,
    shards: int = 1,
) -> StreamingQuery:
    """Maintain rain, wind and temperature aggregates for every hour that has a reading."""
    readings = ReadingsTable(spark, table_path, shards).create_if_absent()
    hourly = live_hourly_table(spark, output_path, readings.layout.shards)
    compactor = CompactionScheduler(hourly, feed, "hourly")

    def refresh(keys: DataFrame, affected_partitions: list[Partition]) -> None:
        affected_readings = likely_in(
            readings.read(affected_partitions),
            keys,
            "station_id",
            to_epoch_hour("dateutc"),
        )
        with cached(aggregate_observed_hours(affected_readings, since)) as updates:
            compactor.after_batch(
                hourly.upsert(updates, partitions=affected_partitions)
            )

    return _start_merge_stream(feed, readings, refresh)


def live_daily_table(
    spark: SparkSession, path: str, shards: int = 1
) -> DatePartitionedTable:
    """Return the output table of :func:`stream_daily_rainfall`, sharded like the readings table."""
    layout = PartitionLayout("date_local", F.col("day"), shards)
    return DatePartitionedTable(
        spark, path, DAILY_RAIN_SCHEMA, ["station_id", "day"], layout
    )


def _get_affected_local_days(keys: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station and local ``day`` in ``keys``, once per UTC date the day may overlap."""
    day_start = F.unix_date("local_date").cast("long") * DAY_S - F.col("utc_offset_s")
    day_end = F.least(day_start + DAY_S + _CLOCK_CHANGE_S, F.lit(_MAX_EPOCH_S))
    epoch_days = F.sequence(
        bucket_index(day_start - _CLOCK_CHANGE_S, DAY_S), bucket_index(day_end, DAY_S)
    )
    return (
        localize_readings(keys, stations)
        .select(
            "station_id",
            F.col("local_date").alias("day"),
            F.explode(epoch_days).alias("number"),
        )
        .distinct()
        .withColumn("dateutc", F.timestamp_seconds(F.col("number") * DAY_S))
    )


def stream_daily_rainfall(
    spark: SparkSession,
    feed: FileStreamSource,
    table_path: str,
    output_path: str,
    stations_path: str,
    since: date = ANALYSIS_START,
    shards: int = 1,
) -> StreamingQuery:
    """Maintain daily rainfall in each station's local time zone, for every day with a reading."""
    readings = ReadingsTable(spark, table_path, shards).create_if_absent()
    daily = live_daily_table(spark, output_path, readings.layout.shards)
    compactor = CompactionScheduler(daily, feed, "daily")

    def refresh(keys: DataFrame, _: list[Partition]) -> None:
        stations = read_files(spark, stations_path, STATIONS)
        with cached(
            _get_affected_local_days(filter_readings_since(keys, since), stations)
        ) as affected_days:
            candidate_readings = readings.read(readings.partitions_of(affected_days))
            affected_readings = likely_in(
                candidate_readings, affected_days, "station_id", to_epoch_day("dateutc")
            )
            daily_stats = aggregate_by_local_day(
                affected_readings, stations, since
            ).join(affected_days, ["station_id", "day"], "semi")
            # One report recomputes its station's whole day, so size tasks by the stored row count.
            with (
                bounded_tasks(spark, n_rows=candidate_readings.count()),
                cached(
                    daily_stats.fillna({"rain_in": 0.0})[DAILY_RAIN_SCHEMA.names]
                ) as updates,
            ):
                compactor.after_batch(daily.upsert(updates))

    return _start_merge_stream(feed, readings, refresh)


def _stream_intervals(
    feed: FileStreamSource,
    readings: ReadingsTable,
    output: DatePartitionedTable,
    end_column: str,
    rule: StretchRule,
    build_spans: Callable[[DataFrame], DataFrame],
    format_output: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Maintain a table of intervals, partitioned on ``end_column``, from per-day fragments.

    Fragments are stored in the checkpoint, each with the running aggregates of its interval. A
    batch recomputes the fragments for a station's affected days, then resumes merging at the
    station's ``cutoff``, just before the first affected day. The cost of a batch therefore does
    not grow with the table's history or with the length of an open interval.
    """
    fragments_table = DatePartitionedTable(
        readings.spark,
        f"{feed.checkpoint}/memory/pieces",
        rule.with_progress(
            rule.pieces(build_spans(readings.read([])))
        ).schema.toNullable(),
        [*rule.keys, "start"],
        partition_by_utc_date(F.timestamp_seconds("start"), readings.layout.shards),
    )
    fragments_table.recover()
    output.recover()

    def refresh(keys: DataFrame, affected_partitions: list[Partition]) -> None:
        if not affected_partitions:
            return
        join_keys = ["station_id", "block"]
        affected_days = keys.select(
            "station_id", to_epoch_day("dateutc").alias("block")
        ).distinct()
        cutoff = F.col("first_day") * DAY_S - rule.gap

        def read_since_cutoff(
            table: DatePartitionedTable, end: Column, first_days: DataFrame
        ) -> DataFrame:
            rows = table.read(
                table.partitions_from(
                    affected_partitions, days_before=rule.gap // DAY_S + 1
                )
            )
            return join_station_lookup(
                rows, first_days, bucket_index(end, DAY_S)
            ).filter(end >= cutoff)

        with cached(affected_days):
            first_days = affected_days.groupBy("station_id").agg(
                F.min("block").alias("first_day")
            )
            affected_readings = likely_in(
                readings.read(affected_partitions),
                keys,
                "station_id",
                to_epoch_day("dateutc"),
            )
            recomputed_fragments = rule.pieces(build_spans(affected_readings)).join(
                affected_days, join_keys, "semi"
            )
            stored_fragments = read_since_cutoff(
                fragments_table, F.col("end"), first_days
            ).withColumn("is_past", F.col("block") < F.col("first_day"))
            fragments_to_replace = stored_fragments.filter(~F.col("is_past"))
            fragments = (
                rule.resumed(stored_fragments.filter("is_past"))
                .unionByName(
                    fragments_to_replace.join(affected_days, join_keys, "anti")
                )
                .unionByName(
                    recomputed_fragments.withColumn("is_past", F.lit(False)),
                    allowMissingColumns=True,
                )
            )
            with cached(fragments.drop("progress", "first_day")) as fragments:
                existing_intervals = read_since_cutoff(
                    output, F.unix_seconds(end_column), first_days
                )
                output.replace(
                    existing_intervals, format_output(rule.stitch(fragments))
                )
                fragments_table.replace(
                    fragments_to_replace,
                    rule.with_progress(fragments).filter(~F.col("is_past")),
                )

    return _start_merge_stream(feed, readings, refresh)


def live_segments_table(
    spark: SparkSession, path: str, shards: int = 1
) -> DatePartitionedTable:
    """Return the output table of :func:`stream_segments`, sharded like the readings table."""
    key = ["station_id", "segment_start"]
    return DatePartitionedTable(
        spark, path, SEGMENTS_SCHEMA, key, partition_by_utc_date("last_utc", shards)
    )


def stream_segments(
    spark: SparkSession,
    feed: FileStreamSource,
    table_path: str,
    output_path: str,
    gap_s: int = OUTAGE_GAP_S,
    shards: int = 1,
) -> StreamingQuery:
    """Maintain segments of continuous reporting. A late reading can fill an outage gap."""

    def format_segments(intervals: DataFrame) -> DataFrame:
        return intervals.withColumns(
            {
                "segment_start": F.timestamp_seconds("start"),
                "last_utc": F.timestamp_seconds("end"),
            }
        )

    readings = ReadingsTable(spark, table_path, shards).create_if_absent()
    output = live_segments_table(spark, output_path, readings.layout.shards)
    rule = segments.build_segment_rule(gap_s)
    build_spans = partial(segments.reporting_spans, gap_s=gap_s)
    return _stream_intervals(
        feed, readings, output, "last_utc", rule, build_spans, format_segments
    )


def live_runs_table(
    spark: SparkSession, path: str, shards: int = 1
) -> DatePartitionedTable:
    """Return the output table of :func:`stream_runs`, sharded like the readings table."""
    key = ["station_id", "kind", "started_utc"]
    return DatePartitionedTable(
        spark, path, RUNS_SCHEMA, key, partition_by_utc_date("ended_utc", shards)
    )


def stream_runs(
    spark: SparkSession,
    feed: FileStreamSource,
    table_path: str,
    output_path: str,
    gap_s: int = OUTAGE_GAP_S,
    shards: int = 1,
) -> StreamingQuery:
    """Maintain the table of windy and rainy runs, including those still in progress."""
    readings = ReadingsTable(spark, table_path, shards).create_if_absent()
    output = live_runs_table(spark, output_path, readings.layout.shards)
    rule = runs.build_run_rule(gap_s=gap_s)
    return _stream_intervals(
        feed, readings, output, "ended_utc", rule, runs.run_spans, runs.describe_runs
    )
