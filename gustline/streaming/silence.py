"""Alerts for stations that have stopped sending."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.defaults import OUTAGE_GAP_S
from gustline.functions.clock import DAY_S, bucket_index
from gustline.operators.stretches import StretchRule
from gustline.schema import BIGINT, TIMESTAMP, REQUESTS, STRING, build_schema
from gustline.sources.dated_table import DatePartitionedTable, partition_by_utc_date
from gustline.sources.scratch import cached
from gustline.streaming.feed import FileStreamSource
from gustline.streaming.memory import BatchStateStore
from gustline.streaming.upkeep import CompactionScheduler

ALERTS_SCHEMA = build_schema(
    station_id=STRING, last_seen=TIMESTAMP, resumed_at=TIMESTAMP
)

_LAST_SEEN_SCHEMA = build_schema(station_id=STRING, heard_us=BIGINT)
_SECOND_US = 10**6


def alerts_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the alerts table. An alert with a null ``resumed_at`` is still open."""
    return DatePartitionedTable(
        spark,
        path,
        ALERTS_SCHEMA,
        ["station_id", "last_seen"],
        partition_by_utc_date("last_seen"),
    )


def _get_changed_alerts(
    state_df: DataFrame, events_df: DataFrame, silence_us: int
) -> DataFrame:
    """Return the alerts that a batch opens or closes.

    ``events_df`` holds the batch's timestamps, flagged ``is_new``, and each station's previous
    last-seen timestamp from ``state_df``.
    """
    latest_us, prev_latest_us = events_df.agg(
        F.max("heard_us"), F.max(F.when(~F.col("is_new"), F.col("heard_us")))
    ).first()
    spans_df = events_df.groupBy(
        "station_id", bucket_index("heard_us", silence_us).alias("slot")
    ).agg(
        F.min("heard_us").alias("start"),
        F.max("heard_us").alias("end"),
        F.max("is_new").alias("is_new"),
    )
    session_rule = StretchRule(
        gap=silence_us, totals={"is_new": F.max}, block=DAY_S * _SECOND_US
    )
    end = F.col("end")
    is_silent = F.coalesce("next_start", F.lit(latest_us)) - end >= silence_us
    still_open = F.col("next_start").isNull() & ~F.col("is_new")
    already_raised = still_open & (F.lit(prev_latest_us) - end >= silence_us)
    return (
        session_rule.stretches(spans_df)
        .filter(is_silent & ~already_raised)
        .join(state_df, "station_id", "left")
        .filter(F.col("heard_us").isNull() | (end >= F.col("heard_us")))
        .select(
            "station_id",
            F.timestamp_micros(end).alias("last_seen"),
            F.timestamp_micros("next_start").alias("resumed_at"),
        )
    )


def stream_silence_alerts(
    spark: SparkSession,
    feed: FileStreamSource,
    output_path: str,
    silence_s: int = OUTAGE_GAP_S,
) -> StreamingQuery:
    """Open an alert while a station is silent, and close it when the station sends again.

    Any request counts as a heartbeat, even an invalid one. Silence is measured against the latest
    ``received_at`` from any station, so a replay raises the same alerts as the live feed did. Files
    must arrive in order of receipt; a request older than its station's latest one has no effect.
    """
    alerts = alerts_table(spark, output_path)
    compaction_scheduler = CompactionScheduler(alerts, feed, "alerts")
    state_store = BatchStateStore(spark, feed, "last_heard", _LAST_SEEN_SCHEMA)

    def process_batch(requests_df: DataFrame, batch_id: int) -> None:
        state_df = state_store.before(batch_id)
        events_df = state_df.withColumn("is_new", F.lit(False)).union(
            requests_df.select("station_id", F.unix_micros("received_at"), F.lit(True))
        )
        with cached(
            _get_changed_alerts(state_df, events_df, silence_s * _SECOND_US)
        ) as changed_df:
            compaction_scheduler.after_batch(alerts.upsert(changed_df))
        last_seen_df = events_df.groupBy("station_id").agg(
            F.max("heard_us").alias("heard_us")
        )
        state_store.after(batch_id, last_seen_df)

    return feed.for_each_batch(spark, REQUESTS, process_batch)
