"""Streaming request counts per station, for monitoring the collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.clock import bucket_index
from gustline.operators.audit import LATE_S, is_late, request_times
from gustline.operators.spreading import likely_in
from gustline.schema import (
    ARRIVAL_KEY,
    BIGINT,
    TIMESTAMP,
    REQUESTS,
    STRING,
    build_schema,
)
from gustline.sources.dated_table import DatePartitionedTable, partition_by_utc_date
from gustline.sources.scratch import cached
from gustline.streaming.feed import FileStreamSource
from gustline.streaming.upkeep import CompactionScheduler

FEED_RATES_SCHEMA = build_schema(
    station_id=STRING,
    window_start=TIMESTAMP,
    n_requests=BIGINT,
    n_rejected=BIGINT,
    n_late=BIGINT,
)
_REQUEST_TIMES_SCHEMA = build_schema(
    station_id=STRING, ingest_seq=BIGINT, received_at=TIMESTAMP, taken_at=TIMESTAMP
)


def feed_rates_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the output table of :func:`stream_feed_rates`."""
    key = ["station_id", "window_start"]
    return DatePartitionedTable(
        spark, path, FEED_RATES_SCHEMA, key, partition_by_utc_date("window_start")
    )


def stream_feed_rates(
    spark: SparkSession,
    feed: FileStreamSource,
    output_path: str,
    window_s: int = 900,
    late_s: int = LATE_S,
) -> StreamingQuery:
    """Count total, rejected and late requests per station in tumbling windows of ``received_at``.

    Logs are counted however late they arrive, and duplicate rows count once. To support this, all
    request timestamps are stored in the checkpoint and each batch recomputes the windows it affects.
    """
    rates = feed_rates_table(spark, output_path)
    path = f"{feed.checkpoint}/memory/request_times"
    arrivals = DatePartitionedTable(
        spark,
        path,
        _REQUEST_TIMES_SCHEMA,
        ARRIVAL_KEY,
        partition_by_utc_date("received_at"),
    )
    rates_compactor = CompactionScheduler(rates, feed, "rates")
    arrivals_compactor = CompactionScheduler(arrivals, feed, "arrivals")
    window_start = F.timestamp_seconds(
        bucket_index(F.unix_seconds("received_at"), window_s) * window_s
    )

    def process_batch(requests: DataFrame, _: int) -> None:
        with cached(request_times(requests)) as timestamps:
            affected_partitions = arrivals.upsert(timestamps, replace_equal=False)
        counts = (
            likely_in(
                arrivals.read(affected_partitions), requests, "station_id", window_start
            )
            .groupBy("station_id", window_start.alias("window_start"))
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(F.col("taken_at").isNull()).alias("n_rejected"),
                F.count_if(is_late(late_s)).alias("n_late"),
            )
        )
        with cached(counts):
            rates_compactor.after_batch(rates.upsert(counts))
        arrivals_compactor.after_batch(affected_partitions)

    return feed.for_each_batch(spark, REQUESTS, process_batch)
