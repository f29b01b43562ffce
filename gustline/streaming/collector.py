"""Streaming ingestion of reports, from a simple parser to the full collector service."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.defaults import COMPACTION_INTERVAL_S
from gustline.jobs.collect import get_quarantine_table, store_or_quarantine
from gustline.jobs.concurrency import run_concurrently
from gustline.operators import ingest
from gustline.operators.merge import (
    STATUS_FIELDS,
    update_station_status,
    carry_forward,
    compute_station_status,
)
from gustline.operators.ranking import top_k
from gustline.operators.spreading import likely_in
from gustline.schema import (
    BIGINT,
    READING_KEY,
    REPORT_FIELDS,
    REQUESTS,
    STRING,
    build_schema,
)
from gustline.sources.dated_table import DatePartitionedTable, partition_by_utc_month
from gustline.sources.readings_table import ReadingsTable
from gustline.sources.scratch import cached
from gustline.streaming.feed import FileStreamSource
from gustline.streaming.memory import BatchStateStore
from gustline.streaming.upkeep import CompactionScheduler

_STATUS_FIELD_TYPES = {name: REPORT_FIELDS[name] for name in STATUS_FIELDS}
STATUS_SCHEMA = build_schema(
    station_id=STRING, n_readings=BIGINT, **_STATUS_FIELD_TYPES
)
_STATUS_STATE_SCHEMA = build_schema(
    station_id=STRING, n_readings=BIGINT, ingest_seq=BIGINT, **_STATUS_FIELD_TYPES
)


def stream_readings(
    spark: SparkSession, feed: FileStreamSource, output_path: str
) -> StreamingQuery:
    """Append a typed reading for each valid request, exactly once and without deduplication."""
    readings = ingest.get_accepted_reports(feed.read(spark, REQUESTS))
    return feed.writer(readings).format("parquet").start(output_path)


def stream_upsert(
    spark: SparkSession, feed: FileStreamSource, table_path: str, shards: int = 1
) -> StreamingQuery:
    """Upsert typed reports into a readings table. Reports may arrive in any order."""
    table = ReadingsTable(spark, table_path, shards).create_if_absent()
    compactor = CompactionScheduler(table, feed)
    return feed.for_each_batch(
        spark, table.schema, lambda batch, _: compactor.after_batch(table.merge(batch))
    )


def status_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table holding each station's row count and latest arrival."""
    return DatePartitionedTable(
        spark, path, STATUS_SCHEMA, ["station_id"], partition_by_utc_month("dateutc")
    )


class _MergerWithStatus:
    """Merges batches into the readings table and publishes station status after each batch.

    The first batch counts the full table. Later batches count only new keys, so the stream must
    remain the table's only source of rows. Starting from a new checkpoint triggers a full recount.
    """

    def __init__(
        self,
        table: ReadingsTable,
        feed: FileStreamSource,
        status_path: str,
        compactor: CompactionScheduler,
    ):
        self._table, self._upkeep = table, compactor
        self._memory = BatchStateStore(
            table.spark, feed, "status", _STATUS_STATE_SCHEMA
        )
        self._published = status_table(table.spark, status_path)
        self._published.recover()

    def merge(self, readings: DataFrame, batch_id: int) -> None:
        """Upsert one batch of typed readings and publish the updated station status."""
        table, state_store = self._table, self._memory
        partitions = table.partitions_of(readings)
        previous_status = (
            state_store.before(batch_id)
            if batch_id
            else compute_station_status(table.read())
        )
        # New keys can be identified only before the merge, so save the updated status first.
        existing_readings = likely_in(table.read(partitions), readings, *READING_KEY)
        status = state_store.after(
            batch_id,
            update_station_status(previous_status, existing_readings, readings),
        )
        table.merge(readings, partitions)
        self._published.replace(self._published.read(), status)
        self._upkeep.after_batch(partitions)


def stream_status(
    spark: SparkSession,
    feed: FileStreamSource,
    table_path: str,
    status_path: str,
    shards: int = 1,
) -> StreamingQuery:
    """Upsert typed reports and maintain each station's row count and latest arrival."""
    table = ReadingsTable(spark, table_path, shards).create_if_absent()
    merger = _MergerWithStatus(
        table, feed, status_path, CompactionScheduler(table, feed)
    )
    return feed.for_each_batch(spark, table.schema, merger.merge)


def collector_service(
    spark: SparkSession,
    feed: FileStreamSource,
    table_path: str,
    quarantine_path: str,
    status_path: str,
    compact_every_s: float = COMPACTION_INTERVAL_S,
    shards: int = 1,
) -> StreamingQuery:
    """Start the production collector: parse requests, upsert readings, publish status and compact.

    The first compaction covers the whole table; later ones cover only newly written partitions.
    """
    table = ReadingsTable(spark, table_path, shards).create_if_absent()
    compactor = CompactionScheduler(
        table, feed, every_s=compact_every_s, whole_table_first=True
    )
    merger = _MergerWithStatus(table, feed, status_path, compactor)
    quarantine = get_quarantine_table(spark, quarantine_path, REQUESTS)
    quarantine_compactor = CompactionScheduler(
        quarantine, feed, "quarantine", compact_every_s
    )

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        validated = ingest.validate_requests(requests, table.fields)
        upsert_readings = partial(merger.merge, batch_id=batch_id)
        quarantine_compactor.after_batch(
            store_or_quarantine(
                validated, "request", table.fields, upsert_readings, quarantine
            )
        )

    return feed.for_each_batch(spark, REQUESTS, process_batch)


def stream_carry_forward(
    spark: SparkSession, feed: FileStreamSource, table_path: str, shards: int = 1
) -> StreamingQuery:
    """Forward-fill the omitted fields of typed reports, then upsert the reports.

    The state is each station's latest filled report, so files must land in each station's arrival
    order. An out-of-order report is stored, but is not forward-filled from earlier batches.
    """
    table = ReadingsTable(spark, table_path, shards).create_if_absent()
    compactor = CompactionScheduler(table, feed)
    state_store = BatchStateStore(spark, feed, "last_reports", table.schema)
    fill_columns = [name for name in table.fields if name != "dateutc"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state_store.before(batch_id).withColumn("is_new", F.lit(False))
        combined = previous_state.unionByName(batch.withColumn("is_new", F.lit(True)))
        with cached(carry_forward(combined, fill_columns)) as filled:
            latest_reports = top_k(filled, [F.desc("ingest_seq"), "is_new"], 1)
            # A duplicate of an old report can no longer be filled, so keep the stored row.
            affected_partitions, _ = run_concurrently(
                spark,
                lambda: table.merge(filled.filter("is_new"), replace_equal=False),
                lambda: state_store.after(batch_id, latest_reports),
            )
        compactor.after_batch(affected_partitions)

    return feed.for_each_batch(spark, table.schema, process_batch)
