"""Restartable streaming ingestion of raw connection captures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.jobs.collect import get_quarantine_table, store_or_quarantine
from gustline.jobs.concurrency import run_concurrently
from gustline.operators import ingest
from gustline.operators.merge import last_versions
from gustline.operators.spreading import likely_in
from gustline.schema import (
    ARRIVAL_KEY,
    BIGINT,
    CAPTURES,
    TIMESTAMP,
    STRING,
    build_schema,
)
from gustline.sources.dated_table import DatePartitionedTable, partition_by_utc_date
from gustline.sources.readings_table import ReadingsTable
from gustline.sources.scratch import set_aside
from gustline.streaming.feed import FileStreamSource
from gustline.streaming.memory import BatchStateStore
from gustline.streaming.upkeep import CompactionScheduler

_JOURNAL_SCHEMA = build_schema(
    station_id=STRING, ingest_seq=BIGINT, received_at=TIMESTAMP, batch_id=BIGINT
)


class _ArrivalJournal:
    """Tracks the batch in which each arrival was first seen, to detect duplicates of any age."""

    def __init__(self, spark: SparkSession, feed: FileStreamSource):
        path = f"{feed.checkpoint}/memory/arrivals"
        self._table = DatePartitionedTable(
            spark,
            path,
            _JOURNAL_SCHEMA,
            ARRIVAL_KEY,
            partition_by_utc_date("received_at"),
        )
        self._upkeep = CompactionScheduler(self._table, feed, "arrivals")

    def without_repeats(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Drop rows whose arrival key was already seen in an earlier batch."""
        entries = self._table.read(self._table.partitions_of(batch))
        previous_entries = likely_in(
            entries.filter(F.col("batch_id") < batch_id), batch, *ARRIVAL_KEY
        )
        return batch.join(previous_entries, list(ARRIVAL_KEY), "anti")

    def note(self, arrivals: DataFrame, batch_id: int) -> None:
        """Record a batch's new arrivals in the journal. Idempotent."""
        entries = arrivals.withColumn("batch_id", F.lit(batch_id))
        self._upkeep.after_batch(self._table.upsert(entries, replace_equal=False))


def capture_service(
    spark: SparkSession,
    feed: FileStreamSource,
    table_path: str,
    quarantine_path: str,
    shards: int = 1,
) -> StreamingQuery:
    """Upsert readings parsed from raw captures, forward-filling omitted fields.

    Each station's latest values are stored in the checkpoint, including those from quarantined
    captures. Files should land in each station's arrival order. An out-of-order capture is still
    stored or quarantined, but is not forward-filled from earlier batches.
    """
    table = ReadingsTable(spark, table_path, shards).create_if_absent()
    quarantine = get_quarantine_table(spark, quarantine_path, CAPTURES)
    compactor = CompactionScheduler(table, feed)
    quarantine_compactor = CompactionScheduler(quarantine, feed, "quarantine")
    state_schema = ingest.raw_values_schema(table.fields)
    state_store = BatchStateStore(spark, feed, "last_captures", state_schema)
    journal = _ArrivalJournal(spark, feed)

    def upsert_readings(readings: DataFrame) -> None:
        compactor.after_batch(table.merge(readings))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state_store.before(batch_id)
        new_captures = journal.without_repeats(batch, batch_id)
        with set_aside(
            ingest.forward_fill_captures(new_captures, table.fields, previous_state),
            "captures",
        ) as filled:
            validated = ingest.validate_filled_values(filled, table.fields)
            combined_state = previous_state.union(filled[state_schema.names])
            quarantine_partitions, *_ = run_concurrently(
                spark,
                lambda: store_or_quarantine(
                    validated, "capture", table.fields, upsert_readings, quarantine
                ),
                lambda: state_store.after(
                    batch_id,
                    last_versions(combined_state, ["station_id"], "ingest_seq"),
                ),
                lambda: journal.note(filled, batch_id),
            )
        quarantine_compactor.after_batch(quarantine_partitions)

    return feed.for_each_batch(spark, CAPTURES, process_batch)
