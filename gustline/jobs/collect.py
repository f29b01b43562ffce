"""Jobs that ingest raw collector data into typed tables.

Nothing is dropped silently: rejected input is written to a quarantine table with a reason.
Quarantine tables contain raw text, including station secrets, so secure them like the source logs.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gustline.jobs.concurrency import run_concurrently
from gustline.operators import ingest
from gustline.operators.merge import last_versions
from gustline.operators.ranking import top_k
from gustline.schema import (
    ARRIVAL_KEY,
    CAPTURES,
    COLLECTOR_COPIES,
    READING_KEY,
    REQUESTS,
    STRING,
    Fields,
)
from gustline.sources.access_log import (
    Numbering,
    requests_with_sequential_seq,
    with_source_metadata,
)
from gustline.sources.collector_databases import read_collector_databases
from gustline.sources.dated_table import (
    DatePartitionedTable,
    Partition,
    partition_by_utc_date,
)
from gustline.sources.inputs import read_files
from gustline.sources.readings_table import ReadingsTable
from gustline.sources.results import materialize
from gustline.sources.scratch import cached, settle, stored
from gustline.sources.task_sizes import bounded_tasks

_MIN_INGEST_SEQ = -(2**63)


def _get_arrivals_table(
    spark: SparkSession, path: str, schema: StructType
) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, path, schema, ARRIVAL_KEY, partition_by_utc_date("received_at")
    )


def get_quarantine_table(
    spark: SparkSession, path: str, raw_schema: StructType
) -> DatePartitionedTable:
    """Return the table for rejected input rows, with ``raw_schema`` plus a ``reason`` column."""
    return _get_arrivals_table(
        spark, path, StructType([*raw_schema, StructField("reason", STRING)])
    )


def _nullify_valid_raw_text(validated: DataFrame, raw_col: str) -> DataFrame:
    return validated.withColumn(
        raw_col, F.when(F.col("reason").isNotNull(), F.col(raw_col))
    )


def store_or_quarantine(
    validated: DataFrame,
    raw_col: str,
    fields: Fields,
    write_fn: Callable[[DataFrame], object],
    quarantine: DatePartitionedTable,
) -> list[Partition]:
    """Route each validated row once: accepted rows to ``write_fn``, rejected rows to quarantine.

    Rows are parsed once and cached, with ``raw_col`` set to null for accepted rows.
    Returns the affected quarantine partitions.
    """
    pruned = _nullify_valid_raw_text(validated, raw_col)
    # Bound task sizes: the cache keeps the scan's partitions, and each is later sorted by key.
    with bounded_tasks(validated.sparkSession), cached(pruned):
        _, affected_partitions = run_concurrently(
            pruned.sparkSession,
            lambda: write_fn(ingest.select_accepted(pruned, fields)),
            lambda: quarantine.upsert(ingest.select_rejected(pruned, fields)),
        )
    return affected_partitions


def collect_reports(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    quarantine_path: str,
    new_fields: Fields | None = None,
    file_format: str = "parquet",
    shards: int = 1,
) -> DataFrame:
    """Merge a request log into the readings table, creating it if needed, and return the table.

    ``new_fields`` are permanently added to the table schema before the merge. The job is
    idempotent for a given log.
    """
    table = ReadingsTable(spark, table_path, shards).create_if_absent()
    table = table.with_fields(new_fields or {})
    requests = read_files(spark, log_path, REQUESTS, file_format)
    validated = ingest.validate_requests(requests, table.fields)
    quarantine = get_quarantine_table(spark, quarantine_path, REQUESTS)
    store_or_quarantine(validated, "request", table.fields, table.merge, quarantine)
    return table.read()


def collect_access_logs(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    quarantine_path: str,
    numbering: Numbering = "oldest-first",
    shards: int = 1,
) -> DataFrame:
    """Rebuild readings from a directory of rotated access logs, and return the readings table.

    The last accepted line per station and second overwrites any existing reading, and its position
    among that station's lines becomes its ``ingest_seq``. Each run overwrites the quarantine with
    the rejected and unparsable lines from these logs, along with their source file.
    """
    table = ReadingsTable(spark, table_path, shards).create_if_absent()
    requests = requests_with_sequential_seq(
        with_source_metadata(spark.read.text(log_path)), numbering
    )
    reason = F.when(F.col("is_readable"), F.col("reason")).otherwise("unreadable_line")
    validated = ingest.validate_requests(requests, table.fields).withColumn(
        "reason", reason
    )
    with cached(
        _nullify_valid_raw_text(validated.drop("is_readable"), "request")
    ) as pruned:
        readings = ingest.select_accepted(pruned, table.fields)
        latest = last_versions(readings, READING_KEY, "ingest_seq")
        run_concurrently(
            spark,
            lambda: table.upsert(
                table.conform(latest), partitions=table.partitions_of(readings)
            ),
            lambda: materialize(
                ingest.select_rejected(pruned, table.fields), quarantine_path
            ),
        )
    return table.read()


def collect_captures(
    spark: SparkSession,
    capture_path: str,
    table_path: str,
    quarantine_path: str,
    file_format: str = "parquet",
    shards: int = 1,
) -> DataFrame:
    """Merge raw connection captures into the readings table, and return the table.

    Missing fields are forward-filled from earlier captures. A state table stores each station's
    final values from its last two batches, so ingesting batches in order gives the same readings
    as one combined batch, and the latest batch can be safely reprocessed.
    """
    table = ReadingsTable(spark, table_path, shards).create_if_absent()
    fields = table.fields
    state_schema = ingest.raw_values_schema(table.fields)
    state_table = _get_arrivals_table(
        spark, table.beside_notes("last_captures").path, state_schema
    )
    state_table.recover()
    captures = read_files(spark, capture_path, CAPTURES, file_format)
    prev_state = state_table.read()
    filled = stored(
        ingest.forward_fill_captures(captures, fields, prev_state), "captures"
    )

    # Batches older than the retained state cannot be forward-filled, so keep their existing rows.
    write_fn = partial(table.merge, replace_equal=False)
    quarantine = get_quarantine_table(spark, quarantine_path, CAPTURES)
    store_or_quarantine(
        ingest.validate_filled_values(filled, fields),
        "capture",
        fields,
        write_fn,
        quarantine,
    )

    latest_first = [F.desc("ingest_seq")]
    batch_state = top_k(filled[state_schema.names], latest_first, 1).drop("position")
    merged_state = prev_state.union(batch_state).dropDuplicates(list(ARRIVAL_KEY))
    state_table.replace(prev_state, top_k(merged_state, latest_first, 2))
    return table.read()


def load_readings(
    spark: SparkSession,
    reports_path: str,
    table_path: str,
    shards: int = 1,
    file_format: str = "parquet",
) -> DataFrame:
    """Merge already typed reports into the readings table, and return the table.

    If the table does not exist, it is created with ``shards`` shards per date. Reports without an
    ``ingest_seq``, such as imported ones, are treated as having arrived before all others.
    """
    table = ReadingsTable(spark, table_path, shards).create_if_absent()
    reports = read_files(spark, reports_path, table.schema, file_format)
    table.merge(reports.fillna({"ingest_seq": _MIN_INGEST_SEQ}))
    return table.read()


def _import_copies(
    copies: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    with cached(ingest.get_latest_copies(copies)) as latest:
        materialize(ingest.get_rejected_copy_rows(latest), quarantine_path)
        return materialize(ingest.cast_copy_rows(latest), table_path)


def import_collector_copies(
    spark: SparkSession,
    copies_path: str,
    table_path: str,
    quarantine_path: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Import each collector's latest database snapshot into one typed table, overwriting it."""
    copies = read_files(spark, copies_path, COLLECTOR_COPIES, file_format)
    return _import_copies(copies, table_path, quarantine_path)


def import_collector_databases(
    spark: SparkSession, copies_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Import each collector's latest SQLite file into one typed table, overwriting it."""
    copies = settle(read_collector_databases(spark, copies_path))
    return _import_copies(copies, table_path, quarantine_path)
