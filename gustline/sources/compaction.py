"""Table maintenance: compact partitions fragmented by many small writes."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gustline.sources.dated_table import (
    DatePartitionedTable,
    PartitionLayout,
    Partition,
)
from gustline.sources.readings_table import ReadingsTable
from gustline.sources.scratch import settle
from gustline.sources.task_sizes import MAX_FILE_ROWS, PartitionWritePlan, bounded_tasks

TARGET_FILE_BYTES = 128 * 2**20

# A file counts as small below this fraction of the target size.
_SMALL_SHARE = 1 / 8

# A growing partition is compacted once uncompacted files make up this fraction of it.
_DUE_SHARE = 1 / 4


class CompactionError(RuntimeError):
    """Raised when the compacted data does not match the original rows."""


def get_partition_file_stats(
    table: DatePartitionedTable,
    target_file_bytes: int = TARGET_FILE_BYTES,
    among: Collection[Partition] | None = None,
) -> DataFrame:
    """Return per-partition file statistics for the dates in ``among``, without opening any file.

    ``n_files`` counts all files, ``n_small`` the small ones, and ``n_needed`` the files required at
    the target size. ``loose_share`` is the fraction of bytes in small files, excluding the
    partition's largest file.
    """
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    partition_columns = [
        F.regexp_extract("path", f".*/{field.name}=([^/]+)/", 1)
        .cast(field.dataType)
        .alias(field.name)
        for field in table.layout.fields
    ]

    def size_if_small(size: Column) -> Column:
        return F.when(size < target_file_bytes * _SMALL_SHARE, size).otherwise(0)

    size = F.col("length")
    return (
        reader.load(table.folders(among))
        .groupBy(*partition_columns)
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(size_if_small(size) > 0).alias("n_small"),
            F.ceil(F.sum(size) / target_file_bytes).alias("n_needed"),
            (
                (F.sum(size_if_small(size)) - size_if_small(F.max(size))) / F.sum(size)
            ).alias("loose_share"),
        )
    )


def _checksum_aggregates(rows: DataFrame) -> list[Column]:
    """Return aggregates for an order-independent checksum: row count and sum of row hashes."""
    # xxhash64 ignores nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(
        *rows.columns, *(F.col(name).isNull() for name in rows.columns)
    )
    return [
        F.count("*").alias("n_rows"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("hash_sum"),
    ]


def _into_files(
    rows: DataFrame,
    layout: PartitionLayout,
    needed: Mapping[Partition, PartitionWritePlan],
) -> DataFrame:
    """Repartition rows so that each table partition is written with its planned file count."""
    return layout.deal(rows, needed, F.hash(*rows.columns))


def _get_partition_row_stats(
    table: DatePartitionedTable, among: Collection[Partition]
) -> dict[Partition, tuple[int, float]]:
    """Return each partition's row count and the fraction of its rows in small files.

    File size is measured in rows here, since a file at the row limit can still be small in bytes.
    """
    n_rows = F.col("count")
    small_file_rows = F.when(n_rows < MAX_FILE_ROWS * _SMALL_SHARE, n_rows).otherwise(0)
    row_stats = (
        table.scan(among)
        .groupBy(*table.layout.names, "_metadata.file_name")
        .count()
        .groupBy(*table.layout.partition)
        .agg(F.sum(n_rows), F.sum(small_file_rows) / F.sum(n_rows))
    )
    return {Partition(*row[:2]): row[2:] for row in row_stats.collect()}


def _plan_compaction(
    table: DatePartitionedTable, candidates: DataFrame, busy: Collection[Partition]
) -> dict[Partition, PartitionWritePlan]:
    """Return write plans for the candidates whose row statistics also justify compaction."""
    candidate_rows = candidates.select(
        *table.layout.partition, "n_files", "n_needed"
    ).collect()
    file_stats = {Partition(*row[:2]): row[2:] for row in candidate_rows}
    row_stats = _get_partition_row_stats(table, file_stats) if file_stats else {}
    write_plans = {}
    for partition, (n_files, n_files_by_size) in file_stats.items():
        n_rows, small_file_fraction = row_stats.get(partition, (0, 1.0))
        n_files_by_rows = -(-n_rows // MAX_FILE_ROWS)
        if partition in busy and small_file_fraction < _DUE_SHARE:
            continue
        if n_files_by_rows <= n_files_by_size:
            write_plans[partition] = PartitionWritePlan(n_rows, n_files_by_size)
        elif n_files > n_files_by_rows:
            write_plans[partition] = PartitionWritePlan(n_rows, n_files_by_rows)
    return write_plans


def compact(
    table: DatePartitionedTable,
    target_file_bytes: int = TARGET_FILE_BYTES,
    among: Collection[Partition] | None = None,
    busy: Collection[Partition] = (),
) -> list[Partition]:
    """Compact partitions with multiple small files and return the rewritten partitions.

    Output files are limited by the target size or about ``MAX_FILE_ROWS`` rows, whichever is first.

    Only the dates in ``among`` are considered (all by default). A ``busy`` partition is still
    growing, so it is skipped until uncompacted files make up a quarter of it. This limits write
    amplification to a few rewrites per row, however often compaction runs.

    The staged files are verified against the source rows before any file is replaced, and are
    retained until the published rows pass the same check.
    """
    table.recover()
    if not table.folders(among):
        return []
    layout = table.layout
    is_eligible = ~layout.is_in(busy) | (F.col("loose_share") >= _DUE_SHARE)
    file_stats = get_partition_file_stats(table, target_file_bytes, among)
    candidates = file_stats.filter("n_small > 1 AND n_files > n_needed").filter(
        is_eligible
    )
    write_plans = _plan_compaction(table, candidates, set(busy))
    if not write_plans:
        return []
    rows = table.scan(write_plans)
    observation = Observation()
    checksum = _checksum_aggregates(rows)

    def verify_checksum(compacted: DataFrame) -> None:
        actual = compacted.agg(*checksum).first()
        # Task retries can double-count observed metrics, so recompute the checksum on a mismatch.
        if (
            actual.asDict() != observation.get
            and actual != table.scan(write_plans).agg(*checksum).first()
        ):
            raise CompactionError(
                f"compacting {table.folder.path} would have changed its rows"
            )

    with bounded_tasks(table.spark):
        table.rewrite(
            _into_files(rows.observe(observation, *checksum), layout, write_plans),
            verify_checksum,
        )
    return sorted(write_plans)


def compact_readings(
    spark: SparkSession, table_path: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a readings table and return per-date statistics with file counts before and after."""
    table = ReadingsTable(spark, table_path)
    table.recover()

    def count_files_per_date(alias: str) -> DataFrame:
        return (
            get_partition_file_stats(table)
            .groupBy("date_utc")
            .agg(F.sum("n_files").alias(alias))
        )

    files_before = settle(count_files_per_date("files_before"))
    compact(table, target_file_bytes)
    daily_stats = (
        table.scan()
        .groupBy("date_utc")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("station_id").alias("n_stations"),
            F.min("dateutc").alias("first_utc"),
            F.max("dateutc").alias("last_utc"),
        )
    )
    return daily_stats.join(files_before, "date_utc").join(
        count_files_per_date("files_after"), "date_utc"
    )
