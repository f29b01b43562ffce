"""Date-partitioned Parquet tables that support upserts by key.

Tables use Spark's standard ``partitionBy`` layout, so any Parquet reader can open them. New keys
are appended. Updating or deleting a row replaces its partition using dynamic partition overwrite,
which can lose the partition if the job fails mid-commit. The new data is therefore first written to
``_staged/`` and marked ready. While a ready copy exists, readers load its partitions from staging,
and the next writer completes the commit.

A table supports only one writer at a time.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from gustline.functions.clock import utc_date
from gustline.functions.columns import ColumnOrName
from gustline.operators.merge import last_versions
from gustline.operators.spreading import likely_in, bloom_anti_join
from gustline.sources.files import SPARK_INTERNAL_NAMES, TempFolder, StoragePath
from gustline.sources.scratch import cached
from gustline.sources.task_sizes import (
    MAX_FILE_ROWS,
    PartitionWritePlan,
    bounded_tasks,
    assign_write_tasks,
    count_full_tasks,
    get_shuffle_partition_count,
)

_STAGED = "_staged"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"

_MAX_BROADCAST_KEYS = 500_000


class Partition(NamedTuple):
    """Identifies a table partition. ``shard`` is 0 in an unsharded table."""

    period: date
    shard: int


@dataclass(frozen=True, eq=False)
class PartitionLayout:
    """Partitioning by the date expression ``period``, stored as ``name``, and by station shard.

    An update rewrites its whole partition. Sharding limits that to one shard of the date instead of
    the data for all stations on that date.
    """

    name: str
    period: Column
    shards: int = 1

    @property
    def columns(self) -> dict[str, Column]:
        """The expressions that derive the partition columns, keyed by column name."""
        shard = self.shard_of(F.col("station_id"))
        return {self.name: self.period, **({"shard": shard} if self.shards > 1 else {})}

    @property
    def fields(self) -> list[StructField]:
        """The schema fields of the partition columns."""
        all_fields = [
            StructField(self.name, DateType()),
            StructField("shard", IntegerType()),
        ]
        return all_fields if self.shards > 1 else all_fields[:1]

    @property
    def names(self) -> list[str]:
        """The names of the partition columns."""
        return [field.name for field in self.fields]

    @property
    def partition(self) -> list[Column]:
        """The :class:`Partition` period and shard, read from a row's partition columns."""
        return [
            F.col(self.name),
            F.col("shard") if self.shards > 1 else F.lit(0).alias("shard"),
        ]

    def shard_of(self, station: Column) -> Column:
        """Return the shard that a station ID hashes to."""
        return F.pmod(F.xxhash64(station), F.lit(self.shards)).cast("int")

    def folder(self, partition: Partition) -> str:
        """Return a partition's path relative to the table root."""
        return "/".join(f"{name}={value}" for name, value in zip(self.names, partition))

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate on the partition columns that matches the given partitions.

        The predicate uses a map with one entry per date, holding a bit string of selected shards.
        """
        shard_masks = defaultdict(lambda: ["0"] * self.shards)
        for period, shard in partitions:
            shard_masks[period][shard] = "1"
        if not shard_masks:
            return F.lit(False)
        # A single SQL expression takes one JVM call; column literals would take one per date.
        entries = ", ".join(
            f"DATE '{period}', '{''.join(mask)}'"
            for period, mask in shard_masks.items()
        )
        period, shard = self.partition
        period_mask = F.try_element_at(F.expr(f"map({entries})"), period)
        return F.substring(period_mask, shard + 1, 1).eqNullSafe("1")

    def deal(
        self,
        df: DataFrame,
        write_plans: Mapping[Partition, PartitionWritePlan],
        spread: Column,
    ) -> DataFrame:
        """Repartition rows to their planned write tasks. The hash ``spread`` selects the file."""
        spark = df.sparkSession
        first_task_ids, n_tasks = assign_write_tasks(
            [*write_plans.values()], spark.sparkContext.defaultParallelism
        )
        task_lookup = {
            "_period": pa.array(
                [partition.period for partition in write_plans], pa.date32()
            ),
            "_shard": [partition.shard for partition in write_plans],
            "_first": first_task_ids,
            "_n_files": [plan.n_files for plan in write_plans.values()],
        }
        period, shard = self.partition
        condition = period.eqNullSafe(F.col("_period")) & (shard == F.col("_shard"))
        joined = df.join(
            F.broadcast(spark.createDataFrame(pa.table(task_lookup))), condition, "left"
        )
        task_id = F.coalesce(F.col("_first") + F.pmod(spread, "_n_files"), F.lit(0))
        return joined.repartitionById(n_tasks, task_id.cast("int"))[df.columns]


def partition_by_utc_date(instant: ColumnOrName, shards: int = 1) -> PartitionLayout:
    """Return a layout partitioned by a timestamp's UTC date (``date_utc=...``)."""
    return PartitionLayout("date_utc", utc_date(instant), shards)


def partition_by_utc_month(instant: ColumnOrName, shards: int = 1) -> PartitionLayout:
    """Return a monthly layout (``month_utc=...``), for tables whose daily files would be tiny."""
    return PartitionLayout("month_utc", F.trunc(utc_date(instant), "month"), shards)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as empty."""
    nulls = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*nulls).limit(0)


class DatePartitionedTable:
    """A table with one row per ``key``, created on first write."""

    # Directory for writer metadata. Its name also identifies the table type.
    notes_name = "_notes"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        layout: PartitionLayout,
    ):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.schema = schema
        self.layout = layout
        self._key = list(key)
        self._stored_schema = StructType([*schema.fields, *layout.fields])

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self.scan(partitions).select(*self.schema.names)

    def scan(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the partition columns to allow partition pruning."""
        rows = self._published(partitions)
        for staging_dir in self._unfinished_stages():
            staged = self._read_stage(staging_dir)
            is_replaced = self.layout.is_in(
                [*self.partitions_of(staged), *self._emptied_by(staging_dir)]
            )
            rows = rows.filter(~is_replaced).unionByName(staged)
        return (
            rows if partitions is None else rows.filter(self.layout.is_in(partitions))
        )

    def beside_notes(self, name: str) -> StoragePath:
        """Return a path in the table's writer metadata directory, which is hidden from readers."""
        return self.folder / self.notes_name / name

    def periods(self) -> list[str]:
        """List the names of the table's date partition directories."""
        return [
            name
            for name in self.folder.names()
            if name.startswith(f"{self.layout.name}=")
        ]

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions the rows belong to, at most one per date and shard."""
        return sorted(self._sizes_of(rows))

    def partitions_from(
        self, start_partitions: Collection[Partition], days_before: int
    ) -> list[Partition]:
        """List each given shard's partitions from ``days_before`` days before its first start."""
        start_by_shard = {
            shard: period for period, shard in sorted(start_partitions, reverse=True)
        }
        periods = [
            date.fromisoformat(name.partition("=")[2]) for name in self.periods()
        ]
        return [
            Partition(period, shard)
            for period in periods
            for shard, start in start_by_shard.items()
            if (start - period).days <= days_before
        ]

    def folders(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """Return the existing date directories for ``partitions``, or by default the table root."""
        if partitions is None:
            return [self.folder.path] if self.folder.exists() else []
        dir_names = {
            f"{self.layout.name}={partition.period}" for partition in partitions
        }
        return [
            f"{self.folder.path}/{name}" for name in self.periods() if name in dir_names
        ]

    def append(self, rows: DataFrame) -> None:
        """Append rows without reading the table. Their keys must not already exist in it."""
        self.recover()
        df = self._placed(rows)
        # Leave small loads to adaptive query execution, which coalesces them into fewer files.
        n_default_tasks = min(
            get_shuffle_partition_count(self.spark, 0),
            self.spark.sparkContext.defaultParallelism,
        )
        if count_full_tasks(rows.count()) <= n_default_tasks:
            # Hash first: in date order, one task would write a file for every sparse early date.
            range_keys = [F.hash(*self.layout.names), *self.layout.names, *self._key]
            self._write(df.repartitionByRange(*range_keys), "append")
            return
        # Counting by date reads one column, whereas range partition sampling would decode them all.
        [row_counts] = self._count(df, F.lit(True))
        write_plans = {
            partition: PartitionWritePlan(n, count_full_tasks(n))
            for partition, n in row_counts.items()
        }
        with bounded_tasks(self.spark, rows.sparkSession):
            self._write(
                self.layout.deal(df, write_plans, F.hash("station_id")), "append"
            )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the rows' partitions without staging. Use for data a rerun can regenerate."""
        self.recover()
        self._write(self._in_few_files(self._placed(rows)), "overwrite")

    def upsert(
        self,
        rows: DataFrame,
        version: str | None = None,
        partitions: Collection[Partition] | None = None,
        replace_equal: bool = True,
    ) -> list[Partition]:
        """Upsert rows by key and return the partitions they belong to. Idempotent.

        Incoming rows are compared with the stored keys and versions. Stale rows and exact
        duplicates are dropped and new keys are appended, so only partitions with updated rows are
        rewritten. See ``merge.upsert`` for ``version`` and ``replace_equal``. Pass the rows'
        ``partitions``, if known, to skip an aggregation.
        """
        self.recover()
        if partitions is None:
            partitions = self._sizes_of(rows)
            n_rows = partitions.total()
        else:
            n_rows = rows.count()
        target_partitions = sorted(partitions)
        with bounded_tasks(self.spark, rows.sparkSession, n_rows=n_rows):
            self._upsert(rows, version, target_partitions, replace_equal)
        return target_partitions

    def _upsert(
        self,
        rows: DataFrame,
        version: str | None,
        target_partitions: list[Partition],
        replace_equal: bool,
    ) -> None:
        latest = last_versions(self._placed(rows), self._key, version)
        if not self.folders(target_partitions):
            if target_partitions:
                self._write(self._in_few_files(latest), "append")
            return

        row_version = F.struct(
            (F.col(version) if version else F.lit(0)).alias("version")
        )
        # Keys on new dates cannot match a stored row and would only saturate the Bloom filter.
        periods = set(self.periods())
        existing_partitions = [
            p for p in target_partitions if f"{self.layout.name}={p.period}" in periods
        ]
        overlapping = self._placed(rows).filter(self.layout.is_in(existing_partitions))
        candidates = likely_in(self.scan(existing_partitions), overlapping, *self._key)
        joined = latest.join(
            candidates.select(*self._key, row_version.alias("_rival")),
            self._key,
            "left",
        )
        stored_version = F.col("_rival")
        is_new = stored_version.isNull()
        is_update = (
            row_version >= stored_version
            if replace_equal
            else row_version > stored_version
        )
        with cached(joined.filter(is_new | is_update)) as upserts:
            insert_counts, update_counts, tie_counts = self._count(
                upserts,
                is_new,
                row_version > stored_version,
                row_version == stored_version,
            )
            tied_rows = upserts.filter(row_version == stored_version)
            rewrite_partitions = {
                *update_counts,
                *self._differing(tied_rows, tie_counts.keys() - update_counts.keys()),
            }
            is_rewritten, staging_dir = self.layout.is_in(rewrite_partitions), None
            if rewrite_partitions:
                incoming = upserts.filter(is_rewritten)
                retained = self._without(
                    rewrite_partitions,
                    incoming.filter(~is_new),
                    (update_counts + tie_counts).total(),
                )
                staging_dir = self._stage(retained.union(self._in_few_files(incoming)))
            if insert_counts.keys() - rewrite_partitions:
                self._write(
                    self._in_few_files(upserts.filter(is_new & ~is_rewritten)), "append"
                )
        if staging_dir:
            self._publish(staging_dir)
            staging_dir.discard(first=_READY)

    def replace(self, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace the stored ``old_rows`` with ``new_rows``, atomically for readers.

        Only the partitions in which the two differ are rewritten.
        """
        self.recover()
        sign = F.col("_sign")
        net_counts = (
            self._placed(old_rows)
            .withColumn("_sign", F.lit(-1))
            .union(self._placed(new_rows).withColumn("_sign", F.lit(1)))
            .groupBy(*self._stored_schema.names)
            .agg(F.sum(sign).alias("_sign"))
        )
        with cached(net_counts.filter(sign != 0)) as changes:
            insert_counts, delete_counts = self._count(changes, sign > 0, sign < 0)
            if not insert_counts and not delete_counts:
                return
            retained = self._without(
                insert_counts + delete_counts,
                changes.filter(sign < 0),
                delete_counts.total(),
            )
            if emptied_partitions := delete_counts.keys() - insert_counts.keys():
                emptied_partitions -= set(
                    self.partitions_of(
                        retained.filter(self.layout.is_in(emptied_partitions))
                    )
                )
            merged = retained.union(changes.filter(sign > 0).drop("_sign"))
            staging_dir = self._stage(self._in_few_files(merged), emptied_partitions)
        self._publish(staging_dir)
        staging_dir.discard(first=_READY)

    def rewrite(self, df: DataFrame, verify: Callable[[DataFrame], None]) -> None:
        """Replace whole partitions via staging, so that an error or a crash cannot lose rows.

        ``df`` must have the columns of :meth:`scan`; its split into files is preserved. ``verify``
        is first called on the staged copy, and raising there leaves the table unchanged. It is then
        called on the published rows, and if it raises there, readers keep using the staged copy.
        """
        staging_dir = self._stage(df, verify=verify, partition_by=self.layout.names)
        [partitions] = self._count(self._read_stage(staging_dir), F.lit(True))
        self._publish(staging_dir)
        verify(self._published(partitions).filter(self.layout.is_in(partitions)))
        staging_dir.discard(first=_READY)

    def recover(self) -> None:
        """Complete any interrupted commits. Their staged copies are kept and marked published."""
        allowed_prefixes = (
            f"{self.layout.name}=",
            self.notes_name,
            _STAGED,
            *SPARK_INTERNAL_NAMES,
        )
        for name in self.folder.names():
            if not name.startswith(allowed_prefixes):
                raise FileExistsError(
                    f"{self.folder.path} holds {name}, so it is not this table"
                )
        for staging_dir in self._unfinished_stages():
            self._publish(staging_dir)
            (staging_dir / _PUBLISHED).touch()

    def _count(self, df: DataFrame, *conditions: Column) -> list[Counter[Partition]]:
        """Count matching rows per partition for each condition, omitting zero counts."""
        counts = (
            df.groupBy(*self.layout.partition)
            .agg(*map(F.count_if, conditions))
            .collect()
        )
        return [
            +Counter({Partition(*row[:2]): row[2 + index] for row in counts})
            for index in range(len(conditions))
        ]

    def _sizes_of(self, rows: DataFrame) -> Counter[Partition]:
        """Count the rows that belong to each partition."""
        [row_counts] = self._count(rows.withColumns(self.layout.columns), F.lit(True))
        if any(partition.period is None for partition in row_counts):
            raise ValueError(
                f"rows without a time cannot be stored in {self.folder.path}"
            )
        return row_counts

    def _differing(
        self, rows: DataFrame, partitions: Collection[Partition]
    ) -> list[Partition]:
        """Return the subset of ``partitions`` where an incoming row has no identical stored row."""
        if not partitions:
            return []
        row_struct = F.struct(*self.schema.names).alias("_row")
        incoming = rows.filter(self.layout.is_in(partitions))
        existing = likely_in(self.scan(partitions), incoming, *self._key).select(
            row_struct
        )
        return self.partitions_of(
            incoming.select(row_struct).join(existing, "_row", "anti").select("_row.*")
        )

    def _without(
        self, partitions: Collection[Partition], deletes: DataFrame, max_deletes: int
    ) -> DataFrame:
        """Anti-join the partitions on key with ``deletes``, which has at most ``max_deletes`` rows.

        If there are too many keys to broadcast, only rows that pass a Bloom filter are shuffled.
        """
        existing = self.scan(partitions)
        keys = deletes[self._key]
        columns = self._stored_schema.names
        if max_deletes <= _MAX_BROADCAST_KEYS:
            return existing.join(F.broadcast(keys), self._key, "anti")[columns]
        false_positives = likely_in(existing, keys, *self._key).join(
            keys, self._key, "anti"
        )
        return bloom_anti_join(existing, keys, *self._key)[columns].union(
            self._in_few_files(false_positives)
        )

    def _stage(
        self,
        df: DataFrame,
        emptied_partitions: Collection[Partition] = (),
        verify: Callable[[DataFrame], None] | None = None,
        partition_by: Sequence[str] = (),
    ) -> TempFolder:
        """Write replacement partition data to a staging directory and mark it ready."""
        staging_dir = TempFolder(self.folder / _STAGED, "rows")
        try:
            # The headroom avoids splitting a compacted file that slightly exceeds its planned size.
            writer = df.write.option("maxRecordsPerFile", MAX_FILE_ROWS * 5 // 4)
            writer.partitionBy(*partition_by).parquet(staging_dir.path)
            if verify:
                verify(self._read_stage(staging_dir))
        except Exception:
            staging_dir.discard()
            raise
        (staging_dir / _READY).create_text(
            json.dumps(sorted(emptied_partitions), default=str)
        )
        return staging_dir

    def _publish(self, staging_dir: StoragePath) -> None:
        with bounded_tasks(self.spark):
            self._write(self._read_stage(staging_dir), "overwrite")
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        for partition in self._emptied_by(staging_dir):
            partition_dir = self.folder / self.layout.folder(partition)
            empty_dataframe(self.spark, self.schema).write.mode("overwrite").parquet(
                partition_dir.path
            )

    def _emptied_by(self, staging_dir: StoragePath) -> list[Partition]:
        entries = json.loads((staging_dir / _READY).read_text() or "[]")
        return [
            Partition(date.fromisoformat(period), shard) for period, shard in entries
        ]

    def _unfinished_stages(self) -> list[StoragePath]:
        staging_root = self.folder / _STAGED
        staging_dirs = [staging_root / name for name in staging_root.names()]
        return [
            s
            for s in staging_dirs
            if (s / _READY).exists() and not (s / _PUBLISHED).exists()
        ]

    def _read_stage(self, staging_dir: StoragePath) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(staging_dir.path)

    def _published(self, partitions: Collection[Partition] | None) -> DataFrame:
        paths = self.folders(partitions)
        if not paths:
            return empty_dataframe(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths)

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        return df[self._stored_schema.names].hint("rebalance", *self.layout.names)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return (
            rows.select(*self.schema.names)
            .to(self.schema)
            .withColumns(self.layout.columns)
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        (
            df.sortWithinPartitions(*self.layout.names, *self._key)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.layout.names)
            .parquet(self.folder.path)
        )
