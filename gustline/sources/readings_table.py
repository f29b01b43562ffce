"""The readings table: one row per station and second, partitioned by UTC date.

The schema and shard count are stored in ``_table/``. Every job opens the table through this
metadata, so a job that is unaware of an added column cannot drop it in a rewrite.
"""

import json
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gustline.functions.clock import utc_date
from gustline.operators.filters import filter_readings_since
from gustline.schema import (
    ARRIVAL_KEY,
    DOUBLE,
    TIMESTAMP,
    INT,
    READING_KEY,
    READINGS,
    STRING,
    Fields,
)
from gustline.sources.dated_table import (
    DatePartitionedTable,
    Partition,
    partition_by_utc_date,
)
from gustline.sources.files import StoragePath
from gustline.sources.inputs import read_files

# Preserves the timestamp the station reported when a reading's timestamp is corrected.
_REPORTED_TIME_FIELD = StructField("reported_utc", TIMESTAMP)

# Column names used during ingestion, which report fields cannot reuse.
_RESERVED_NAMES = (
    *ARRIVAL_KEY,
    _REPORTED_TIME_FIELD.name,
    *(
        "received_at",
        "request",
        "capture",
        "payload",
        "reason",
        "position",
        "date_utc",
        "shard",
    ),
)


class ReadingsTable(DatePartitionedTable):
    """The readings table at a path. ``shards`` applies only if the table does not exist yet."""

    notes_name = "_table"

    def __init__(self, spark: SparkSession, path: str, shards: int = 1):
        self._notes = StoragePath(spark, path) / self.notes_name
        versions = [name for name in self._notes.names() if name.endswith(".json")]
        self._version = len(versions)
        schema = READINGS
        if versions:
            metadata = json.loads((self._notes / versions[-1]).read_text())
            schema = StructType.fromJson(metadata["schema"])
            shards = metadata["shards"]
        super().__init__(
            spark, path, schema, READING_KEY, partition_by_utc_date("dateutc", shards)
        )

    @property
    def fields(self) -> Fields:
        """The report fields that the table stores."""
        excluded = (*ARRIVAL_KEY, _REPORTED_TIME_FIELD.name)
        return {
            field.name: field.dataType
            for field in self.schema
            if field.name not in excluded
        }

    def create_if_absent(self) -> "ReadingsTable":
        """Recover any interrupted write, create the table if needed, and return it."""
        self.recover()
        if not self._version:
            self._note(self.schema)
        return self

    def with_fields(self, fields: Fields) -> "ReadingsTable":
        """Add missing fields to the schema without rewriting files. Existing rows read as null."""
        existing = self.fields
        for name, data_type in fields.items():
            if existing.get(name, data_type) != data_type:
                raise ValueError(
                    f"{name} is already stored as {existing[name].simpleString()}"
                )
        new_fields = [
            StructField(name, data_type)
            for name, data_type in fields.items()
            if name not in existing
        ]
        used_names = {name.lower() for name in (*existing, *_RESERVED_NAMES)}
        for field in new_fields:
            is_valid_name = (
                re.fullmatch(r"[A-Za-z]\w*", field.name)
                and field.name.lower() not in used_names
            )
            if not is_valid_name or field.dataType not in (DOUBLE, INT, STRING):
                raise ValueError(f"{field.simpleString()} cannot be a report field")
            used_names.add(field.name.lower())
        return self._widened(new_fields)

    def with_reported_times(self) -> "ReadingsTable":
        """Add ``reported_utc``, which is null unless a reading's timestamp was corrected."""
        return self._widened(
            []
            if _REPORTED_TIME_FIELD.name in self.schema.names
            else [_REPORTED_TIME_FIELD]
        )

    def _widened(self, new_fields: list[StructField]) -> "ReadingsTable":
        if not new_fields:
            return self
        self._note(StructType([*self.schema.fields, *new_fields]))
        return ReadingsTable(self.spark, self.folder.path)

    def conform(self, readings: DataFrame) -> DataFrame:
        """Add a null column for each field added to the table but missing from ``readings``."""
        excluded = {*readings.columns, *READINGS.names}
        missing = [field for field in self.schema if field.name not in excluded]
        return readings.select(
            "*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing)
        )

    def merge(
        self,
        readings: DataFrame,
        partitions: list[Partition] | None = None,
        replace_equal: bool = True,
    ) -> list[Partition]:
        """Idempotently upsert readings of any age. The latest arrival replaces the whole row."""
        return self.upsert(
            self.conform(readings), "ingest_seq", partitions, replace_equal
        )

    def _note(self, schema: StructType) -> None:
        self._version += 1
        metadata = {"schema": schema.jsonValue(), "shards": self.layout.shards}
        (self._notes / f"{self._version:06d}.json").create_text(json.dumps(metadata))


def write_readings(readings: DataFrame, path: str, shards: int = 1) -> ReadingsTable:
    """Write readings, which must be unique per station and second, creating the table if absent.

    The initial load is an append. Later loads are upserts, so rerunning a load is idempotent.
    """
    table = ReadingsTable(readings.sparkSession, path, shards).create_if_absent()
    if table.periods():
        table.merge(readings)
    else:
        table.append(table.conform(readings))
    return table


def merge_readings(readings: DataFrame, path: str, shards: int = 1) -> ReadingsTable:
    """Upsert reports, including duplicates and corrections, creating the table if absent."""
    table = ReadingsTable(readings.sparkSession, path, shards).create_if_absent()
    table.merge(readings)
    return table


def scan_readings(
    spark: SparkSession,
    path: str,
    since: date | None = None,
    until: date | None = None,
    station: str | None = None,
) -> DataFrame:
    """Return stored readings with ``date_utc``, from ``since`` (inclusive) to ``until`` (exclusive).

    Partitions are pruned by date, and also by shard when ``station`` is given. An unpartitioned
    Parquet export of the table is accepted too.
    """
    names = StoragePath(spark, path).names()
    if not names:
        raise FileNotFoundError(f"there is no readings table at {path}")
    if any(
        name == ReadingsTable.notes_name or name.startswith("date_utc=")
        for name in names
    ):
        table = ReadingsTable(spark, path)
        readings = table.scan()
        if station is not None and table.layout.shards > 1:
            readings = readings.filter(
                F.col("shard") == table.layout.shard_of(F.lit(station))
            )
        readings = readings.drop("shard")
    else:
        readings = read_files(spark, path, READINGS).withColumn(
            "date_utc", utc_date("dateutc")
        )
    if station is not None:
        readings = readings.filter(F.col("station_id") == station)
    if since is not None:
        readings = filter_readings_since(readings, since).filter(
            F.col("date_utc") >= since
        )
    if until is not None:
        readings = readings.filter(F.col("date_utc") < until)
    return readings
