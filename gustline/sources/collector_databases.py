"""Load readings from the SQLite databases of standalone collectors."""

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import PurePosixPath
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.spreading import deal
from gustline.schema import COLLECTOR_COPIES, REPORT_FIELDS

ROWS_PER_TASK = 100_000

# A database may also contain derived tables. Only the readings table has a stationtype column.
_FIND_READINGS_TABLES_SQL = """
    SELECT tables.name FROM sqlite_master AS tables, pragma_table_info(tables.name) AS columns
    WHERE tables.type = 'table' AND columns.name = 'stationtype'"""


def read_collector_databases(
    spark: SparkSession, path: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Read the ``*.sqlite`` and ``*.sqlite3`` files under ``path`` as ``COLLECTOR_COPIES``.

    ``station_id`` is the file stem and ``copied_at`` is its modification time. Each file is read in
    parallel by rowid range, so the directory must be mounted at the same path on all executors.
    """

    # These functions are nested so they are pickled by value; executors don't need this package.
    def query_readings(uri: str, columns: str, condition: str = "true") -> list[tuple]:
        parsed_uri = urlparse(uri)
        if parsed_uri.scheme != "file":
            raise ValueError(f"SQLite can open only mounted files, not {uri}")
        read_only_uri = f"file:{parsed_uri.path}?mode=ro&immutable=1"
        with closing(sqlite3.connect(read_only_uri, uri=True)) as conn:
            conn.text_factory = lambda raw: raw.decode(errors="replace")
            tables = conn.execute(_FIND_READINGS_TABLES_SQL).fetchall()
            if len(tables) != 1:
                raise ValueError(f"{uri} holds {len(tables)} tables of readings")
            table = tables[0][0].replace('"', '""')
            return conn.execute(
                f'SELECT {columns} FROM "{table}" WHERE {condition}'
            ).fetchall()

    def plan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            min_id, max_id = (
                query_readings(file["path"], f"{agg}(rowid)")[0][0]
                for agg in ("min", "max")
            )
            if min_id is not None:
                starts = range(min_id, max_id + 1, rows_per_task)
                yield pa.RecordBatch.from_pylist(
                    [{**file, "start": start} for start in starts]
                )

    select_list = ", ".join(f"CAST({name} AS TEXT)" for name in REPORT_FIELDS)
    column_names = COLLECTOR_COPIES.names

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            uri, start = split["path"], split["start"]
            rows = query_readings(
                uri,
                select_list,
                f"rowid BETWEEN {start} AND {start + rows_per_task - 1}",
            )
            if rows:
                station_id = pa.scalar(PurePosixPath(unquote(uri)).stem)
                copied_at = pa.scalar(split["copied_us"], pa.timestamp("us", "UTC"))
                metadata_arrays = [
                    pa.repeat(value, len(rows)) for value in (station_id, copied_at)
                ]
                field_arrays = [pa.array(column, pa.string()) for column in zip(*rows)]
                yield pa.record_batch(
                    metadata_arrays + field_arrays, names=column_names
                )

    files = spark.read.load(
        path,
        "binaryFile",
        pathGlobFilter="*.{sqlite,sqlite3}",
        recursiveFileLookup=True,
    ).select("path", F.unix_micros("modificationTime").alias("copied_us"))
    ranges = files.mapInArrow(
        plan_ranges, "path STRING, copied_us BIGINT, start BIGINT"
    )
    return deal(ranges, "path", "start").mapInArrow(read_ranges, COLLECTOR_COPIES)
