"""Readers for a fleet's input files. Schemas are declared, never inferred."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gustline import schema
from gustline.sources.access_log import (
    requests_with_time_based_seq,
    with_source_metadata,
)

SCHEMAS = {
    "readings": schema.READINGS,
    "incoming_readings": schema.INCOMING_READINGS,
    "requests": schema.REQUESTS,
    "captures": schema.CAPTURES,
    "collector_copies": schema.COLLECTOR_COPIES,
    "stations": schema.STATIONS,
}

# Fail the job on a malformed record instead of parsing it as a row of nulls.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "csv": {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
}

# Web server access log format, valid only for the requests input.
ACCESS_LOG = "access-log"

FORMATS = (*FORMAT_OPTIONS, ACCESS_LOG)


def load_with_reader(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    input_schema: StructType,
    file_format: str,
) -> DataFrame:
    """Load the files at ``path`` with an explicit schema, in one of the supported ``FORMATS``."""
    if file_format != ACCESS_LOG:
        return reader.load(
            path, file_format, input_schema, **FORMAT_OPTIONS[file_format]
        )
    if input_schema != schema.REQUESTS:
        raise ValueError("an access log holds requests, which this job does not read")
    return requests_with_time_based_seq(with_source_metadata(reader.text(path)))


def read_files(
    spark: SparkSession,
    path: str,
    input_schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files as a batch DataFrame using :func:`load_with_reader`."""
    return load_with_reader(spark.read, path, input_schema, file_format)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input dataset ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of the datasets listed in ``SCHEMAS`` from ``data_dir``."""
    return read_files(spark, input_path(data_dir, name), SCHEMAS[name])
