"""Helpers for building test tables and comparing results. All timestamps are naive UTC."""

import io
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gustline.schema import READINGS
from gustline.sources.inputs import SCHEMAS, input_path

BASE_TIME = datetime(2023, 2, 1, 10)
DAY = 86400


def at(when: float | str) -> datetime:
    """Return a datetime from an ISO string or an offset in seconds from ``BASE_TIME``."""
    return (
        datetime.fromisoformat(when)
        if isinstance(when, str)
        else BASE_TIME + timedelta(0, when)
    )


def reading(when, seq=1, station="a", **fields) -> dict:
    """Build a typed reading whose ``received_at`` defaults to its event time."""
    timestamps = dict.fromkeys(["dateutc", "received_at"], at(when))
    return {"station_id": station, "ingest_seq": seq, **timestamps, **fields}


def make_log_rows(column: str, payloads, station="a", first_seq=1) -> list[dict]:
    """Build one log row per payload, received one second apart."""
    return [
        {
            "station_id": station,
            "ingest_seq": seq,
            "received_at": at(seq),
            column: payload,
        }
        for seq, payload in enumerate(payloads, first_seq)
    ]


def to_arrow_table(records, schema=READINGS) -> pa.Table:
    """Convert records to an Arrow table using a Spark schema. Missing fields become null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_dataframe(spark, records, schema=READINGS) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def write_parquet_file(output_dir: Path, records, schema=READINGS) -> str:
    """Write records to a new Parquet file in ``output_dir`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(records, schema), output_dir / f"{uuid4().hex}.parquet"
    )
    return str(output_dir)


def list_data_files(table_dir) -> set[str]:
    """Return the paths of a table's committed data files, relative to ``table_dir``."""
    relative_paths = (
        str(path.relative_to(table_dir)) for path in Path(table_dir).rglob("part-*")
    )
    return {name for name in relative_paths if not name.startswith("_")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which has one section per operator."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _strip_time_zones(table: pa.Table) -> pa.Table:
    def to_naive_type(data_type):
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, to_naive_type(field.type)) for field in table.schema])
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    table = _strip_time_zones(df.select(*(columns or df.columns)).toArrow())
    sort_keys = [
        (f.name, "ascending") for f in table.schema if not pa.types.is_nested(f.type)
    ]
    return [tuple(record.values()) for record in table.sort_by(sort_keys).to_pylist()]


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(input_path(str(data_dir), name)).create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, approx_columns=()
) -> None:
    """Assert equal schemas and rows in any order, with a tolerance only for ``approx_columns``."""
    actual, expected = _strip_time_zones(actual), _strip_time_zones(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    exact_columns = [name for name in actual.column_names if name not in approx_columns]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    actual_exact = actual.select(exact_columns)
    expected_exact = expected.select(exact_columns)
    if not actual_exact.equals(expected_exact):
        for actual_row, expected_row in zip(
            actual_exact.to_pylist(), expected_exact.to_pylist()
        ):
            assert actual_row == expected_row
    for name in approx_columns:
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )
