"""Helpers for running vectorised code over DataFrame partitions in size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from gustline.sources.scratch import create_scratch_folder

# Vectorised code uses tens of bytes per byte of text and is fastest when that fits in the CPU cache.
BATCH_BYTES = 2**20
_SHARED_PART_BYTES = 2**22

Values = pa.Array | np.ndarray | Sequence
Columns = Mapping[str, Values]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it even if it is not installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark, package_dir.name)
    zip_file = folder / f"{folder.name}.zip"
    zip_file.create_bytes(buffer.getvalue())
    context.addPyFile(zip_file.path)
    _shipped_contexts.add(context)


def share[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model whose size is bounded by its settings. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(model)


class ChunkedBroadcastArray:
    """A large array broadcast in chunks. A task reads slices and caches one chunk at a time."""

    def __init__(self, spark: SparkSession, rows: np.ndarray):
        self.shape = rows.shape
        self._size = chunk_size = max(_SHARED_PART_BYTES // rows[0].nbytes, 1)
        self._parts = [
            share(spark, rows[i : i + chunk_size])
            for i in range(0, len(rows), chunk_size)
        ]
        self._held: dict[int, np.ndarray] = {}

    def __getitem__(self, key: slice) -> np.ndarray:
        start, stop, _ = key.indices(self.shape[0])
        chunk_starts = range(start - start % self._size, stop, self._size)
        return np.concatenate(
            [self._part(i)[max(start - i, 0) : stop - i] for i in chunk_starts]
        )

    def _part(self, first: int) -> np.ndarray:
        if first not in self._held:
            chunk = self._parts[first // self._size]
            # Load from the file, because a worker would cache ``value`` indefinitely.
            # Only encrypted broadcasts have no file.
            path = getattr(chunk, "_path", None)
            self._held = {first: chunk.load_from_path(path) if path else chunk.value}
        return self._held[first]

    def destroy(self) -> None:
        """Destroy all broadcast chunks on the driver and the executors."""
        for chunk in self._parts:
            chunk.destroy()


def select_doc_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid clashes with operator columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        *extra_cols,
    )


def _slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices of the texts or lists that start within the same ``max_bytes`` block.

    Individual values are never split.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def _as_array(values: Values, kind: pa.DataType) -> pa.Array:
    return (
        values.cast(kind, safe=False)
        if isinstance(values, pa.Array)
        else pa.array(values, kind)
    )


def map_stream(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    sized_by: str | None = "text",
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each partition's batches, producing any number of output batches.

    Input batches are split by the size of the ``sized_by`` column. Columns missing from a result
    are filled with nulls.
    """
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in (
                _slice_by_bytes(batch[sized_by], max_bytes)
                if sized_by
                else [slice(None)]
            ):
                yield batch[row_slice]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(split_batches(batches)):
            nulls = pa.nulls(len(next(iter(columns.values()))))
            arrays = [
                _as_array(columns.get(field.name, nulls), field.type)
                for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    ship_package(rows.sparkSession)
    return rows.mapInArrow(process_partition, output_schema)


def map_rows(
    rows: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    source: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace the ``source`` column with the columns in ``schema``, computed from it per row."""
    passthrough_fields = [field for field in rows.schema if field.name != source]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                **{field.name: batch[field.name] for field in passthrough_fields},
                **compute(batch[source]),
            }

    output_schema = StructType(passthrough_fields + StructType.fromDDL(schema).fields)
    return map_stream(rows, process_partition, output_schema, source, max_bytes)


def make_text_udf(
    spark: SparkSession, compute: Callable[..., Values], returns: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and any others. The rest of the row stays in the JVM."""
    return_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(return_type)

    def run(*columns: pa.Array) -> pa.Array:
        results = [
            _as_array(compute(*(column[row_slice] for column in columns)), arrow_type)
            for row_slice in _slice_by_bytes(columns[0], BATCH_BYTES)
        ]
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    ship_package(spark)
    return F.arrow_udf(run, return_type)


def to_list_array(values: Values, bounds: np.ndarray) -> pa.Array:
    """Build a list array from flat ``values`` and the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: Values) -> pa.Array:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)
