"""Per-station streaming state that is persisted across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gustline.sources.dated_table import empty_dataframe
from gustline.sources.files import StoragePath
from gustline.sources.results import materialize
from gustline.streaming.feed import FileStreamSource


class BatchStateStore:
    """A state table in the stream's checkpoint that each batch derives from the previous state.

    Keyed streaming state would send all of a station's backlog to one task; a table lets the
    batch operators distribute it. Batches alternate between two slots, so a batch that is retried
    after a crash can still read its input state.
    """

    def __init__(
        self, spark: SparkSession, feed: FileStreamSource, name: str, schema: StructType
    ):
        self._spark = spark
        self._folder = StoragePath(spark, feed.checkpoint) / "memory" / name
        self._schema = schema

    def before(self, batch_id: int) -> DataFrame:
        """Return the state committed by the previous batch, or an empty DataFrame for batch 0."""
        if batch_id == 0:
            return empty_dataframe(self._spark, self._schema)
        if not self._seal(batch_id - 1).exists():
            raise FileNotFoundError(
                f"{self._folder.path} has no memory of batch {batch_id - 1}"
            )
        return self._read(batch_id - 1)

    def after(self, batch_id: int, state_df: DataFrame) -> DataFrame:
        """Commit and return a batch's output state. A retry keeps any state already committed."""
        if not self._seal(batch_id).exists():
            materialize(state_df.select(*self._schema.names), self._slot(batch_id).path)
            self._seal(batch_id).touch()
        return self._read(batch_id)

    def _slot(self, batch_id: int) -> StoragePath:
        return self._folder / f"slot-{batch_id % 2}"

    def _seal(self, batch_id: int) -> StoragePath:
        return self._slot(batch_id) / f"_SUCCESS_OF_BATCH_{batch_id}"

    def _read(self, batch_id: int) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._slot(batch_id).path)
