"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gustline.sources.files import TempFolder, StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_LIGHT_COMPRESSION_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


def get_checkpoint_folder(spark: SparkSession) -> StoragePath:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gustline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return StoragePath(spark, folder)


def create_scratch_folder(spark: SparkSession, purpose: str) -> TempFolder:
    """Create a temporary folder under the checkpoint folder."""
    return TempFolder(get_checkpoint_folder(spark), purpose)


def settle(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows. Intended for small results that are used several times."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, purpose: str, lightly: bool = False) -> DataFrame:
    """Materialize rows as Parquet in a scratch folder. Intended for large results that are reused.

    Unlike a checkpoint, the result is compressed, columnar, and has size statistics. Set
    ``lightly`` for high-cardinality data: lighter compression is faster for slightly more space.
    """
    return _materialize(
        rows, create_scratch_folder(rows.sparkSession, purpose), lightly
    )


@contextmanager
def set_aside(
    rows: DataFrame, purpose: str, lightly: bool = False
) -> Iterator[DataFrame]:
    """Like :func:`stored`, but delete the files on exit so a stream does not accumulate them."""
    folder = create_scratch_folder(rows.sparkSession, purpose)
    try:
        yield _materialize(rows, folder, lightly)
    finally:
        folder.discard()


def _materialize(rows: DataFrame, folder: TempFolder, lightly: bool) -> DataFrame:
    options = _LIGHT_COMPRESSION_OPTIONS if lightly else {}
    rows.write.options(**options).parquet(folder.path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IterationState:
    """The state of an iterative algorithm, written to a new Parquet table at each step.

    Unlike a checkpoint, a table also resets Spark's size estimate, which joins would otherwise
    multiply from step to step.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._folder: TempFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write and return the next state. The previous one is deleted and can no longer be read."""
        folder = create_scratch_folder(self._spark, self._purpose)
        rows.write.parquet(folder.path)
        if self._folder is not None:
            self._folder.discard()
        self._folder = folder
        return self._spark.read.schema(rows.schema).parquet(folder.path)
