"""Streaming file source for a landing folder.

Readings streams set no watermark, because corrections must be accepted however late they arrive.
State is kept in tables instead of Spark's state store, and any batch can be replayed after a crash.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gustline.operators.spreading import deal
from gustline.schema import REQUESTS
from gustline.sources.access_log import (
    requests_with_time_based_seq,
    with_source_metadata,
)
from gustline.sources.inputs import ACCESS_LOG, load_with_reader
from gustline.sources.task_sizes import bounded_tasks, count_full_tasks

# A scan cannot split a row group or gzip file. Repartition above this multiple of ROWS_PER_TASK.
_MAX_TASK_SIZE_RATIO = 2


def _count_rows_per_task(batch: DataFrame) -> list[int]:
    row_counts = (
        batch.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    return [n_rows for _, n_rows in row_counts.collect()]


@dataclass(frozen=True)
class FileStreamSource:
    """The input folder, checkpoint location and trigger settings of a file stream.

    Attributes:
        landing: the input folder into which completed files are moved.
        checkpoint: the stream's checkpoint folder; restarting with it resumes the stream.
        every_s: the trigger interval in seconds. If None, process the available files and stop.
        max_files: the maximum files per batch, which keeps a backlog from forming one huge batch.
        file_format: the format of the input files.
    """

    landing: str
    checkpoint: str
    every_s: int | None = None
    max_files: int | None = None
    file_format: str = "parquet"

    def read(self, spark: SparkSession, input_schema: StructType) -> DataFrame:
        """Read the landing folder as a streaming DataFrame."""
        return load_with_reader(
            self._reader(spark), self.landing, input_schema, self.file_format
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this source's checkpoint location and trigger."""
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        if self.every_s is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.every_s} seconds")

    def for_each_batch(
        self,
        spark: SparkSession,
        input_schema: StructType,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its batch ID."""
        is_access_log = self.file_format == ACCESS_LOG and input_schema == REQUESTS

        def start_query(
            stream: DataFrame, handler: Callable[[DataFrame, int], None]
        ) -> StreamingQuery:
            # Configure both sessions: a batch has its own, but tables are read in the outer one.
            def run_with_bounded_tasks(batch: DataFrame, batch_id: int) -> None:
                row_counts = _count_rows_per_task(batch)
                with bounded_tasks(spark, batch.sparkSession, n_rows=sum(row_counts)):
                    if (
                        not is_access_log
                        and count_full_tasks(max(row_counts, default=0))
                        > _MAX_TASK_SIZE_RATIO
                    ):
                        # Repartition by row ID so that even duplicate rows are spread across tasks.
                        batch = deal(batch, F.monotonically_increasing_id())
                    handler(batch, batch_id)

            # The query captures these settings at startup and uses them to scan the input files.
            with bounded_tasks(spark):
                return self.writer(stream).foreachBatch(run_with_bounded_tasks).start()

        if not is_access_log:
            return start_query(self.read(spark, input_schema), process_batch)

        # The order of log lines can be determined only inside a micro-batch.
        def process_log_batch(lines: DataFrame, batch_id: int) -> None:
            process_batch(requests_with_time_based_seq(lines), batch_id)

        lines = with_source_metadata(self._reader(spark).text(self.landing))
        return start_query(lines, process_log_batch)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        if self.max_files is None:
            return spark.readStream
        return spark.readStream.option("maxFilesPerTrigger", self.max_files)
