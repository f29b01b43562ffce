"""Derived tables, which can always be recomputed and are therefore overwritten in full."""

from pyspark.sql import DataFrame

from gustline.sources.files import SPARK_INTERNAL_NAMES, StoragePath
from gustline.sources.task_sizes import bounded_tasks


def _claim_output_folder(folder: StoragePath, partition_by: str | None) -> None:
    """Mark an empty folder as an output, or check that it contains only a previous result.

    The marker file is stored next to the folder, so it survives an overwrite, even a failed one.
    """
    marker = folder.beside(f"_{folder.name}.result")
    names = folder.names()
    output_prefixes = ("part-", ".part-", f"{partition_by}=", *SPARK_INTERNAL_NAMES)
    is_previous_result = marker.exists() and all(
        name.startswith(output_prefixes) for name in names
    )
    if not names:
        marker.touch()
    elif not is_previous_result:
        raise FileExistsError(
            f"{folder.path} holds something other than an earlier result"
        )


def materialize(
    rows: DataFrame,
    path: str | None = None,
    view: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write rows to ``path``, register them as a temporary ``view``, or both, and return them.

    A previous result is overwritten. A folder that contains anything else, even another Parquet
    table, raises ``FileExistsError``, so a mistyped path cannot cause data loss.
    """
    spark = rows.sparkSession
    if path is not None:
        _claim_output_folder(StoragePath(spark, path), partition_by)
        with bounded_tasks(spark):
            rows.write.mode("overwrite").parquet(path, partitionBy=partition_by)
        rows = spark.read.schema(rows.schema).parquet(path)
    if view is not None:
        rows.createOrReplaceTempView(view)
    return rows
