"""Time-based train/test split for hourly examples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.spreading import hour_bucket, join_for_window


def hold_out_latest(examples: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Add ``held_out``, true for the latest ``1 / holdout_divisor`` of each station's hours.

    The holdout size is rounded down. Splitting by time prevents leakage of future data.
    """
    bucketed = examples.withColumn("_part", hour_bucket())
    running_window = Window.partitionBy("station_id").orderBy(F.desc("_part"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_later_rows = F.sum("count").over(running_window) - F.col("count")
    quotas = (
        bucketed.groupBy("station_id", "_part")
        .count()
        .withColumn(
            "_quota",
            F.floor(F.sum("count").over(full_window) / holdout_divisor) - n_later_rows,
        )
        .drop("count")
    )
    bucket_window = Window.partitionBy("station_id", "_part").orderBy(F.desc("hour"))
    return (
        join_for_window(bucketed, quotas, ["station_id", "_part"])
        .withColumn("held_out", F.row_number().over(bucket_window) <= F.col("_quota"))
        .select(*examples.columns, "held_out")
    )
