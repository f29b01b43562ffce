"""Replay a recorded feed through a streaming query for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.columns import indicator
from gustline.sources import task_sizes
from gustline.streaming.feed import FileStreamSource


def replay(
    recorded_df: DataFrame,
    base_dir: str,
    start_query: Callable[[FileStreamSource], StreamingQuery],
    order: str = "received_at",
    n_batches: int = 3,
) -> None:
    """Write all recorded rows, unchanged, to the landing directory in batches of similar size.

    Batches are consecutive ranges of ``order``, a timestamp or integer column. The query is
    started from its checkpoint for each batch, and stops when it has caught up.
    """
    feed = FileStreamSource(
        landing=f"{base_dir}/landing", checkpoint=f"{base_dir}/checkpoint"
    )
    sort_key = F.col(order).cast("long")
    quantiles = [i / n_batches for i in range(n_batches)]
    lower_bounds = recorded_df.agg(
        F.percentile_approx(sort_key, quantiles, 100)
    ).first()[0] or [0]
    # The first and last ranges are open-ended, so approximate bounds cannot drop rows.
    batch_index = sum(
        (indicator(sort_key > bound) for bound in lower_bounds[1:]), F.lit(0)
    )
    for i in range(len(lower_bounds)):
        writer = recorded_df.filter(batch_index == i).write.mode("append")
        writer.option("maxRecordsPerFile", task_sizes.ROWS_PER_TASK).parquet(
            feed.landing
        )
        start_query(feed).awaitTermination()
