"""Window operations over series that are too large for one task.

``Window.partitionBy("station_id")`` sends a station's whole history to a single task. These
operators split each series into blocks of bounded size, process the blocks in parallel, and pass
only the required boundary state between them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.clock import DAY_S, bucket_index
from gustline.functions.columns import ColumnOrName, as_column

STATION_KEY = ("station_id",)

# A block spans 2**16 positions, so it holds at most 65,536 rows.
_BLOCK_BITS = 16

# Block size for series indexed by epoch hour or epoch day.
PERIODS_PER_BLOCK = 1024


@dataclass(frozen=True, eq=False)
class SeriesOrder:
    """An integer sort key, ``position``, and the number of block tiers it requires.

    Positions are unique within a series, unless ``ties_by`` breaks ties among a few rows.
    """

    position: Column
    tiers: int
    ties_by: Column | None = None


def order_by_time(instant: ColumnOrName = "dateutc") -> SeriesOrder:
    """Order by epoch seconds. A year has 482 blocks, so the partial aggregates fit in one task."""
    return SeriesOrder(F.unix_seconds(instant), tiers=1)


def order_by_arrival(ties_by: str | None = None) -> SeriesOrder:
    """Order by ``ingest_seq``.

    Sequence numbers can be dense, or sparse across the 64-bit range with one row per block. Three
    tiers of nested blocks limit every window partition to 65,536 rows in either case.
    """
    return SeriesOrder(F.col("ingest_seq"), tiers=3, ties_by=ties_by and F.col(ties_by))


@dataclass(frozen=True, eq=False)
class MergeableAggregate:
    """An aggregate of ``value`` that can be reapplied to merge its own partial results.

    ``in_any_order`` also receives the sort key. It can be omitted for order-independent aggregates.
    """

    value: Column
    in_order: Callable[[Column], Column]
    in_any_order: Callable[[Column, Column], Column] | None = None

    def summary(self, column: Column, sort_key: Column) -> Column:
        """Return the aggregate expression for unordered rows."""
        return (
            self.in_any_order(column, sort_key)
            if self.in_any_order
            else self.in_order(column)
        )


def latest(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable aggregate for the latest non-null value."""
    return MergeableAggregate(
        as_column(value),
        lambda column: F.last(column, ignorenulls=True),
        lambda column, sort_key: F.max_by(column, F.when(column.isNotNull(), sort_key)),
    )


def total(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable aggregate for the sum."""
    return MergeableAggregate(as_column(value), F.sum)


def max_aggregate(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable aggregate for the maximum."""
    return MergeableAggregate(as_column(value), F.max)


def lowest(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable aggregate for the minimum."""
    return MergeableAggregate(as_column(value), F.min)


def with_running_aggregates(
    df: DataFrame,
    order: SeriesOrder,
    aggregates: Mapping[str, MergeableAggregate],
    keys: Sequence[str] = STATION_KEY,
    inclusive: bool = False,
) -> DataFrame:
    """Set one column per aggregate over the series' preceding rows, or null if there are none.

    With ``inclusive``, the window frame also includes the current row.

    Each block is reduced to a partial aggregate. The partials of all preceding blocks are merged
    into a seed row at the start of each block, and a window within the block computes the running
    values. The input rows are shuffled once.
    """
    running_exprs = {
        name: agg.in_order(F.col(name)) for name, agg in aggregates.items()
    }

    def get_sort_key(series: DataFrame) -> Column:
        return (
            F.struct("_position", "_tie")
            if "_tie" in series.columns
            else F.col("_position")
        )

    def apply_window(
        series: DataFrame, partition_keys: Sequence[str], frame_end: int
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(get_sort_key(series))
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return series.withColumns(
            {name: column.over(frame) for name, column in running_exprs.items()}
        )

    def prefix_scan(series: DataFrame, tiers: int, frame_end: int) -> DataFrame:
        if tiers == 0:
            return apply_window(series, keys, frame_end)
        with_block = series.withColumn("_block", F.shiftright("_position", _BLOCK_BITS))
        sort_key = get_sort_key(series)
        partials = with_block.groupBy(*keys, "_block").agg(
            *(
                agg.summary(F.col(name), sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        # Recurse on the partial aggregates, using the block index as the position.
        seeds = prefix_scan(
            partials.withColumnRenamed("_block", "_position"), tiers - 1, -1
        )
        # Seed rows have a null position, so they sort first within their block.
        seeded = with_block.unionByName(
            seeds.withColumnRenamed("_position", "_block"), allowMissingColumns=True
        )
        aggregated = apply_window(seeded, [*keys, "_block"], frame_end)
        return aggregated.filter(F.col("_position").isNotNull()).drop("_block")

    values = {name: agg.value for name, agg in aggregates.items()}
    tiebreaker = {} if order.ties_by is None else {"_tie": order.ties_by}
    series = df.withColumns({"_position": order.position, **tiebreaker, **values})
    return prefix_scan(series, order.tiers, frame_end=0 if inclusive else -1).drop(
        "_position", *tiebreaker
    )


def with_adjacent_positions(
    df: DataFrame, position_col: str, block_size: int
) -> DataFrame:
    """Add the ``prior`` and ``next`` positions in each station's series, null at its ends.

    This scans the input once and shuffles it twice, which suits small, expensive aggregates. The
    first window runs within each block; the second links the boundary rows across blocks.
    """
    window = Window.partitionBy(*STATION_KEY, "_block").orderBy(position_col)
    adjacent = {
        "prior": F.lag(position_col).over(window),
        "next": F.lead(position_col).over(window),
    }
    is_interior = F.col("prior").isNotNull() & F.col("next").isNotNull()
    return (
        df.withColumn("_block", bucket_index(position_col, block_size))
        .withColumns(adjacent)
        .withColumn("_block", F.when(is_interior, F.col("_block")))
        .withColumns({name: F.coalesce(name, expr) for name, expr in adjacent.items()})
        .drop("_block")
    )


def with_bounded_window_columns(
    df: DataFrame,
    add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
    back_s: int,
    ahead_s: int = 0,
    instant: str = "dateutc",
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Add window columns that need only a bounded lookback and lookahead.

    ``add_columns`` receives the DataFrame and a window ordered by epoch seconds. The window covers
    at least ``back_s`` before to ``ahead_s`` after each row. To ensure this, rows near a block
    boundary are replicated to the adjacent block; blocks are sized so that this affects at most
    one row in six.
    """
    block_size_s = max(DAY_S, 6 * (back_s + ahead_s))
    epoch_s = F.col("_second")
    target_blocks = F.sequence(
        bucket_index(epoch_s - ahead_s, block_size_s),
        bucket_index(epoch_s + back_s, block_size_s),
    )
    replicated = df.withColumn("_second", F.unix_seconds(instant)).withColumn(
        "_block", F.explode(target_blocks)
    )
    return (
        add_columns(replicated, Window.partitionBy(*keys, "_block").orderBy(epoch_s))
        .filter(F.col("_block") == bucket_index(epoch_s, block_size_s))
        .drop("_second", "_block")
    )
