"""Gaps-and-islands grouping, used to detect runs, segments, streaks and stuck sensors.

The input is a DataFrame of *spans*: intervals with integer ``start`` and ``end`` columns that do
not overlap within a series. A reading is a span that starts and ends on the same second.
A *stretch* (island) is a maximal group of consecutive matching spans.

Spans are first merged within blocks (UTC days by default) into partial stretches, or *pieces*.
Only the first and last piece of a block can continue into another block, so the task that merges
a series across blocks receives at most two rows per block, regardless of the input row count.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gustline.functions.clock import DAY_S, bucket_index
from gustline.functions.columns import all_of
from gustline.operators.series import STATION_KEY


def at(position: Column) -> dict[str, Column]:
    """Return the ``start`` and ``end`` columns of a span covering a single position."""
    return {"start": position, "end": position}


def length() -> Column:
    """Return the span length, ``end - start``."""
    return F.col("end") - F.col("start")


@dataclass(frozen=True, eq=False)
class StretchRule:
    """Defines how consecutive spans are grouped into stretches, aggregated and filtered.

    Attributes:
        gap: a gap of at least this size starts a new stretch; None allows gaps of any size.
        same: columns that must be constant within a stretch, using null-safe equality.
        totals: maps each column to aggregate to its aggregate function, such as ``F.sum``.
        keep: filter predicate on the resulting stretches; None keeps all.
        keys: the partition columns that identify a series.
        block: the block size, in the same unit as ``start``.
    """

    gap: int | None
    same: Sequence[str] = ()
    totals: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    keep: Column | None = None
    keys: Sequence[str] = STATION_KEY
    block: int = DAY_S

    def stretches(self, spans: DataFrame) -> DataFrame:
        """Return one row per stretch that passes the ``keep`` filter.

        The output has the ``keys``, ``same`` and ``totals`` columns, ``start`` and ``end``, and
        ``prior_end`` and ``next_start`` from the adjacent spans (null at the series boundaries).
        """
        return self.stitch(self.pieces(spans))

    def pieces(self, spans: DataFrame) -> DataFrame:
        """Merge spans within each block. Blocks are independent, so the result can be persisted.

        Input already partitioned by ``block`` should include that column to avoid a shuffle.
        """
        if "block" not in spans.columns:
            spans = spans.withColumn("block", bucket_index("start", self.block))
        window = Window.partitionBy(*self.keys, "block").orderBy("start")
        flagged = spans.withColumns(
            {
                "_opens": ~self._continues(window),
                "prior_end": F.lag("end").over(window),
                "next_start": F.lead("start").over(window),
            }
        )
        pieces = self._merge(flagged, window)
        return (
            pieces
            if self.keep is None
            else pieces.filter(_is_at_block_boundary() | self.keep)
        )

    def stitch(self, pieces: DataFrame) -> DataFrame:
        """Merge pieces across block boundaries into complete stretches."""
        window = Window.partitionBy(*self.keys, "block").orderBy("start")
        # Set block to null on boundary pieces so they share one window partition per series.
        # Interior pieces are already complete and stay partitioned by block.
        regrouped = pieces.withColumn(
            "block", F.when(~_is_at_block_boundary(), F.col("block"))
        )
        flagged = regrouped.withColumns(
            {
                "_opens": F.col("prior_end").isNotNull() | ~self._continues(window),
                "prior_end": F.coalesce("prior_end", F.lag("end").over(window)),
                "next_start": F.coalesce("next_start", F.lead("start").over(window)),
            }
        )
        stretches = self._merge(flagged, window).drop("block")
        return stretches if self.keep is None else stretches.filter(self.keep)

    def with_progress(self, pieces: DataFrame) -> DataFrame:
        """Add a ``progress`` struct to each piece: its stretch's ``start`` and running ``totals``.

        The running totals include the piece itself.
        """
        window = Window.partitionBy(*self.keys, "_group").orderBy("start")
        starts_stretch = F.col("prior_end").isNotNull() | ~self._continues(window)
        stretch_window = Window.partitionBy(*self.keys, "_group", "_stretch").orderBy(
            "start"
        )
        aggregates = {"start": F.min, **self.totals}
        progress = F.struct(
            *(
                agg_fn(name).over(stretch_window).alias(name)
                for name, agg_fn in aggregates.items()
            )
        )
        return (
            pieces.withColumn(
                "_group", F.when(~_is_at_block_boundary(), F.col("block"))
            )
            .withColumn("_opens", starts_stretch)
            .withColumn("_stretch", F.count_if("_opens").over(window))
            .withColumn("progress", progress)
            .drop("_group", "_opens", "_stretch")
        )

    def resumed(self, latest_pieces: DataFrame) -> DataFrame:
        """Restore ``start`` and ``totals`` from ``progress`` on each series' first input piece.

        This lets :meth:`stitch` resume incrementally without reading the earlier pieces.
        """
        is_first = (
            F.row_number().over(Window.partitionBy(*self.keys).orderBy("start")) == 1
        )
        restored_columns = {
            name: F.when(is_first, F.col("progress")[name]).otherwise(F.col(name))
            for name in ("start", *self.totals)
        }
        return latest_pieces.withColumns(restored_columns)

    def _continues(self, window: WindowSpec) -> Column:
        prior_end = F.lag("end").over(window)
        conditions = [prior_end.isNotNull()]
        if self.gap is not None:
            conditions.append(F.col("start") - prior_end < self.gap)
        conditions += [
            F.col(name).eqNullSafe(F.lag(name).over(window)) for name in self.same
        ]
        return all_of(conditions)

    def _merge(self, flagged: DataFrame, window: WindowSpec) -> DataFrame:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            flagged.withColumn("_stretch", F.count_if("_opens").over(running_window))
            .groupBy(*self.keys, "block", "_stretch", *self.same)
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                F.min_by("prior_end", "start").alias("prior_end"),
                F.max_by("next_start", "start").alias("next_start"),
                *(agg_fn(name).alias(name) for name, agg_fn in self.totals.items()),
            )
            .drop("_stretch")
        )


def _is_at_block_boundary() -> Column:
    return F.col("prior_end").isNull() | F.col("next_start").isNull()
