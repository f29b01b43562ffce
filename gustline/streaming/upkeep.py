"""Periodic compaction, between micro-batches, of the small files that each batch appends."""

import re
import time
from collections.abc import Collection
from datetime import date

from gustline.defaults import COMPACTION_INTERVAL_S
from gustline.sources.compaction import compact
from gustline.sources.dated_table import DatePartitionedTable, Partition
from gustline.sources.files import StoragePath
from gustline.streaming.feed import FileStreamSource


class CompactionScheduler:
    """Compacts a table periodically, checking only recently written date partitions.

    Those dates and the last compaction time are stored in the checkpoint, so they survive
    restarts. With ``whole_table_first``, the stream's first compaction checks all partitions.
    """

    def __init__(
        self,
        table: DatePartitionedTable,
        feed: FileStreamSource,
        name: str = "readings",
        every_s: float = COMPACTION_INTERVAL_S,
        whole_table_first: bool = False,
    ):
        state_dir = (
            StoragePath(table.spark, feed.checkpoint) / "memory" / f"{name}_upkeep"
        )
        self._table = table
        self._every_s = every_s
        self._whole_table_first = whole_table_first
        # The dates written since the last compaction, and those written in the interval before it.
        self._recent = state_dir / "recent"
        self._earlier = state_dir / "earlier"
        self._timer = state_dir / "timer"

    def after_batch(self, written: Collection[Partition]) -> None:
        """Record the partition dates that a batch wrote, and run compaction if it is due."""
        recent_dates = _read_dates(self._recent) | {
            partition.period for partition in written
        }
        if not self._timer.exists():
            self._timer.touch()
        if time.time() - self._timer.modified_at() >= self._every_s:
            is_full_scan = self._whole_table_first and not self._earlier.exists()
            candidates = (
                None
                if is_full_scan
                else self._shards_of(recent_dates | _read_dates(self._earlier))
            )
            compact(self._table, among=candidates, busy=self._shards_of(recent_dates))
            self._earlier.write_note(_listed(recent_dates))
            self._timer.touch()
            recent_dates = set()
        self._recent.write_note(_listed(recent_dates))

    def _shards_of(self, dates: Collection[date]) -> list[Partition]:
        return [
            Partition(day, shard)
            for day in dates
            for shard in range(self._table.layout.shards)
        ]


def _listed(dates: Collection[date]) -> str:
    return "\n".join(map(str, sorted(dates)))


def _read_dates(path: StoragePath) -> set[date]:
    text = path.read_text() if path.exists() else ""
    return set(map(date.fromisoformat, re.findall(r"\d{4}-\d\d-\d\d", text)))
