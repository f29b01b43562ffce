"""Utilities that keep task sizes bounded as the input grows.

Spark sizes tasks by compressed bytes and a fixed number of shuffle partitions. A reading takes
about 30 times more space in a sort than in a Parquet file, so this module sizes tasks by row count.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from heapq import heapreplace
from threading import Lock
from typing import NamedTuple

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000

# Each table file is sorted and written by a single task.
MAX_FILE_ROWS = 1_500_000

# Approximate overhead of creating a file, expressed as a number of rows written.
_ROWS_PER_NEW_FILE = 2_000

_PARTITIONS = "spark.sql.shuffle.partitions"

# Approximate size of one task's readings on disk and in a shuffle. Small files still share a task.
_MOST_BYTES = {
    "spark.sql.files.maxPartitionBytes": 6 * 2**20,
    "spark.sql.files.openCostInBytes": 2**17,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
}


def count_full_tasks(n_rows: int) -> int:
    """Return the number of tasks needed for ``n_rows``, rounded up."""
    return -(-n_rows // ROWS_PER_TASK)


def get_shuffle_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the configured number of shuffle partitions, or more if ``n_rows`` requires it."""
    return max(int(spark.conf.get(_PARTITIONS)), count_full_tasks(n_rows))


class PartitionWritePlan(NamedTuple):
    """The row count and target file count of one table partition."""

    n_rows: int
    n_files: int


def assign_write_tasks(
    plans: Sequence[PartitionWritePlan], n_cores: int
) -> tuple[list[int], int]:
    """Return the ID of the task that writes each partition's first file, and the task count.

    A multi-file partition gets consecutive tasks, one per file. Single-file partitions are balanced
    across as many tasks as their rows need, so many medium partitions cannot form one huge task.
    """
    single_file_indices = [
        index for index, plan in enumerate(plans) if plan.n_files == 1
    ]
    costs = {
        index: plans[index].n_rows + _ROWS_PER_NEW_FILE for index in single_file_indices
    }
    n_tasks = min(
        len(single_file_indices), max(n_cores, count_full_tasks(sum(costs.values())))
    )
    first_task_ids = [0] * len(plans)
    load_heap = [(0, task_id) for task_id in range(n_tasks)]
    for index in sorted(single_file_indices, key=costs.get, reverse=True):
        load, first_task_ids[index] = load_heap[0]
        heapreplace(load_heap, (load + costs[index], first_task_ids[index]))
    for index, plan in enumerate(plans):
        if plan.n_files > 1:
            first_task_ids[index] = n_tasks
            n_tasks += plan.n_files
    return first_task_ids, n_tasks


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


_lock = Lock()
# Maps each session with active overrides to its reference count and original settings.
_active_overrides: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}


@contextmanager
def _override_task_size_conf(spark: SparkSession, n_rows: int) -> Iterator[None]:
    conf = spark.conf
    with _lock:
        keys = (_PARTITIONS, *_MOST_BYTES)
        ref_count, original_conf = _active_overrides.get(spark) or (
            0,
            {k: conf.get(k, None) for k in keys},
        )
        conf.set(_PARTITIONS, get_shuffle_partition_count(spark, n_rows))
        for key, max_bytes in _MOST_BYTES.items():
            conf.set(key, min(max_bytes, _parse_byte_size(conf.get(key))))
        _active_overrides[spark] = ref_count + 1, original_conf
    try:
        yield
    finally:
        with _lock:
            ref_count, _ = _active_overrides.pop(spark)
            if ref_count > 1:
                _active_overrides[spark] = ref_count - 1, original_conf
            else:
                for key, value in original_conf.items():
                    if value is None:
                        conf.unset(key)
                    else:
                        conf.set(key, value)


@contextmanager
def bounded_tasks(*sessions: SparkSession, n_rows: int = 0) -> Iterator[None]:
    """Limit task sizes for scans, and for shuffles of ``n_rows``, within a ``with`` block.

    Limits are only ever tightened. Blocks may be nested or concurrent; a session's original
    settings are restored when the last one exits.
    """
    with ExitStack() as stack:
        for spark in dict.fromkeys(sessions):
            stack.enter_context(_override_task_size_conf(spark, n_rows))
        yield
