"""Limit task size so that more input produces more tasks rather than larger ones.

Spark sizes tasks by compressed bytes: up to 128 MB of files or 64 MB of shuffle data. Purchase
lines and their aggregates take about 25 times as much memory when sorted or grouped.
"""

from __future__ import annotations

import math
import re
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from basketcast.session import get_task_count
from basketcast.sources import files

TASK_BYTES = 16 << 20

# A job's largest shuffle is up to this many times the size of its input files.
_SHUFFLE_EXPANSION_FACTOR = 8

# A post-shuffle task finishes one aggregation and starts the next, holding both in memory.
_GROUPINGS = 2

# Feature aggregation duplicates each in-window line per counted column, and files partitioned by
# day may contain only such lines. Scan partitions are shrunk by this factor to compensate.
_WIDE_SCANS = 2

# Maximum number of small files per task, the same as under Spark's defaults.
_FILES_PER_TASK = 32

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Session options are shared across threads, so only the last context to exit may restore them.
_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_saved_options: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def small_tasks(rows: DataFrame, wide: bool = False) -> Iterator[None]:
    """Temporarily limit the input of each task computing ``rows`` to about ``TASK_BYTES``.

    Session options that already produce smaller tasks are left unchanged. Set ``wide`` for
    feature tables to use smaller scan partitions.
    """
    spark = rows.sparkSession
    input_bytes = files.estimate_input_bytes(rows)
    with _lock:
        _active_contexts[spark] += 1
        original_options = _saved_options.setdefault(spark, {})
    try:
        with _lock:
            for name, value in _get_small_task_options(
                spark, input_bytes, wide
            ).items():
                original_options.setdefault(name, spark.conf.get(name, None))
                spark.conf.set(name, str(value))
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                _restore_options(spark, _saved_options.pop(spark))


def repartition_by_range(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition ``rows`` by task count, or by size if :func:`small_tasks` needs more."""
    spark = rows.sparkSession
    if int(spark.conf.get(_INITIAL_PARTITIONS_KEY, "1")) > get_task_count(spark):
        return rows.repartitionByRange(*sort_cols)
    return rows.repartitionByRange(get_task_count(spark), *sort_cols)


def _get_small_task_options(
    spark: SparkSession, input_bytes: int, wide: bool
) -> dict[str, int]:
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES // (_WIDE_SCANS if wide else 1),
        "spark.sql.files.openCostInBytes": TASK_BYTES // _FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES // _GROUPINGS,
    }
    options = {
        name: limit
        for name, limit in limits.items()
        if _parse_bytes(spark.conf.get(name)) > limit
    }
    # AQE coalesces small shuffle partitions but does not split large ones, so start with enough.
    current_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    if (
        required_partitions := math.ceil(
            input_bytes * _SHUFFLE_EXPANSION_FACTOR / TASK_BYTES
        )
    ) > int(current_partitions):
        options[_INITIAL_PARTITIONS_KEY] = required_partitions
    return options


def _restore_options(spark: SparkSession, options: dict[str, str | None]) -> None:
    for name, value in options.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _parse_bytes(size: str) -> int:
    """Convert a size string such as ``64MB`` or ``16m`` to bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
