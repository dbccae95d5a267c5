"""Helpers for running streaming queries over available files and resuming from checkpoints.

Spark's checkpoint guarantees that a batch replayed after a restart has the same ID and input.
Every table here is written by batch ID, or derived from one that is, so replays are idempotent
and overwrite the earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from basketcast.functions.days import BEFORE_ALL_DATA, latest_day
from basketcast.session import default_options
from basketcast.sources.day_tables import DayLog, Days, collect_distinct_days
from basketcast.sources.scratch import cached
from basketcast.sources.warehouse import Warehouse

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    writer: DataStreamWriter, warehouse: Warehouse, name: str
) -> None:
    """Process all new input since the last checkpoint for ``name``, then stop.

    Lateness is unbounded, so state is never evicted. It is therefore kept in RocksDB rather than
    on the executor heap, unless the session configures its own state store provider.
    """
    checkpoint = f"{warehouse.folder}/checkpoints/{name}"
    with default_options(warehouse.spark, _ROCKSDB_STATE_CONF):
        query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def foreach_append_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run the stream in append mode, calling ``write_batch`` with each micro-batch and its ID."""
    run_available_now(stream.writeStream.foreachBatch(write_batch), warehouse, name)


def foreach_update_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run the stream in update mode, calling ``write_batch`` with each batch's updated aggregates."""
    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(write_batch),
        warehouse,
        name,
    )


class HighWaterMark:
    """Records the latest event date that a stream has seen as of each batch."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._folder = f"{warehouse.folder}/progress/{name}"

    def latest_day(self, batch_id: int) -> date:
        if batch_id < 0:
            return BEFORE_ALL_DATA
        return date.fromisoformat(self._warehouse.note(f"{self._folder}/{batch_id}"))

    def advance(self, lines: DataFrame, batch_id: int) -> tuple[date, date]:
        """Persist the high-water mark for this batch and return its previous and new values."""
        previous = self.latest_day(batch_id - 1)
        latest = max(previous, latest_day(lines))
        self._warehouse.mark(f"{self._folder}/{batch_id}", latest.isoformat())
        return previous, latest


def append_unseen(
    table: DayLog,
    rows: DataFrame,
    batch_id: int,
    complete: Callable[[DataFrame, Days], DataFrame] = lambda rows, days: rows,
) -> None:
    """Deduplicate ``rows``, which need a ``day`` column, and append those not yet in the table.

    Duplicates are checked against the table itself, so no separate state accumulates.
    ``complete`` may add columns before the write.
    """
    with cached(rows.distinct()) as batch:
        days, new_rows = collect_distinct_days(batch), batch
        if (existing_rows := table.before(batch_id, days)) is not None:
            # This operand order lets Spark broadcast a small batch and avoid shuffling existing rows.
            new_rows = batch.subtract(
                existing_rows.select(*rows.columns).intersect(batch)
            )
        table.append(complete(new_rows, days), days, batch_id)
