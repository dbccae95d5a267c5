"""Tables written incrementally, partitioned by snapshot date or by input batch."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Generic, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.literals import to_ddl, create_literal_df
from basketcast.session import default_options
from basketcast.sources import files
from basketcast.sources.encoded import create_file_writer, rename_to_parquet
from basketcast.sources.task_sizes import small_tasks
from basketcast.sources.warehouse import COMPLETION_MARKER, TableLayout, Warehouse

log = logging.getLogger(__name__)

Value = TypeVar("Value", date, int)

# Use concurrent writers, one per partition, so tasks do not have to sort by partition first.
# Feature tables are too wide for that many buffers; they are sorted before their rows are widened.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# With a byte limit, Spark would check the size of the encoder's Arrow batch after every row.
_ENCODED_WRITE_CONF = _UNSORTED_WRITE_CONF | {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}


class PartitionedTable(Generic[Value]):
    """A table whose partitions are overwritten independently and readable only once complete."""

    column: str
    _parse: Callable[[str], Value]

    def __init__(self, warehouse: Warehouse, name: str, wide: bool = False) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self._wide = wide
        self._path = warehouse.path(name)

    @property
    def takes_encoded(self) -> bool:
        """Whether the table is, or will be, Parquet, as :meth:`overwrite_encoded` requires."""
        layout = self.warehouse.layout(self.name)
        default_format = self.warehouse.format_for(self._wide, True)
        return (layout.file_format if layout else default_format) == "parquet"

    def _folder(self, value: Value | str) -> str:
        return f"{self._path}/{self.column}={value}"

    def _pattern(self, values: Iterable[Value] | None) -> str:
        return self._folder(
            "*" if values is None else f"{{{','.join(map(str, values))}}}"
        )

    def finished(self, values: Iterable[Value] | None = None) -> list[Value]:
        """Return the sorted values of completed partitions, optionally limited to ``values``."""
        folders = self.warehouse.marked(self._pattern(values))
        return sorted(self._parse(folder.rsplit("=", 1)[1]) for folder in folders)

    def note(self, value: Value) -> str:
        """Return the note stored in a partition's completion marker."""
        return self.warehouse.note(self._folder(value))

    def read(self, values: Sequence[Value] | None = None) -> DataFrame:
        """Read all completed partitions, or only those in ``values``, which must be complete."""
        layout = self.warehouse.layout(self.name)
        if layout is None:
            raise LookupError(f"table {self.name} has not been stored")
        completed = self.finished(values)
        if missing := sorted(set(values or ()).difference(completed)):
            raise LookupError(
                f"table {self.name} is not complete for {self.column} {missing}"
            )
        if not completed:
            return create_literal_df(self.spark, [], **layout.columns)
        reader = self.spark.read.format(layout.file_format).schema(
            to_ddl(layout.columns)
        )
        return reader.load(
            [self._folder(value) for value in completed], basePath=self._path
        )

    def overwrite(
        self,
        df: DataFrame,
        values: Sequence[Value],
        notes: Mapping[Value, str] | None = None,
    ) -> None:
        """Overwrite the partitions in ``values`` with ``df``, leaving all others untouched.

        ``df`` must contain no other partition values. A value without rows is written as an empty
        partition. Existing rows stay readable until the job commits. Creates the table if needed.
        """
        with self._replacing(df, values, notes) as layout:
            writer = df.write.format(layout.file_format).partitionBy(self.column)
            skip_sort = len(values) > 1 and not layout.wide
            options = _UNSORTED_WRITE_CONF if skip_sort else layout.write_options
            with default_options(self.spark, options), small_tasks(df, layout.wide):
                writer.save(
                    self._path, mode="overwrite", partitionOverwriteMode="dynamic"
                )

    def overwrite_encoded(
        self, encoded_df: DataFrame, columns: Mapping[str, str], values: Sequence[Value]
    ) -> None:
        """Like :meth:`overwrite`, but for pre-encoded Parquet files with the schema ``columns``.

        Each row of ``encoded_df`` holds a partition value and a file from ``sources.encoded``.
        """
        if not self.takes_encoded:
            raise ValueError(f"table {self.name} is not kept in Parquet")
        with self._replacing(
            create_literal_df(self.spark, [], **columns), values
        ) as layout:
            writer = create_file_writer(encoded_df).partitionBy(self.column)
            options = layout.write_options | _ENCODED_WRITE_CONF
            with default_options(self.spark, options), small_tasks(
                encoded_df, layout.wide
            ):
                writer.save(
                    self._path, mode="overwrite", partitionOverwriteMode="dynamic"
                )
            rename_to_parquet(self.spark, self._pattern(values))

    @contextmanager
    def _replacing(
        self,
        df: DataFrame,
        values: Sequence[Value],
        notes: Mapping[Value, str] | None = None,
    ) -> Iterator[TableLayout]:
        """Yield the layout for ``df``, then mark and register the partitions the block wrote."""
        layout = self._open(df)
        # Add an empty marker to partitions left by an interrupted job so they are detected below.
        existing_folders = set(files.get_file_sizes(self.spark, self._pattern(values)))
        for folder in existing_folders - self._with_marker(values):
            self.warehouse.mark(folder, "")

        yield layout

        # The commit replaces whole folders, so one that still has a marker received no rows.
        for folder in self._with_marker(values):
            empty_df = df.drop(self.column).limit(0)
            empty_df.write.format(layout.file_format).mode("overwrite").save(folder)
        folders = [self._folder(value) for value in values]
        for value, folder in zip(values, folders):
            self.warehouse.mark(folder, notes[value] if notes else "finished")
        if not self.warehouse.register(self.name, layout):
            self.warehouse.add_partitions(self.name, folders)
        log.info(
            "stored %s for %s %s to %s",
            self.name,
            self.column,
            min(values),
            max(values),
        )

    def _open(self, df: DataFrame) -> TableLayout:
        new_layout = self.warehouse.layout_for(
            df, self._wide, partition_by=[self.column], incremental=True
        )
        existing_layout = self.warehouse.layout(self.name)
        if existing_layout is None:
            self.warehouse.declare(self.name, new_layout)
        elif (
            existing_layout.columns != new_layout.columns
            or not existing_layout.incremental
        ):
            raise ValueError(
                f"table {self.name} is stored with other columns; drop it first"
            )
        return existing_layout or new_layout

    def _with_marker(self, values: Sequence[Value]) -> set[str]:
        """Return the partition folders that have a marker file, even an empty one."""
        markers = files.get_file_sizes(
            self.spark, f"{self._pattern(values)}/{COMPLETION_MARKER}"
        )
        return {path.removesuffix(f"/{COMPLETION_MARKER}") for path in markers}


class SnapshotTable(PartitionedTable[date]):
    """Snapshots of features, labels or scores, partitioned by ``as_of`` date."""

    column = "as_of"
    _parse = staticmethod(date.fromisoformat)

    def upsert(self, df: DataFrame, keys: Sequence[str], days: Sequence[date]) -> None:
        """Like :meth:`overwrite`, but keep existing rows whose key is not in ``df``."""
        if existing_days := self.finished(days):
            unmatched_df = self.read(existing_days).join(
                df, [self.column, *keys], "left_anti"
            )
            df = df.unionByName(unmatched_df)
        self.overwrite(df, days)


class BatchTable(PartitionedTable[int]):
    """An append-only table with idempotent writes: a replayed batch overwrites its partition."""

    column = "batch_id"
    _parse = int

    def next_batch(self) -> int:
        return max(self.finished(), default=-1) + 1

    def append(self, df: DataFrame, batch_id: int, note: str = "finished") -> None:
        self.overwrite(
            df.withColumn(self.column, F.lit(batch_id)), [batch_id], {batch_id: note}
        )

    def rows(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        return self.read(batch_ids).drop(self.column)

    def before(self, batch_id: int) -> DataFrame | None:
        """Read earlier batches, if any. A replayed batch does not see its previous attempt."""
        previous_ids = [batch for batch in self.finished() if batch < batch_id]
        return self.rows(previous_ids) if previous_ids else None


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert appends only the changed rows as a delta batch, and reads return the latest record
    for each key. Rows are never rewritten in place, so an interrupted job cannot lose data. The
    table is compacted every ``merge_every`` batches to keep reads fast. This suits current-state
    tables; use ``sources.day_tables`` for tables that grow over time.
    """

    _WHOLE = "whole table"

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        merge_every: int = 16,
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self.keys = list(keys)
        self._merge_every = merge_every
        self._batches = BatchTable(warehouse, f"{name}_batches")

    def next_batch(self) -> int:
        return self._batches.next_batch()

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as a full snapshot that supersedes all earlier batches."""
        self._batches.append(df, batch_id, self._WHOLE)
        self._publish(df, [batch_id])

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        active_ids = self._live(before=batch_id)
        if not active_ids:
            self.replace(df, batch_id)
        elif len(active_ids) >= self._merge_every:
            versions_df = self._batches.read(active_ids).unionByName(
                df.withColumn(self._batches.column, F.lit(batch_id))
            )
            self.replace(self._newest(versions_df), batch_id)
        else:
            self._batches.append(df, batch_id, "changed rows")
            self._publish(df, [*active_ids, batch_id])

    def read(self) -> DataFrame:
        return self._merged(self._live())

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the table's state before ``batch_id``, or None if it did not exist yet."""
        active_ids = self._live(before=batch_id)
        return self._merged(active_ids) if active_ids else None

    def _live(self, before: int | None = None) -> list[int]:
        """Return the batch IDs of the latest full snapshot and the deltas after it."""
        active_ids = []
        for batch_id in reversed(self._batches.finished()):
            if before is None or batch_id < before:
                active_ids.insert(0, batch_id)
                if self._batches.note(batch_id) == self._WHOLE:
                    break
        return active_ids

    def _merged(self, active_ids: list[int]) -> DataFrame:
        if len(active_ids) == 1:
            return self._batches.rows(active_ids)
        return self._newest(self._batches.read(active_ids))

    def _age_sql(self) -> str:
        keys = ", ".join(self.keys)
        return f"row_number() OVER (PARTITION BY {keys} ORDER BY {self._batches.column} DESC)"

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        ranked_df = versions_df.withColumn("age", F.expr(self._age_sql()))
        return ranked_df.filter("age = 1").drop("age", self._batches.column)

    def _publish(self, df: DataFrame, active_ids: Sequence[int]) -> None:
        """Register a view of the latest record for each key under the table's name."""
        view_sql = (
            f"SELECT {', '.join(df.columns)} FROM ("
            f"SELECT *, {self._age_sql()} AS age "
            f"FROM {self.warehouse.qualified(self._batches.name)} "
            f"WHERE {self._batches.column} BETWEEN {active_ids[0]} AND {active_ids[-1]}) WHERE age = 1"
        )
        layout = self.warehouse.layout_for(
            df, view_of=self._batches.name, view=view_sql
        )
        self.warehouse.declare(self.name, layout)
        self.warehouse.register(self.name, layout)
