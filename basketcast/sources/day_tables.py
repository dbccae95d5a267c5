"""Date-partitioned tables for streaming jobs. A micro-batch only accesses the days it contains."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.literals import to_ddl, create_literal_df
from basketcast.session import default_options
from basketcast.sources import files
from basketcast.sources.task_sizes import repartition_by_range, small_tasks
from basketcast.sources.warehouse import NULL_PARTITION, Warehouse

Days = Collection[date | None]


def collect_distinct_days(df: DataFrame, column: str = "day") -> list[date | None]:
    """Collect the distinct days, including null. The result size is bounded by the date range."""
    return [day for (day,) in df.select(column).distinct().collect()]


class DayTable:
    """A table partitioned by day, where each changed partition is overwritten in full.

    Its rows must be derived from a :class:`DayLog`, so that replaying a batch recovers from an
    interrupted commit by rewriting the same partitions.
    """

    def __init__(self, warehouse: Warehouse, name: str, column: str = "day") -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.column = column

    def overwrite(self, df: DataFrame, days: Days, **subpartitions: int) -> None:
        """Overwrite the partitions present in ``df``. ``days`` must cover all of its rows."""
        output_df = df.withColumns(
            {name: F.lit(value) for name, value in subpartitions.items()}
        )
        existing_layout = self.warehouse.layout(self.name)
        layout = existing_layout or self.warehouse.layout_for(
            output_df,
            partition_by=[self.column, *subpartitions],
            version=self.warehouse.next_version(self.name),
        )
        location = layout.location(self.warehouse.path(self.name))
        # Range partitioning writes one file for a small day and splits a large day across tasks.
        range_keys = [self.column, F.hash(*df.columns)]
        with small_tasks(df):
            writer = repartition_by_range(output_df, *range_keys).write.partitionBy(
                layout.partition_by
            )
            writer.save(
                location,
                layout.file_format,
                "overwrite",
                partitionOverwriteMode="dynamic",
            )
        if not existing_layout:
            self.warehouse.declare(self.name, layout)
        if not self.warehouse.register(self.name, layout):
            subpath = "".join(
                f"/{name}={value}" for name, value in subpartitions.items()
            )
            self.warehouse.add_partitions(
                self.name, self._folders(location, days, subpath)
            )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read all partitions, or only those for ``days`` without listing the others."""
        layout = self.warehouse.layout(self.name)
        if layout is None:
            raise LookupError(f"table {self.name} has not been stored")
        location = layout.location(self.warehouse.path(self.name))
        if not (partition_paths := self._folders(location, days)):
            return create_literal_df(self.spark, [], **layout.columns)
        reader = self.spark.read.format(layout.file_format).schema(
            to_ddl(layout.columns)
        )
        # By default, partition discovery starts one task per directory.
        discovery_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16"
        }
        with default_options(self.spark, discovery_conf):
            return reader.load(partition_paths, basePath=location).select(
                *layout.columns
            )

    def _folders(
        self, location: str, days: Days | None, subpath: str = ""
    ) -> list[str]:
        day_pattern = (
            "*"
            if days is None
            else ",".join(str(day or NULL_PARTITION) for day in days)
        )
        return list(
            files.get_file_sizes(
                self.spark, f"{location}/{self.column}={{{day_pattern}}}{subpath}"
            )
        )


class DayLog:
    """An append log partitioned by day and batch ID. A replayed batch overwrites its own output."""

    def __init__(self, warehouse: Warehouse, name: str, column: str = "day") -> None:
        self.name = name
        self._table = DayTable(warehouse, name, column)

    def append(self, df: DataFrame, days: Days, batch_id: int) -> None:
        self._table.overwrite(df, days, batch_id=batch_id)

    def read(self, days: Days | None = None) -> DataFrame:
        return self._table.read(days).drop("batch_id")

    def before(self, batch_id: int, days: Days) -> DataFrame | None:
        """Return the rows that earlier batches wrote for ``days``, or None for the first batch."""
        if batch_id == 0:
            return None
        return (
            self._table.read(days).filter(F.col("batch_id") < batch_id).drop("batch_id")
        )
