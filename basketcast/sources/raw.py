"""Readers for the raw input tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import (
    BEFORE_ALL_DATA,
    DAY_NUMBER_COLUMN,
    convert_days,
    collect_date_bounds,
)
from basketcast.functions.literals import to_ddl
from basketcast.operators.adjust import adjust_lines
from basketcast.operators.pairs import filter_household_lines, pair_lines
from basketcast.operators.windows import SNAPSHOT_DAYS, SnapshotDays
from basketcast.sources import files
from basketcast.sources.schemas import (
    RAW_TABLE_SCHEMAS,
    FILE_TO_TABLE,
    conform_to_schema,
)
from basketcast.sources.warehouse import TableLayout

# Keeps a long backlog from becoming one huge micro-batch.
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class RawTables:
    """Readers that apply the declared schemas and convert day numbers to dates.

    Attributes:
        folder: Directory with a ``<name>.parquet`` file or directory per table. A database directory
            loaded by the preparation job also works, except for streams and file deliveries.
    """

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        """Read a table without converting its day columns."""
        location, layout = self._locate(table_name)
        if layout is None:
            return self.spark.read.schema(
                to_ddl(RAW_TABLE_SCHEMAS[table_name])
            ).parquet(location)
        df = self.spark.read.load(location, layout.file_format, to_ddl(layout.columns))
        date_columns = {column: dtype for column, dtype in df.dtypes if dtype == "date"}
        return conform_to_schema(df, RAW_TABLE_SCHEMAS[table_name] | date_columns)

    def has(self, table_name: str) -> bool:
        return files.exists(self.spark, self._locate(table_name)[0])

    def fingerprint(self, *table_names: str) -> str:
        """Return a digest that changes whenever a file in the given tables changes."""
        return files.fingerprint(
            self.spark, [self._locate(name)[0] for name in table_names]
        )

    def _locate(self, table_name: str) -> tuple[str, TableLayout | None]:
        table_path = f"{self.folder}/{FILE_TO_TABLE.get(table_name, table_name)}"
        layout = TableLayout.at(self.spark, table_path)
        return (
            layout.location(table_path)
            if layout
            else f"{self.folder}/{table_name}.parquet"
        ), layout

    def dated(self, table_name: str) -> DataFrame:
        """Read a table, converting day numbers to dates."""
        df = self.read(table_name)
        if ("day", "int") in df.dtypes:
            df = df.withColumn(DAY_NUMBER_COLUMN, F.expr("day"))
        return convert_days(df)

    def stream(
        self, table_name: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read a table as a file stream, converting day numbers to dates."""
        reader = self.spark.readStream.schema(to_ddl(RAW_TABLE_SCHEMAS[table_name]))
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files more than a week older than the newest one seen.
        reader = reader.option("maxFileAge", "36500d")
        # File streams require a directory or a glob; using a glob also supports a single file.
        return convert_days(reader.parquet(f"{self.folder}/{{{table_name}}}.parquet"))

    @cached_property
    def transactions(self) -> DataFrame:
        return self.dated("transaction_data")

    @cached_property
    def lines(self) -> DataFrame:
        """The adjusted purchase lines, including their ``received_at`` timestamps."""
        passthrough_columns = [
            name
            for name in ("received_at", DAY_NUMBER_COLUMN)
            if name in self.transactions.columns
        ]
        return adjust_lines(self.transactions, passthrough_columns)

    @cached_property
    def arriving_lines(self) -> DataFrame:
        """The adjusted purchase lines as a stream."""
        return adjust_lines(self.stream("transaction_data"), keep=["received_at"])

    @cached_property
    def products(self) -> DataFrame:
        return self.read("product")

    @cached_property
    def household_lines(self) -> DataFrame:
        return filter_household_lines(self.lines)

    @cached_property
    def pair_lines(self) -> DataFrame:
        return pair_lines(self.lines, self.products)

    @cached_property
    def bounds(self) -> tuple[date | None, date | None]:
        """The earliest and latest purchase dates. The first access triggers a small Spark job."""
        return collect_date_bounds(self.transactions)

    @property
    def earliest_day(self) -> date:
        return self.bounds[0] or BEFORE_ALL_DATA

    @property
    def latest_day(self) -> date:
        return self.bounds[1] or BEFORE_ALL_DATA

    @property
    def recent_days(self) -> SnapshotDays:
        """The days for which daily snapshots are maintained."""
        return SnapshotDays(self.latest_day, SNAPSHOT_DAYS)

    def if_dated(self, df: DataFrame) -> DataFrame:
        """Return ``df``, or an empty DataFrame if no line has a date and so no snapshots exist."""
        return df if self.bounds[1] else df.filter("false")
