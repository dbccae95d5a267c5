"""A catalog database whose tables are stored under one root folder.

Storage is the source of truth. A table or partition is committed only while it has a non-empty
completion marker, which is written last. A table is replaced by writing a new version alongside
the old one. Jobs can therefore be interrupted at any point and resumed in a new session, with or
without a metastore.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from basketcast.config import Settings, validate_identifier
from basketcast.functions.literals import to_ddl, quoted
from basketcast.session import default_options
from basketcast.sources import files
from basketcast.sources.scratch import make_scratch_folder
from basketcast.sources.task_sizes import small_tasks

log = logging.getLogger(__name__)

# Non-empty while the data in its folder is complete. Truncating it invalidates that data.
COMPLETION_MARKER = "_FINISHED"

# Placeholder for null values in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_VERSION_PREFIX = "version-"

_WIDE_WRITE_CONF = {
    # Feature rows grow about 100x after the last shuffle, so small shuffle partitions must not be
    # coalesced into fewer tasks than the cluster has cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Keep batches small enough to fit in the CPU cache with all their columns.
    "spark.sql.orc.columnarWriterBatchSize": "100",
}


@dataclass(frozen=True)
class TableLayout:
    """The metadata needed to read a table in a new session.

    Attributes:
        incremental: Whether partitions are written independently, each with its own marker.
        wide: Whether this is a feature table with hundreds of columns.
        version: The number of the version folder holding the data, or 0 for the table root.
        built_from: A fingerprint of the input, so jobs can reuse a table that is up to date.
        view_of: For a view, the base table queried by the SQL in ``view``.
    """

    file_format: str
    columns: dict[str, str]
    partition_by: Sequence[str] = ()
    incremental: bool = False
    wide: bool = False
    version: int = 0
    built_from: str = ""
    view_of: str = ""
    view: str = ""

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> TableLayout | None:
        """Load the layout from ``folder``, or return None if it has no committed table."""
        layout_json = files.read_text(spark, f"{folder}/{COMPLETION_MARKER}")
        if not layout_json and (
            latest_version := _get_latest_version(
                _list_completed_folders(spark, f"{folder}/{_VERSION_PREFIX}*")
            )
        ):
            layout_json = files.read_text(
                spark, f"{folder}/{_VERSION_PREFIX}{latest_version}/{COMPLETION_MARKER}"
            )
        return cls(**json.loads(layout_json)) if layout_json else None

    def location(self, folder: str) -> str:
        """Return the data path for the table rooted at ``folder``."""
        return f"{folder}/{_VERSION_PREFIX}{self.version}" if self.version else folder

    @property
    def write_options(self) -> dict[str, str]:
        """The session options to use when writing the table."""
        return _WIDE_WRITE_CONF if self.wide else {}


def _list_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    markers = files.get_file_sizes(spark, f"{pattern}/{COMPLETION_MARKER}")
    return [
        path.removesuffix(f"/{COMPLETION_MARKER}")
        for path, size in markers.items()
        if size
    ]


def _get_latest_version(folders: Iterable[str]) -> int:
    return max(
        (int(folder.rsplit(_VERSION_PREFIX, 1)[1]) for folder in folders), default=0
    )


def create_temporary_settings(spark: SparkSession) -> Settings:
    """Create settings for a new, empty database in scratch storage."""
    return Settings(make_scratch_folder(spark), f"basketcast_{uuid.uuid4().hex[:12]}")


class Warehouse:
    """Opens the configured database, creating it and registering its stored tables as needed."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self._root = files.qualified(spark, f"{settings.storage}/{settings.database}")
        generations = files.get_file_sizes(spark, f"{self._root}/v[0-9]*")
        self._generation = max(
            (int(path.rsplit("/v", 1)[1]) for path in generations), default=1
        )
        self._create()
        self._register_stored()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an application-scoped database for a one-off job."""
        return cls(spark, create_temporary_settings(spark))

    @property
    def folder(self) -> str:
        return f"{self._root}/v{self._generation}"

    def path(self, table: str) -> str:
        return f"{self.folder}/{validate_identifier(table)}"

    def qualified(self, table: str) -> str:
        return f"{self.settings.database}.{validate_identifier(table)}"

    def _create(self) -> None:
        database = self.settings.database
        # Tables are external and stored outside this folder, so DROP DATABASE deletes no data.
        location = f"{self.folder}/_catalog"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quoted(location)}"
        )
        if not files.exists(self.spark, location):
            raise ValueError(
                f"database {database} already exists with another storage folder"
            )

    def _register_stored(self) -> None:
        folders = files.get_file_sizes(self.spark, f"{self.folder}/*")
        layouts = {
            path.rsplit("/", 1)[1]: TableLayout.at(self.spark, path) for path in folders
        }
        stored_tables = [(table, layout) for table, layout in layouts.items() if layout]
        for table, layout in sorted(
            stored_tables, key=lambda entry: bool(entry[1].view)
        ):
            self.register(table, layout)

    def reset(self) -> None:
        """Drop the database and all its tables, then recreate it in a new, empty folder."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.settings.database}` CASCADE")
        self._generation += 1
        self._create()
        log.info(
            "reset %s; its tables now go to %s", self.settings.database, self.folder
        )

    def use(self) -> None:
        """Make this the session's current database, so SQL can use unqualified table names."""
        self.spark.catalog.setCurrentDatabase(self.settings.database)

    def table_names(self) -> list[str]:
        table_rows = self.spark.sql(
            f"SHOW TABLES IN `{self.settings.database}`"
        ).collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def format_for(self, wide: bool, incremental: bool) -> str:
        """Return the file format for a new table."""
        if not wide:
            return self.settings.table_format
        return (
            self.settings.snapshot_format if incremental else self.settings.wide_format
        )

    def layout_for(self, df: DataFrame, wide: bool = False, **kwargs) -> TableLayout:
        """Build the layout for storing ``df``, passing ``kwargs`` to :class:`TableLayout`."""
        file_format = self.format_for(wide, kwargs.get("incremental", False))
        return TableLayout(file_format, dict(df.dtypes), wide=wide, **kwargs)

    def layout(self, table: str) -> TableLayout | None:
        """Return a table's layout, or None if the table is not stored."""
        return TableLayout.at(self.spark, self.path(table))

    def next_version(self, table: str) -> int:
        """Return the next unused version number, taking incomplete writes into account."""
        return (
            _get_latest_version(
                files.get_file_sizes(
                    self.spark, f"{self.path(table)}/{_VERSION_PREFIX}*"
                )
            )
            + 1
        )

    def declare(self, table: str, layout: TableLayout) -> None:
        """Commit a table by writing its layout to the completion marker."""
        self.mark(layout.location(self.path(table)), json.dumps(asdict(layout)))

    def register(self, table: str, layout: TableLayout) -> bool:
        """Add a table and its completed partitions to the catalog; return False if it exists."""
        name = self.qualified(table)
        if layout.view:
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {layout.view}")
            return True
        if self.spark.catalog.tableExists(name):
            return False
        partition_cols = ", ".join(layout.partition_by)
        self.spark.sql(
            f"CREATE TABLE {name} ({to_ddl(layout.columns)}) USING {layout.file_format} "
            f"{partition_cols and f'PARTITIONED BY ({partition_cols})'} "
            f"LOCATION {quoted(layout.location(self.path(table)))}"
        )
        if layout.incremental:
            self.add_partitions(table, self.marked(f"{self.path(table)}/*=*"))
        elif layout.partition_by:
            self.spark.catalog.recoverPartitions(name)
        return True

    def add_partitions(self, table: str, folders: Iterable[str]) -> None:
        """Register ``<column>=<value>`` folders as partitions in the catalog."""

        def to_partition_spec(folder: str) -> str:
            levels = re.findall(
                r"/(\w+)=([^/]*)", folder.removeprefix(self.path(table))
            )
            return ", ".join(f"{column} = {quoted(value)}" for column, value in levels)

        if partitions_sql := " ".join(
            f"PARTITION ({to_partition_spec(folder)})" for folder in folders
        ):
            partitions_sql = partitions_sql.replace(quoted(NULL_PARTITION), "null")
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {partitions_sql}"
            )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        wide: bool = False,
        built_from: str = "",
    ) -> DataFrame:
        """Replace a table's data and schema, and return a DataFrame over the new version.

        The previous version's data files are untouched, so ``df`` may be derived from them and a
        failed write leaves the table unchanged.
        """
        folder = self.path(table)
        layout = self.layout_for(
            df,
            wide,
            partition_by=[partition_by] if partition_by else [],
            version=self.next_version(table),
            built_from=built_from,
        )
        with default_options(self.spark, layout.write_options), small_tasks(df, wide):
            df.write.save(
                layout.location(folder), layout.file_format, partitionBy=partition_by
            )
        self._unregister(table)
        self.declare(table, layout)
        self._withdraw(table, spare=layout.location(folder))
        self.register(table, layout)
        log.info("replaced %s", self.qualified(table))
        return self.spark.table(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read a table written by this session or an earlier one."""
        layout = self.layout(table)
        if layout is None:
            raise LookupError(f"table {self.qualified(table)} has not been stored")
        self.register(table, layout)
        return self.spark.table(self.qualified(table))

    def drop(self, table: str) -> None:
        """Drop a table, or a view and its base table, if it exists. Data files are kept."""
        layout = self.layout(table)
        self._unregister(table)
        self._withdraw(table)
        if layout and layout.view_of:
            self.drop(layout.view_of)

    def _unregister(self, table: str) -> None:
        name = self.qualified(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            object_type = (
                "VIEW" if catalog.getTable(name).tableType == "VIEW" else "TABLE"
            )
            self.spark.sql(f"DROP {object_type} {name}")

    def _withdraw(self, table: str, spare: str = "") -> None:
        folder = self.path(table)
        for pattern in (f"{folder}/*=*", folder, f"{folder}/{_VERSION_PREFIX}*"):
            for completed_folder in self.marked(pattern):
                if completed_folder != spare:
                    self.mark(completed_folder, "")

    def mark(self, folder: str, note: str = "finished") -> None:
        files.write_text(self.spark, f"{folder}/{COMPLETION_MARKER}", note)

    def note(self, folder: str) -> str:
        """Return a folder's marker contents, or an empty string if the folder is incomplete."""
        return files.read_text(self.spark, f"{folder}/{COMPLETION_MARKER}")

    def marked(self, pattern: str) -> list[str]:
        """List the completed folders that match a glob pattern."""
        return _list_completed_folders(self.spark, pattern)
