"""Settings shared by every job."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from basketcast.functions.days import EPOCH

_IDENTIFIER_PATTERN = re.compile(r"[a-z_][a-z0-9_]*")


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe both as a SQL identifier and as a directory name."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain name: use a-z, 0-9 and underscores")
    return name


@dataclass(frozen=True)
class Settings:
    """Storage settings for tables and models.

    Attributes:
        storage: Directory accessible to all executors, on any file system Spark can write to.
        database: Catalog database that holds the tables.
        table_format: File format of the tables, such as ``parquet`` or ``orc``.
        wide_format: File format of the feature tables that are fully overwritten. Spark
            writes hundreds of columns about twice as fast in ORC as in Parquet.
        epoch: The date that day number 1 maps to when CSV files are loaded.
        snapshot_format: File format of new daily feature snapshot tables. In Parquet they
            are encoded a column at a time, which is several times as fast as any other format.
    """

    storage: str
    database: str = "propensity"
    table_format: str = "parquet"
    wide_format: str = "orc"
    epoch: date = EPOCH
    snapshot_format: str = "parquet"

    def __post_init__(self) -> None:
        if not self.storage:
            raise ValueError("a storage folder is required")
        for name in (
            self.database,
            self.table_format,
            self.wide_format,
            self.snapshot_format,
        ):
            validate_identifier(name)
