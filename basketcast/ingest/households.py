"""Upsert delivered household updates into the demographics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.ingest.deliveries import parse_records, spread
from basketcast.operators.pairs import HOUSEHOLD_KEYS
from basketcast.sources.raw import RawTables
from basketcast.sources.schemas import HOUSEHOLD_ATTRIBUTES
from basketcast.sources.tables import KeyedTable
from basketcast.sources.warehouse import Warehouse

_HOUSEHOLD_KEY_PATTERN = r"\A[0-9]{1,18}\z"

# These columns identify an update's source and are compared in order to find the latest update.
_LINEAGE_COLUMNS = {"received_at": "timestamp", "file_id": "bigint", "line_no": "int"}


def get_latest_updates(files: DataFrame) -> DataFrame:
    """Return the latest update per household with its lineage, skipping malformed lines."""
    demographic_files = spread(files.filter("feed = 'hh_demographic'"))
    lines = parse_records(demographic_files, [*HOUSEHOLD_KEYS, *HOUSEHOLD_ATTRIBUTES])
    updates = lines.filter(
        F.col("complete") & F.col("household_key").rlike(_HOUSEHOLD_KEY_PATTERN)
    )
    attributes = (
        F.expr(f"nullif({name}, '') AS {name}") for name in HOUSEHOLD_ATTRIBUTES
    )
    return (
        updates.groupBy(
            F.col("household_key").try_cast("bigint").alias("household_key")
        )
        .agg(F.max(F.struct(*_LINEAGE_COLUMNS, *attributes)).alias("update"))
        .select(*HOUSEHOLD_KEYS, "update.*")
    )


def get_or_create_households_table(
    warehouse: Warehouse, demographics: DataFrame
) -> KeyedTable:
    """Return the current households table, seeding it from ``demographics`` on first use."""
    table = KeyedTable(warehouse, "current_households", HOUSEHOLD_KEYS)
    if table.next_batch() == 0:
        null_lineage = (
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in _LINEAGE_COLUMNS.items()
        )
        columns = [
            *HOUSEHOLD_KEYS,
            *null_lineage,
            *HOUSEHOLD_ATTRIBUTES,
            "'kept' AS action",
        ]
        table.replace(demographics.selectExpr(*columns), 0)
    return table


def apply_updates(table: KeyedTable, files: DataFrame) -> None:
    """Upsert only updates newer than the existing records, so files can arrive out of order."""
    existing = table.read().select(
        *HOUSEHOLD_KEYS,
        F.struct(*_LINEAGE_COLUMNS).alias("stored_origin"),
        F.col("action").alias("was"),
    )
    changes = (
        get_latest_updates(files)
        .join(existing, HOUSEHOLD_KEYS, "left")
        .filter(
            F.col("was").isNull()
            | (F.struct(*_LINEAGE_COLUMNS) > F.col("stored_origin"))
        )
        .withColumn(
            "action", F.expr("IF(was IN ('kept', 'updated'), 'updated', 'inserted')")
        )
        .drop("stored_origin", "was")
    )
    table.upsert(changes, table.next_batch())


def upsert_household_updates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest delivered update for each household into the demographics table."""
    raw = RawTables(spark, data_dir)
    table = get_or_create_households_table(
        warehouse or Warehouse.temporary(spark), raw.read("hh_demographic")
    )
    apply_updates(table, raw.read("csv_files"))
    return table.read().select(
        *HOUSEHOLD_KEYS, *HOUSEHOLD_ATTRIBUTES, "action", "file_id"
    )
