"""Load source files into tables and derive the adjusted transactions table."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import convert_days
from basketcast.operators.adjust import adjust_lines
from basketcast.sources.csv_files import read_csv
from basketcast.sources.raw import RawTables
from basketcast.sources.schemas import (
    PURCHASE_LINE_SCHEMA,
    RAW_TABLE_SCHEMAS,
    FILE_TO_TABLE,
)
from basketcast.sources.task_sizes import small_tasks
from basketcast.sources.warehouse import Warehouse

TRANSACTIONS_TABLE = FILE_TO_TABLE["transaction_data"]
PRODUCTS_TABLE = FILE_TO_TABLE["product"]
ADJUSTED_TABLE = "transactions_adj"

# Approximate maximum number of lines sorted per task, at roughly 140 bytes each.
MOST_SORTED_LINES = 3_000_000


def load_table(
    warehouse: Warehouse,
    table: str,
    path: str,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite ``table`` with the CSV data at ``path``, converting day numbers to dates.

    Column types are inferred unless ``columns`` declares them. A malformed line fails the load
    and leaves the existing table unchanged.
    """
    df = read_csv(warehouse.spark, path, columns, free_text=table != TRANSACTIONS_TABLE)
    return warehouse.replace(
        table, _sort_partitions_by_day(convert_days(df, warehouse.settings.epoch))
    )


def load_transactions(warehouse: Warehouse, path: str) -> DataFrame:
    """Load purchase lines with an explicit schema, so amounts are exact to the cent."""
    return load_table(warehouse, TRANSACTIONS_TABLE, path, PURCHASE_LINE_SCHEMA)


def load_products(warehouse: Warehouse, path: str) -> DataFrame:
    """Load the catalogue with an explicit schema, so numeric-looking strings remain strings."""
    return load_table(warehouse, PRODUCTS_TABLE, path, RAW_TABLE_SCHEMAS["product"])


def write_adjusted_transactions(
    warehouse: Warehouse, transactions: DataFrame
) -> DataFrame:
    """Write the adjusted lines in input order, which is by day for loaded transactions."""
    return warehouse.replace(ADJUSTED_TABLE, adjust_lines(transactions))


def _sort_partitions_by_day(df: DataFrame) -> DataFrame:
    """Sort each partition by day, so date filters can skip data using min/max statistics."""
    return df.sortWithinPartitions("day") if "day" in df.columns else df


def _repartition_large_input(lines: DataFrame) -> DataFrame:
    """Repartition by range if any partition is too large, since Spark cannot split a row group."""
    with small_tasks(lines):
        partition_sizes = (
            lines.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        max_rows, total_rows = partition_sizes.agg(
            F.max("count"), F.sum("count")
        ).first()
    if (max_rows or 0) <= MOST_SORTED_LINES:
        return lines
    # Range boundaries are sampled, so target half the row limit per partition.
    return lines.repartitionByRange(
        math.ceil(2 * total_rows / MOST_SORTED_LINES), "day", "basket_id"
    )


def transactions_adj(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write purchase lines with reconstructed list prices and discounts split by type."""
    transactions = _repartition_large_input(
        RawTables(spark, data_dir).dated("transaction_data")
    )
    return write_adjusted_transactions(
        warehouse or Warehouse.temporary(spark), _sort_partitions_by_day(transactions)
    )
