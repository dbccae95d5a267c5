"""Preparation pipeline: load the eight source CSV files into a database for feature engineering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from basketcast.concurrency import side_by_side
from basketcast.config import Settings
from basketcast.functions.literals import quoted
from basketcast.ingest.tables import (
    TRANSACTIONS_TABLE,
    load_table,
    write_adjusted_transactions,
)
from basketcast.labels.training import TRAINING_TABLE
from basketcast.sources.schemas import FILE_TO_TABLE
from basketcast.sources.warehouse import Warehouse
from basketcast.store.backfill import FEATURE_TABLE


def prepare(
    spark: SparkSession,
    settings: Settings,
    csv_dir: str,
    reset: bool = False,
    use_database: bool = False,
) -> DataFrame:
    """Load the source files as tables, write the adjusted transactions, and summarize the tables.

    Every table is overwritten, so the pipeline is safe to rerun or restart. The stored feature
    and training tables are dropped, since they were derived from the data being replaced.

    Args:
        csv_dir: Directory with a ``<name>.csv`` file or folder per source, such as ``product.csv``.
        reset: Drop the whole database first, including any other tables in it.
        use_database: Set the session's current database, so SQL can use unqualified table names.
    """
    warehouse = Warehouse(spark, settings)
    if reset:
        warehouse.reset()
    if use_database:
        warehouse.use()
    for derived_table in (FEATURE_TABLE, TRAINING_TABLE):
        warehouse.drop(derived_table)

    def load_source(source: str) -> None:
        table = FILE_TO_TABLE[source]
        df = load_table(warehouse, table, f"{csv_dir}/{source}.csv")
        if table == TRANSACTIONS_TABLE:
            write_adjusted_transactions(warehouse, df)

    side_by_side(spark, load_source, FILE_TO_TABLE)
    return list_tables(warehouse)


def list_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count, column counts and date range of each table."""
    summaries = [
        _summarize_table(warehouse, table) for table in warehouse.table_names()
    ]
    if not summaries:
        raise LookupError(f"database {warehouse.settings.database} has no tables")
    return reduce(DataFrame.unionByName, summaries)


def _summarize_table(warehouse: Warehouse, table: str) -> DataFrame:
    df = warehouse.spark.table(warehouse.qualified(table))
    date_cols = [f"`{name}`" for name, dtype in df.dtypes if dtype == "date"]
    date_array_expr = f"array({', '.join(date_cols or ['CAST(NULL AS DATE)'])})"
    return df.selectExpr(
        f"{quoted(table)} AS table_name",
        "count(*) AS row_count",
        f"{len(df.columns)} AS column_count",
        f"{len(date_cols)} AS date_columns",
        f"min(array_min({date_array_expr})) AS first_date",
        f"max(array_max({date_array_expr})) AS last_date",
    )
