"""Streaming ingestion of purchase lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators.adjust import adjust_lines
from basketcast.operators.pairs import with_commodity
from basketcast.sources.day_tables import DayLog
from basketcast.sources.raw import RawTables
from basketcast.sources.schemas import PURCHASE_LINE_SCHEMA
from basketcast.sources.warehouse import Warehouse
from basketcast.streaming.runner import (
    append_unseen,
    run_available_now,
    foreach_append_batch,
)

ADJUSTED_STREAM_TABLE = "transactions_adj_stream"
UNIQUE_LINE_TABLE = "unique_transactions"


def stream_adjust_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Adjust incoming lines, add their commodity, and append them to a table exactly once.

    The file sink logs the files of each committed batch, and readers see only those files.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    table = ADJUSTED_STREAM_TABLE
    enriched = with_commodity(raw.stream("transaction_data"), raw.products, "left")
    adjusted = adjust_lines(enriched, keep=["commodity_desc", "received_at"])
    layout = warehouse.layout_for(adjusted)
    writer = adjusted.writeStream.format(layout.file_format).option(
        "path", warehouse.path(table)
    )
    run_available_now(writer, warehouse, table)
    warehouse.declare(table, layout)
    if not warehouse.register(table, layout):
        spark.catalog.refreshTable(warehouse.qualified(table))
    return warehouse.read(table)


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate purchase lines, regardless of how late a duplicate is delivered."""
    warehouse = warehouse or Warehouse.temporary(spark)
    table = DayLog(warehouse, UNIQUE_LINE_TABLE)
    lines = (
        RawTables(spark, data_dir)
        .stream("transaction_data")
        .select(*PURCHASE_LINE_SCHEMA)
    )
    foreach_append_batch(lines, warehouse, table.name, partial(append_unseen, table))
    return table.read()
