"""Ingest CSV files as they arrive, deduplicating versions and recording results in a ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.concurrency import side_by_side
from basketcast.functions.literals import named
from basketcast.ingest.deliveries import field_sql, explode_file_lines
from basketcast.sources.raw import RawTables
from basketcast.sources.schemas import FEED_SCHEMAS
from basketcast.sources.scratch import cached, materialize
from basketcast.sources.tables import BatchTable, KeyedTable
from basketcast.sources.warehouse import Warehouse
from basketcast.streaming.runner import foreach_append_batch

LEDGER_TABLE = "delivery_ledger"
QUARANTINE_TABLE = "rejected_lines"

# Fallback for lines from feeds without a dedicated table.
OTHER_FEEDS_TABLE = "feed_other"

_FILE_KEYS = ["feed", "file_name"]
_VERSION_KEYS = [*_FILE_KEYS, "digest"]

# Aggregations that merge a file's ledger entries into one row.
_LEDGER_AGGREGATIONS = {
    "deliveries": "sum(deliveries)",
    "versions": "coalesce(sum(versions), 0)",
    "first_received_at": "min(first_received_at)",
    "lines_loaded": "coalesce(sum(lines_loaded), 0)",
    "lines_rejected": "coalesce(sum(lines_rejected), 0)",
}


def get_feed_table_name(feed: str) -> str:
    return f"feed_{feed}"


class DeliveryLoader:
    """Loads micro-batches of delivered files. File versions are identified by content hash."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.versions = BatchTable(warehouse, "delivered_versions")
        self.ledger = KeyedTable(warehouse, LEDGER_TABLE, _FILE_KEYS)

    def store(self, files_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            files_df.groupBy(*_FILE_KEYS, F.sha2("file_text", 256).alias("digest")).agg(
                *named(deliveries="count(*)", first_received_at="min(received_at)"),
                F.first("file_text").alias("file_text"),
            )
        )
        existing_df = self.versions.before(batch_id)
        new_df = (
            incoming_df
            if existing_df is None
            else incoming_df.join(existing_df, _VERSION_KEYS, "left_anti")
        )
        parsed_df = explode_file_lines(
            new_df.select(*_VERSION_KEYS, "file_text")
        ).filter("line_no > 1")
        with cached(parsed_df) as lines_df:
            self._update_ledger(incoming_df, new_df, lines_df, batch_id)
            dfs_by_table = {
                self.versions.name: new_df.select(*_VERSION_KEYS),
                **_split_by_table(lines_df),
            }
            side_by_side(
                self.warehouse.spark,
                lambda name: BatchTable(self.warehouse, name).append(
                    dfs_by_table[name], batch_id
                ),
                dfs_by_table,
            )

    def _update_ledger(
        self,
        incoming_df: DataFrame,
        new_df: DataFrame,
        lines_df: DataFrame,
        batch_id: int,
    ) -> None:
        entries_df = incoming_df.select(*_FILE_KEYS, "deliveries", "first_received_at")
        partial_dfs = [
            new_df.selectExpr(*_FILE_KEYS, "1L AS versions"),
            lines_df.select(
                *_FILE_KEYS,
                *named(
                    lines_loaded="INT(complete)", lines_rejected="INT(NOT complete)"
                ),
            ),
        ]
        if (ledger_df := self.ledger.before(batch_id)) is not None:
            partial_dfs.append(
                ledger_df.join(
                    incoming_df.select(*_FILE_KEYS).distinct(), _FILE_KEYS, "left_semi"
                )
            )
        for partial_df in partial_dfs:
            entries_df = entries_df.unionByName(partial_df, allowMissingColumns=True)
        self.ledger.upsert(
            entries_df.groupBy(*_FILE_KEYS).agg(*named(**_LEDGER_AGGREGATIONS)),
            batch_id,
        )


def _split_by_table(lines_df: DataFrame) -> dict[str, DataFrame]:
    """Split lines by target table, keeping the header and raw text alongside any parsed fields."""
    lineage_cols = ["file_name", "digest", "line_no", "header", "line"]
    valid_df = lines_df.filter("complete")
    dfs_by_table = {
        get_feed_table_name(feed): valid_df.filter(F.col("feed") == feed).selectExpr(
            *lineage_cols, *(f"{field_sql(name)} AS {name}" for name in columns)
        )
        for feed, columns in FEED_SCHEMAS.items()
    }
    dfs_by_table[OTHER_FEEDS_TABLE] = valid_df.filter(
        ~F.col("feed").isin(*FEED_SCHEMAS)
    ).select("feed", *lineage_cols)
    dfs_by_table[QUARANTINE_TABLE] = lines_df.filter("NOT complete").select(
        "feed", *lineage_cols
    )
    return dfs_by_table


def stream_csv_deliveries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each file version once and return the ledger of loaded and rejected line counts."""
    loader = DeliveryLoader(warehouse or Warehouse.temporary(spark))
    file_stream = RawTables(spark, data_dir).stream("csv_files")
    foreach_append_batch(file_stream, loader.warehouse, LEDGER_TABLE, loader.store)
    return loader.ledger.read()
