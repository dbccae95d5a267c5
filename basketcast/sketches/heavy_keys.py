"""Heavy hitter detection for purchase line keys, such as shared cards that skew features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.literals import named
from basketcast.sources.raw import RawTables

KEY_COLUMNS = ("household_key", "product_id", "store_id")

# Partial sketches are first merged into this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 1000


def find_heavy_hitters(
    lines_df: DataFrame, columns: Sequence[str] = KEY_COLUMNS, support: float = 0.005
) -> DataFrame:
    """Return all values with a relative frequency of at least ``support``, and none below half that.

    Each task builds a frequent-items sketch per column, so no raw keys are shuffled. Tracking
    ``25 / support`` items keeps the frequency error below ``support / 10``.
    """
    top_k = math.ceil(2 / support)
    max_items_tracked = math.ceil(25 / support)
    sketch_exprs = {
        name: f"approx_top_k_accumulate(BIGINT({name}), {max_items_tracked})"
        for name in columns
    }
    top_k_exprs = {
        name: f"approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {top_k})"
        for name in columns
    }
    return (
        lines_df.withColumn(
            "merger", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
        )
        .groupBy("merger")
        .agg(*named(lines="count(*)", **sketch_exprs))
        .groupBy(F.lit("all"))
        .agg(*named(total_lines="sum(lines)", **top_k_exprs))
        .unpivot("total_lines", list(columns), "key_column", "top")
        .selectExpr(
            "key_column", "inline(top) AS (key_value, estimated_lines)", "total_lines"
        )
        .filter(
            f"key_value IS NOT NULL AND estimated_lines >= total_lines * {0.75 * support}D"
        )
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the households, products and stores that account for at least 0.5% of the lines."""
    return find_heavy_hitters(RawTables(spark, data_dir).read("transaction_data"))
