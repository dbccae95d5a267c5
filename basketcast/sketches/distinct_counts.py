"""Approximate distinct counts using HyperLogLog sketches, bounded in size at any cardinality."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.day_bits import distinct_days_sql
from basketcast.functions.days import date_sql
from basketcast.functions.literals import named
from basketcast.operators.pairs import HOUSEHOLD_KEYS, filter_household_lines
from basketcast.operators.window_totals import filter_to_windows
from basketcast.operators.windows import WINDOWS, SnapshotDays
from basketcast.sources.raw import RawTables
from basketcast.sources.warehouse import Warehouse

# 2^14 registers give a 0.8% standard error in at most 16 KB. Small sets use a few bytes per value.
_PRECISION = 14

_REACH_WINDOWS = (WINDOWS["30d"], WINDOWS["90d"])


def _sketch_sql(value_sql: str) -> str:
    return f"hll_sketch_agg({value_sql}, {_PRECISION})"


def estimate_window_distinct_counts(lines_df: DataFrame, as_of: date) -> DataFrame:
    """Estimate distinct counts per household and non-empty window in a single shuffle.

    Days have low cardinality, so they are counted exactly with a bitmap.
    """
    windows = list(WINDOWS.values())
    window_name_exprs = (
        "IF(day BETWEEN {} AND {}, '{}', NULL)".format(
            *map(date_sql, w.bounds(as_of)), w.name
        )
        for w in windows
    )
    day_count_sql = " + ".join(
        distinct_days_sql(*WINDOWS[name].bounds(as_of)) for name in ("90d", "1yr")
    )
    value_exprs = {
        "baskets": "basket_id",
        "baskets_with_instore_discount": "IF(instore_discount > 0, basket_id, NULL)",
        "products_with_instore_discount": "IF(instore_discount > 0, product_id, NULL)",
    }
    estimate_exprs = {
        name: f"hll_sketch_estimate({_sketch_sql(sql)})"
        for name, sql in value_exprs.items()
    }
    return (
        filter_to_windows(
            filter_household_lines(lines_df), windows, SnapshotDays(as_of)
        )
        .selectExpr(
            "*", f"explode(array({', '.join(window_name_exprs)})) AS window_name"
        )
        .filter("window_name IS NOT NULL")
        .groupBy(*HOUSEHOLD_KEYS, "window_name")
        .agg(*named(line_items="count(*)", days=day_count_sql, **estimate_exprs))
    )


def build_daily_reach_sketches(pair_lines_df: DataFrame) -> DataFrame:
    """Compute the line count and a ``households`` HLL sketch per commodity and day."""
    aggregations = named(line_items="count(*)", households=_sketch_sql("household_key"))
    return pair_lines_df.groupBy("commodity_desc", "day").agg(*aggregations)


def estimate_reach(sketches_df: DataFrame, snapshots: SnapshotDays) -> DataFrame:
    """Estimate distinct households per commodity over 30 and 90 days, using only daily sketches."""
    return reduce(
        DataFrame.unionByName,
        (_merge_reach_sketches(sketches_df, chunk) for chunk in snapshots.chunks()),
    )


def _merge_reach_sketches(sketches_df: DataFrame, snapshots: SnapshotDays) -> DataFrame:
    mask_exprs = {
        f"in_{window.name}": snapshots.mask_sql(window) for window in _REACH_WINDOWS
    }
    reach_exprs = {
        f"households_{window.name}": "hll_sketch_estimate(hll_union_agg("
        f"IF(bit_get(in_{window.name}, snapshot) = 1, households, NULL), true))"
        for window in _REACH_WINDOWS
    }
    return (
        # Merge days with identical window bitmasks up front, rather than once per snapshot.
        sketches_df.groupBy("commodity_desc", *named(**mask_exprs))
        .agg(
            *named(line_items="sum(line_items)", households="hll_union_agg(households)")
        )
        .selectExpr("*", f"explode(sequence(0, {snapshots.count - 1})) AS snapshot")
        .filter("bit_get(in_90d, snapshot) = 1")
        .groupBy(F.expr(f"{snapshots.date_sql('snapshot')} AS as_of"), "commodity_desc")
        .agg(*named(line_items_90d="sum(line_items)", **reach_exprs))
    )


def approx_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every household's distinct-count features for the four windows."""
    raw = RawTables(spark, data_dir)
    return estimate_window_distinct_counts(raw.lines, raw.latest_day)


def approx_commodity_reach(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily sketches, and estimate each commodity's reach on each of the last 30 days."""
    raw = RawTables(spark, data_dir)
    sketches_df = build_daily_reach_sketches(
        filter_to_windows(raw.pair_lines, _REACH_WINDOWS, raw.recent_days)
    )
    stored_df = (warehouse or Warehouse.temporary(spark)).replace(
        "daily_commodity_reach", sketches_df
    )
    return estimate_reach(stored_df, raw.recent_days)
