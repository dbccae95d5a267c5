"""Ranks and running totals within groups of any size.

A window function sorts each group in a single task. Here rows are instead range-partitioned evenly
by the sort order; a row's total is its running total within its partition plus the total of the
preceding partitions. Range boundaries come from a random sample, so the partitioned rows are
materialized before being reused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.session import get_task_count
from basketcast.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``rank``, each row's 1-based position in its group, and ``group_size``.

    ``group_cols`` must not contain nulls, and ``order_by`` must leave no ties within a group.
    """
    partitioned_df = _with_partition_position(df, group_cols, order_by)
    return partitioned_df.join(
        _compute_partition_offsets(partitioned_df, group_cols, F.lit(1)),
        ["slice", *group_cols],
    ).selectExpr(
        *df.columns,
        "before + place - first_place + 1 AS rank",
        "group_total AS group_size",
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, weight: Column
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight``, and ``group_total``.

    ``group_cols`` must not contain nulls, and ``order_by`` must leave no ties within a group.
    """
    partitioned_df = _with_partition_position(df, group_cols, order_by)
    running_window = Window.partitionBy("slice", *group_cols).orderBy("place")
    return (
        partitioned_df.withColumn("in_slice", F.sum(weight).over(running_window))
        .join(
            _compute_partition_offsets(partitioned_df, group_cols, weight),
            ["slice", *group_cols],
        )
        .selectExpr(*df.columns, "before + in_slice AS running_total", "group_total")
    )


def _with_partition_position(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition and sort, adding a partition ID (``slice``) and row sequence (``place``)."""
    num_partitions = get_task_count(df.sparkSession)
    sorted_df = df.repartitionByRange(
        num_partitions, *group_cols, *order_by
    ).sortWithinPartitions(*group_cols, *order_by)
    position_cols = {
        "slice": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _compute_partition_offsets(
    partitioned_df: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Compute ``before``, a group's weight in preceding partitions, per partition and group.

    The result is materialized so that Spark knows its size and can broadcast it to avoid a shuffle.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_weight = F.sum("weight").over(group_window.orderBy("slice"))
    return materialize(
        partitioned_df.groupBy("slice", *group_cols)
        .agg(F.sum(weight).alias("weight"), F.min("place").alias("first_place"))
        .withColumn("before", cumulative_weight - F.col("weight"))
        .withColumn("group_total", F.sum("weight").over(group_window))
        .drop("weight")
    )
