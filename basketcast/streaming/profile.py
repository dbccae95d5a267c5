"""Running counts of distinct products, distinct households and purchase lines per commodity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.literals import named
from basketcast.operators.pairs import with_commodity
from basketcast.sources.raw import RawTables
from basketcast.sources.tables import KeyedTable
from basketcast.sources.warehouse import Warehouse
from basketcast.streaming.runner import foreach_update_batch

# Maps each distinct-count metric to its source column.
_DISTINCT_COUNT_COLUMNS = {"products": "product_id", "households": "household_key"}


def track_distinct_members(lines: DataFrame) -> DataFrame:
    """Aggregate to one state row per commodity, commodity-product and commodity-household.

    ``is_new`` flags keys first seen in the current batch.

    Unlike ``dropDuplicates``, an aggregation combines rows before the shuffle, so a popular product
    does not cause skew. In a stream, ``current_timestamp`` is the batch's checkpointed timestamp,
    which is constant within the batch and unchanged on replay.
    """
    member_exprs = {"purchases": "0L", **_DISTINCT_COUNT_COLUMNS}
    return (
        lines.select(
            "commodity_desc", *named(batch_time="current_timestamp()", **member_exprs)
        )
        .unpivot(
            ["commodity_desc", "batch_time"], list(member_exprs), "counted", "member"
        )
        .filter("member IS NOT NULL")
        .groupBy("commodity_desc", "counted", "member")
        .agg(*named(lines="count(*)", is_new="min(batch_time) = max(batch_time)"))
    )


def update_profile(updates: DataFrame, previous_profile: DataFrame | None) -> DataFrame:
    """Merge a batch's new distinct members and running line counts into the previous profile."""
    counts = updates.select(
        "commodity_desc",
        *named(
            **{
                metric: f"BIGINT(is_new AND counted = '{metric}')"
                for metric in _DISTINCT_COUNT_COLUMNS
            }
        ),
        *named(purchases="IF(counted = 'purchases', lines, 0)"),
    )
    if previous_profile is not None:
        counts = counts.unionByName(previous_profile)
    return counts.groupBy("commodity_desc").agg(
        *(F.sum(metric).alias(metric) for metric in _DISTINCT_COUNT_COLUMNS),
        F.max("purchases").alias("purchases"),
    )


def stream_commodity_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain exact counts of products, households and lines per commodity as lines arrive."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    profile = KeyedTable(warehouse, "running_commodity_profile", ["commodity_desc"])

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        profile.replace(update_profile(updates, profile.before(batch_id)), batch_id)

    members = track_distinct_members(
        with_commodity(raw.stream("transaction_data"), raw.products)
    )
    foreach_update_batch(members, warehouse, profile.name, write_batch)
    return profile.read()
