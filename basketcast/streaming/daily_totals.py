"""Daily purchase totals per household, restated when late lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import is_late
from basketcast.functions.literals import named
from basketcast.functions.money import cents_sql, from_cents
from basketcast.operators.pairs import HOUSEHOLD_KEYS
from basketcast.sources.day_tables import DayLog, DayTable, collect_distinct_days
from basketcast.sources.raw import RawTables
from basketcast.sources.warehouse import Warehouse
from basketcast.streaming.runner import foreach_append_batch

_KEYS = [*HOUSEHOLD_KEYS, "day"]
_AMOUNTS = ("amount_list", "instore_discount", "amount_paid")


def basket_parts(lines_df: DataFrame) -> DataFrame:
    """Compute a batch's partial aggregates per household, day and basket. Amounts are in cents."""
    return (
        lines_df.dropna(subset=_KEYS)
        .groupBy(*_KEYS, "basket_id")
        .agg(
            *named(
                line_items="count(*)", **{a: f"sum({cents_sql(a)})" for a in _AMOUNTS}
            ),
            F.count_if(is_late()).alias("late_lines"),
        )
    )


def aggregate_daily_totals(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates into daily totals. A basket split across batches counts once."""
    return partials_df.groupBy(*_KEYS).agg(
        *named(line_items="sum(line_items)", baskets="count(DISTINCT basket_id)"),
        *(from_cents(f"sum({amount})").alias(amount) for amount in _AMOUNTS),
        *named(late_lines="sum(late_lines)"),
    )


def stream_daily_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain daily household totals, recomputing only the days present in each micro-batch."""
    warehouse = warehouse or Warehouse.temporary(spark)
    partials_table = DayLog(warehouse, "basket_parts")
    totals_table = DayTable(warehouse, "household_daily_totals")

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_days(lines_df)
        partials_table.append(basket_parts(lines_df), days, batch_id)
        totals_table.overwrite(aggregate_daily_totals(partials_table.read(days)), days)

    foreach_append_batch(
        RawTables(spark, data_dir).arriving_lines,
        warehouse,
        totals_table.name,
        process_batch,
    )
    return totals_table.read()
