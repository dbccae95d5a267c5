"""Reconciliation of reported coupon redemptions against purchase lines.

A stream-stream join needs a bound on lateness, which these feeds do not have. Instead, both are
logged by day and each batch recomputes the matches for the days it contains. The query is stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.functions.literals import named
from basketcast.functions.money import total
from basketcast.operators.campaigns import OFFER_KEYS, get_distinct_coupon_products
from basketcast.operators.pairs import HOUSEHOLD_KEYS
from basketcast.sources.day_tables import DayLog, DayTable, collect_distinct_days
from basketcast.sources.raw import RawTables
from basketcast.sources.warehouse import Warehouse
from basketcast.streaming.runner import foreach_append_batch

_REDEMPTION_KEYS = [*HOUSEHOLD_KEYS, "day", *OFFER_KEYS]
_COUPON_USE_KEYS = [*HOUSEHOLD_KEYS, "day", "product_id", "coupon_disc"]


def coupon_events(redemptions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Union redemptions with coupon-discounted purchase lines, dropping rows with null keys."""
    coupon_lines = (
        transactions.filter("coupon_disc < 0").select(*_COUPON_USE_KEYS).dropna()
    )
    return coupon_lines.unionByName(
        redemptions.select(*_REDEMPTION_KEYS).dropna(), allowMissingColumns=True
    )


def match_redemptions(events: DataFrame, coupons: DataFrame) -> DataFrame:
    """Return each distinct redemption with the count and total coupon amount of its matching lines.

    ``events`` holds :func:`coupon_events` rows with a ``count`` column. Each line is expanded to
    every redemption key it could match, then grouped with the redemptions in a single aggregation.
    """
    coupon_lines = events.select(*_COUPON_USE_KEYS, "count").join(
        get_distinct_coupon_products(coupons), "product_id"
    )
    redemptions = events.filter("product_id IS NULL").selectExpr(
        *_REDEMPTION_KEYS, "true AS reported"
    )
    return (
        coupon_lines.unionByName(redemptions, allowMissingColumns=True)
        .groupBy(*_REDEMPTION_KEYS)
        .agg(
            *named(
                reported="bool_or(reported)", matched_lines="coalesce(sum(count), 0)"
            ),
            total("-coupon_disc * count").alias("coupon_amount"),
        )
        .filter("reported")
        .drop("reported")
    )


def stream_redemption_match(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally match redemptions to purchase lines, whichever side arrives first."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    event_log = DayLog(warehouse, "coupon_events")
    matches = DayTable(warehouse, "redemption_matches")

    def write_batch(events: DataFrame, batch_id: int) -> None:
        days = collect_distinct_days(events)
        event_log.append(events.groupBy(*events.columns).count(), days, batch_id)
        matches.overwrite(
            match_redemptions(event_log.read(days), raw.read("coupon")), days
        )

    event_stream = coupon_events(
        raw.stream("coupon_redempt"), raw.stream("transaction_data")
    )
    foreach_append_batch(event_stream, warehouse, matches.name, write_batch)
    return matches.read()
