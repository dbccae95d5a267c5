"""Household purchases of products promoted by an in-store display or a mailer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import filter_date_range
from basketcast.functions.literals import named
from basketcast.functions.money import cents_sql, from_cents
from basketcast.operators.pairs import (
    HOUSEHOLD_KEYS,
    PAIR_KEYS,
    filter_household_lines,
    pair_lines,
)
from basketcast.operators.windows import WINDOWS
from basketcast.sources.raw import RawTables

# Join keys that identify a promotion placement.
_PLACEMENT_KEYS = ["product_id", "store_id", "week_no"]


def get_promoted_placements(promotions: DataFrame) -> DataFrame:
    """Return one row per promoted product, store and week, merging conflicting flags with OR."""
    return (
        promotions.filter("display != '0' OR mailer != '0'")
        .groupBy(*_PLACEMENT_KEYS)
        .agg(
            *named(
                on_display="bool_or(display != '0')", in_mailer="bool_or(mailer != '0')"
            )
        )
    )


def aggregate_promoted_purchases(
    lines: DataFrame, products: DataFrame, promotions: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate promoted lines and spending for each pair with a purchase in the last 90 days."""
    recent_lines = filter_date_range(
        filter_household_lines(lines), *WINDOWS["90d"].bounds(as_of)
    )
    # Collect the week bounds as literals for predicate pushdown; most promotions are far older.
    first_week, last_week = recent_lines.agg(F.min("week_no"), F.max("week_no")).first()
    placements = get_promoted_placements(
        promotions.filter(F.col("week_no").between(first_week, last_week))
    )
    # Pre-aggregate so that duplicate lines enter the join as one row.
    purchases = recent_lines.groupBy(*HOUSEHOLD_KEYS, *_PLACEMENT_KEYS).agg(
        *named(lines="count(*)", cents=f"sum({cents_sql('amount_paid')})")
    )
    is_promoted = "on_display OR in_mailer"
    return (
        pair_lines(purchases.join(placements, _PLACEMENT_KEYS, "left"), products)
        .groupBy(*PAIR_KEYS)
        .agg(
            *named(
                line_items="sum(lines)",
                display_lines="sum(IF(on_display, lines, 0))",
                mailer_lines="sum(IF(in_mailer, lines, 0))",
                promoted_lines=f"sum(IF({is_promoted}, lines, 0))",
            ),
            from_cents(f"sum(IF({is_promoted}, cents, 0))").alias(
                "promoted_amount_paid"
            ),
        )
        .withColumn("promoted_share", F.col("promoted_lines") / F.col("line_items"))
    )


def promotion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each household-commodity pair's recent lines on display or in a mailer."""
    raw = RawTables(spark, data_dir)
    return aggregate_promoted_purchases(
        raw.lines, raw.products, raw.read("causal_data"), raw.latest_day
    )
