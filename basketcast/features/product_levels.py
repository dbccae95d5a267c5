"""Household features at multiple levels of the product hierarchy."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.functions.day_bits import distinct_days_sql
from basketcast.functions.days import filter_date_range
from basketcast.functions.literals import named
from basketcast.functions.money import total
from basketcast.operators.pairs import HOUSEHOLD_KEYS, filter_household_lines
from basketcast.operators.windows import WINDOWS
from basketcast.sources.raw import RawTables
from basketcast.sources.scratch import materialize

PRODUCT_LEVELS = ("department", "commodity_desc", "sub_commodity_desc", "manufacturer")


def build_product_level_features(
    lines: DataFrame,
    products: DataFrame,
    as_of: date,
    levels: Sequence[str] = PRODUCT_LEVELS,
) -> DataFrame:
    """Compute 90-day totals per household, ``level`` (a product column) and ``level_value``.

    ``share_of_paid`` is the fraction of the household's total spending, unknown products included.
    """
    start_date, end_date = WINDOWS["90d"].bounds(as_of)
    recent_lines = filter_date_range(
        filter_household_lines(lines), start_date, end_date
    )
    product_groups = materialize(
        products.selectExpr(
            "product_id", *(f"STRING({level}) AS {level}" for level in levels)
        )
        .unpivot("product_id", list(levels), "level", "level_value")
        .dropna(subset="level_value")
        # Names can be thousands of characters long, so use the lowest product ID as a surrogate key.
        .selectExpr(
            "*", "min(product_id) OVER (PARTITION BY level, level_value) AS group_id"
        )
    )
    group_names = product_groups.filter("product_id = group_id").drop("product_id")
    count_aggs = named(
        days=distinct_days_sql(start_date, end_date),
        baskets="count(DISTINCT basket_id)",
        line_items="count(*)",
    )
    group_totals = (
        recent_lines.join(product_groups.drop("level_value"), "product_id")
        .groupBy(*HOUSEHOLD_KEYS, "level", "group_id")
        .agg(*count_aggs, total("amount_paid").alias("amount_paid"))
        .join(group_names, ["level", "group_id"])
        .select(
            *HOUSEHOLD_KEYS,
            "level",
            "level_value",
            "days",
            "baskets",
            "line_items",
            "amount_paid",
        )
    )
    household_totals = recent_lines.groupBy(*HOUSEHOLD_KEYS).agg(
        total("amount_paid").alias("all_paid")
    )
    share_sql = "try_divide(DOUBLE(amount_paid), DOUBLE(all_paid)) AS share_of_paid"
    return group_totals.join(household_totals, HOUSEHOLD_KEYS).selectExpr(
        *group_totals.columns, share_sql
    )


def features_by_product_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 90-day household features by department, commodity, sub-commodity and manufacturer."""
    raw = RawTables(spark, data_dir)
    return build_product_level_features(raw.lines, raw.products, raw.latest_day)
