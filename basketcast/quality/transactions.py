"""Data quality checks that count the purchase lines violating the features' assumptions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import is_late
from basketcast.functions.literals import named
from basketcast.sources.raw import RawTables
from basketcast.sources.schemas import PURCHASE_LINE_SCHEMA

_DISCOUNTS = ("retail_disc", "coupon_disc", "coupon_match_disc")

# Maps each row-level check to its SQL failure condition.
_LINE_CHECKS = {
    **{
        f"null_{c}": f"{c} IS NULL"
        for c in ("household_key", "basket_id", "day", "product_id")
    },
    "null_money": " OR ".join(
        f"{amount} IS NULL" for amount in ("sales_value", *_DISCOUNTS)
    ),
    "positive_discount": " OR ".join(f"{discount} > 0" for discount in _DISCOUNTS),
    "negative_sales_value": "sales_value < 0",
}

# Maps each basket-level check to the column that must be constant within a basket.
_BASKET_CHECKS = {"basket_many_households": "household_key", "basket_many_days": "day"}


def check_lines(transactions_df: DataFrame) -> DataFrame:
    """Run the row-level and duplicate checks. Duplicates are aggregated before each shuffle."""
    distinct_lines_df = (
        transactions_df.groupBy(*PURCHASE_LINE_SCHEMA, "received_at")
        .agg(F.count("*").alias("copies"))
        .groupBy(*PURCHASE_LINE_SCHEMA)
        .agg(
            F.sum("copies").alias("lines"),
            F.count("*").alias("arrivals"),
            F.sum(F.when(is_late(), F.col("copies"))).alias("late"),
        )
    )
    failure_exprs = {
        name: f"IF({condition}, lines, 0)" for name, condition in _LINE_CHECKS.items()
    }
    duplicate_exprs = {
        "exact_repeat": "lines - arrivals",
        "content_repeat": "lines - 1",
    }
    return _build_check_report(
        distinct_lines_df, {**failure_exprs, "late": "late", **duplicate_exprs}
    )


def check_baskets(transactions_df: DataFrame) -> DataFrame:
    """Check that each basket belongs to a single household and a single day."""
    conflict_exprs = {
        name: f"min({column}) != max({column})"
        for name, column in _BASKET_CHECKS.items()
    }
    baskets_df = transactions_df.groupBy("basket_id").agg(
        *named(lines="count(*)", **conflict_exprs)
    )
    failure_exprs = {
        name: f"IF({name} AND basket_id IS NOT NULL, lines, 0)"
        for name in conflict_exprs
    }
    return _build_check_report(baskets_df, failure_exprs)


def _build_check_report(
    grouped_df: DataFrame, failure_exprs: Mapping[str, str]
) -> DataFrame:
    """Sum the groups' ``lines`` counts and SQL failure counts into one row per check."""
    count_exprs = {"total_rows": "lines", **failure_exprs}
    return (
        grouped_df.agg(
            *named(
                **{
                    name: f"coalesce(sum({sql}), 0)"
                    for name, sql in count_exprs.items()
                }
            )
        )
        .unpivot("total_rows", list(failure_exprs), "check_name", "failed_rows")
        .select("check_name", "failed_rows", "total_rows")
    )


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchase lines failing each of the twelve checks. A line can fail several."""
    transactions_df = RawTables(spark, data_dir).transactions
    return check_lines(transactions_df).unionByName(check_baskets(transactions_df))
