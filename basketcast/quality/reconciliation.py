"""Reconciliation of adjusted amounts against the sum of their components.

They differ by design in two cases: any null discount sets a line's list price to zero, and the
coupon total is net of the store's coupon match. The report shows the monetary impact of each rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.literals import named
from basketcast.functions.money import total
from basketcast.sources.raw import RawTables

_COUPON_DISCOUNT_SUM_SQL = (
    "campaign_coupon_discount + manuf_coupon_discount + manuf_coupon_match_discount"
)
_AMOUNTS = ("amount_list", "rebuilt_list", "total_coupon_discount", "coupon_savings")


def reconcile(lines_df: DataFrame) -> DataFrame:
    """Compare adjusted totals with those recomputed from each discount, per store and week."""
    return (
        lines_df.withColumn("coupon_savings", F.expr(_COUPON_DISCOUNT_SUM_SQL))
        .withColumn(
            "rebuilt_list", F.expr("amount_paid + instore_discount + coupon_savings")
        )
        .groupBy("store_id", "week_no")
        .agg(
            F.count("*").alias("line_items"),
            *(total(amount).alias(amount) for amount in _AMOUNTS),
            *named(
                list_mismatch_lines="count_if(amount_list != rebuilt_list)",
                coupon_mismatch_lines="count_if(total_coupon_discount != coupon_savings)",
            ),
        )
    )


def discount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile list prices and coupon totals against their components, per store and week."""
    return reconcile(RawTables(spark, data_dir).lines)
