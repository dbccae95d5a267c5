"""The combined model input: household and commodity features for all four windows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.features.derive import select_wide_features
from basketcast.features.metrics import ALL_FEATURES
from basketcast.features.state import build_matrix_state
from basketcast.functions.days import latest_day
from basketcast.operators.pairs import PAIR_KEYS
from basketcast.sources.raw import RawTables
from basketcast.sources.warehouse import Warehouse

# Preview columns for the saved matrix, covering every level, window and metric type.
MATRIX_PREVIEW = (
    "days_30d",
    "amount_list_60d",
    "days_to_days_in_set_60d",
    "products_with_instore_discount_90d",
    "total_coupon_discount_1yr",
    "days_since_instore_discount_1yr",
    "amount_paid_cmd_30d",
    "days_since_instore_discount_cmd_30d",
    "campaign_coupon_discount_cmd_60d",
    "line_items_cmd_90d",
    "manuf_coupon_discount_cmd_90d",
    "amount_paid_to_amount_list_cmd_90d",
    "baskets_cmd_1yr",
)


def build_feature_matrix(
    lines: DataFrame, products: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build all 752 features for each household-commodity pair with at least one purchase line.

    Household features cover all of the household's lines, unknown products included. Rows with a
    null household or commodity are kept; the features grouped by that key are null.
    """
    state = build_matrix_state(lines, products, as_of or latest_day(lines))
    return select_wide_features(state, ALL_FEATURES, PAIR_KEYS)


def feature_matrix(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the 752-feature matrix as of the latest day and return its preview columns."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    matrix = build_feature_matrix(raw.lines, raw.products)
    return warehouse.replace("feature_matrix", matrix, wide=True).select(
        *PAIR_KEYS, *MATRIX_PREVIEW
    )
