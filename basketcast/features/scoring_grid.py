"""Cross join of households and commodities, so that never-purchased pairs can also be scored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.features.derive import select_wide_features
from basketcast.features.metrics import (
    COMMODITY_LEVEL,
    HOUSEHOLD_LEVEL,
    build_feature_set,
    get_feature_names,
)
from basketcast.features.state import build_feature_state
from basketcast.operators.grid import fill_grid
from basketcast.operators.pairs import (
    HOUSEHOLD_KEYS,
    PAIR_KEYS,
    get_distinct_commodities,
    filter_household_lines,
    pair_lines,
)
from basketcast.operators.windows import SnapshotDays
from basketcast.sources.raw import RawTables

_METRICS = ("baskets", "amount_paid")
_HOUSEHOLD_FEATURES = build_feature_set(HOUSEHOLD_LEVEL, ["90d"], _METRICS)
_PAIR_FEATURES = build_feature_set(COMMODITY_LEVEL, ["90d"], _METRICS)


def build_scoring_grid(lines: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Return one row per household and catalogue commodity, with 90-day features at both levels."""
    snapshot = SnapshotDays(as_of)
    household_state = build_feature_state(
        filter_household_lines(lines), _HOUSEHOLD_FEATURES, snapshot
    )
    pair_state = build_feature_state(
        pair_lines(lines, products), _PAIR_FEATURES, snapshot
    )
    households = select_wide_features(
        household_state, _HOUSEHOLD_FEATURES, HOUSEHOLD_KEYS
    )
    purchased_pairs = select_wide_features(
        pair_state, _PAIR_FEATURES, PAIR_KEYS
    ).withColumn("ever_bought", F.lit(True))
    return (
        fill_grid(
            households,
            HOUSEHOLD_KEYS,
            get_distinct_commodities(products),
            purchased_pairs,
        )
        .fillna(False, ["ever_bought"])
        .select(
            *PAIR_KEYS,
            "ever_bought",
            *get_feature_names(_HOUSEHOLD_FEATURES + _PAIR_FEATURES),
        )
    )


def scoring_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 90-day features for every household-commodity pair, purchased or not."""
    raw = RawTables(spark, data_dir)
    return build_scoring_grid(raw.lines, raw.products, raw.latest_day)
