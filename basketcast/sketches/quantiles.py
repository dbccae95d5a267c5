"""Quantiles of household features per commodity, used as thresholds for light and heavy buyers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import filter_date_range
from basketcast.functions.literals import named
from basketcast.functions.money import cents_sql
from basketcast.operators.pairs import PAIR_KEYS
from basketcast.operators.windows import WINDOWS
from basketcast.sources.raw import RawTables

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 2000

_FEATURES = {
    "line_items": "DOUBLE(count(*))",
    "baskets": "DOUBLE(count(DISTINCT basket_id))",
    "amount_paid": f"sum({cents_sql('amount_paid')}) / 100D",
}


def estimate_quantiles(
    pair_lines_df: DataFrame, as_of: date, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return one quantile estimate per commodity, 90-day feature and percentile.

    Tasks exchange mergeable sketches, which avoids a full sort of each commodity's households.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        filter_date_range(pair_lines_df, *WINDOWS["90d"].bounds(as_of))
        .groupBy(*PAIR_KEYS)
        .agg(*named(**_FEATURES))
        .groupBy("commodity_desc")
        .agg(
            F.count("*").alias("households"),
            *(
                F.percentile_approx(name, probabilities, _ACCURACY).alias(name)
                for name in _FEATURES
            ),
        )
        .unpivot(
            ["commodity_desc", "households"], list(_FEATURES), "feature", "estimates"
        )
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "place"))
        .select("commodity_desc", "feature", "percentile", "households", "estimate")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-commodity quantiles of recent household line counts, basket counts and spend."""
    raw = RawTables(spark, data_dir)
    return estimate_quantiles(raw.pair_lines, raw.latest_day)
