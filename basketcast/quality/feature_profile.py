"""Summary statistics for all 752 features, without building the 752-column matrix.

Features are profiled in long format directly from their state, so empty windows add little cost.
Household features are computed once and weighted by the household's number of matrix rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.features.derive import select_long_features
from basketcast.features.metrics import (
    ALL_FEATURES,
    COMMODITY_FEATURES,
    COMMODITY_LEVEL,
    HOUSEHOLD_FEATURES,
    HOUSEHOLD_LEVEL,
    get_feature_names,
)
from basketcast.features.state import build_feature_state
from basketcast.functions.days import add_days
from basketcast.functions.literals import named, create_literal_df
from basketcast.labels.purchases import LABEL, label_pairs
from basketcast.labels.training import labelled_state
from basketcast.operators.pairs import (
    HOUSEHOLD_KEYS,
    PAIR_KEYS,
    filter_household_lines,
    pair_lines,
    with_commodity,
)
from basketcast.operators.windows import HORIZON_DAYS, WINDOWS, SnapshotDays
from basketcast.sources.raw import RawTables
from basketcast.sources.scratch import materialize_in_small_tasks


def describe_features(lines: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Return the counts, range, mean and sample standard deviation of each matrix feature."""
    commodity_lines = with_commodity(lines, products)
    weights = _count_rows_per_household(commodity_lines.select(*PAIR_KEYS).distinct())
    num_rows = weights.agg(F.sum("weight")).first()[0] or 0
    pair_state = build_feature_state(
        commodity_lines, COMMODITY_FEATURES, SnapshotDays(as_of)
    )
    return _compute_moments(
        _get_weighted_values(pair_state, lines, weights, as_of)
    ).selectExpr(
        "feature",
        "value_count",
        f"{num_rows}L - value_count AS null_count",
        "zero_count",
        "min_value",
        "max_value",
        "mean",
        "IF(value_count > 1, sqrt(squares / (value_count - 1)), NULL) AS stddev",
    )


def correlate_with_label(
    lines: DataFrame, products: DataFrame, as_of: date, data_end_date: date
) -> DataFrame:
    """Return each feature's mean by label and correlation with the label, treating nulls as 0."""
    pair_lines_df = pair_lines(lines, products)
    labels = label_pairs(pair_lines_df, SnapshotDays(as_of), data_end_date).filter(
        "seen_before"
    )
    weights = _count_rows_per_household(labels, [LABEL])
    label_counts = Counter(dict(weights.groupBy(LABEL).sum("weight").collect()))
    num_positives = label_counts[1]
    num_negatives = label_counts[0]
    num_rows = label_counts.total()
    weighted_values = _get_weighted_values(
        labelled_state(pair_lines_df, as_of), lines, weights, as_of, [LABEL]
    )

    # Imputing nulls as zeros increases the sum of squared deviations by this amount.
    null_correction = f"mean * mean * value_count * try_divide({num_rows}L - value_count, {num_rows}L)"
    has_variance = (
        f"min_value < max_value OR (value_count < {num_rows}L AND min_value != 0)"
    )
    # For a binary label, Pearson's correlation is the difference in class means times this factor.
    scale = f"sqrt(try_divide({num_positives * num_negatives}D, {num_rows}D * (squares + {null_correction})))"
    return _compute_moments(weighted_values, [LABEL]).selectExpr(
        "feature",
        "value_count",
        f"try_divide(coalesce(sum_buyers, 0), {num_positives}L) AS mean_buyers",
        f"try_divide(coalesce(sum_others, 0), {num_negatives}L) AS mean_others",
        f"IF({has_variance}, (mean_buyers - mean_others) * {scale}, NULL) AS correlation",
    )


def _count_rows_per_household(
    pairs: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    weights = pairs.groupBy(*HOUSEHOLD_KEYS, *group_cols).agg(
        F.count("*").alias("weight")
    )
    return materialize_in_small_tasks(weights)


def _get_weighted_values(
    pair_state: DataFrame,
    lines: DataFrame,
    weights: DataFrame,
    as_of: date,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each non-null ``value`` with its feature index ``place`` and row count ``weight``."""
    windows = list(WINDOWS.values())
    household_state = build_feature_state(
        filter_household_lines(lines), HOUSEHOLD_FEATURES, SnapshotDays(as_of)
    )
    household_values = select_long_features(
        household_state.join(weights, HOUSEHOLD_KEYS),
        HOUSEHOLD_LEVEL,
        windows,
        [*group_cols, "weight"],
        nulls=False,
    )
    pair_values = select_long_features(
        pair_state, COMMODITY_LEVEL, windows, group_cols, nulls=False
    ).withColumns(
        {"place": F.col("place") + len(HOUSEHOLD_FEATURES), "weight": F.expr("1L")}
    )
    return household_values.unionByName(pair_values)


def _compute_moments(
    weighted_values: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-feature moments; ``squares`` is the sum of squared deviations from the mean.

    Values of equal weight are aggregated first and the partial statistics pooled, which avoids the
    catastrophic cancellation of a naive sum of squares. Weights never exceed the commodity count.
    """
    partial_stats = weighted_values.groupBy("place", "weight", *group_cols).agg(
        *named(
            n="count(*) * weight",
            zeros="count_if(value = 0) * weight",
            least="min(value)",
            greatest="max(value)",
            centre="IF(min(value) = max(value), min(value), avg(value))",
            variance="var_pop(value)",
        )
    )
    pooled_mean = (
        "sum(n * centre) OVER (PARTITION BY place) / sum(n) OVER (PARTITION BY place)"
    )
    is_constant = "min(least) = max(greatest)"
    agg_exprs = {
        "value_count": "sum(n)",
        "zero_count": "sum(zeros)",
        "min_value": "min(least)",
        "max_value": "max(greatest)",
        "mean": f"IF({is_constant}, min(least), max(pooled))",
        "squares": f"IF({is_constant}, 0D, sum(n * (variance + pow(centre - pooled, 2))))",
    }
    if LABEL in group_cols:
        agg_exprs["sum_buyers"] = f"sum(n * centre * {LABEL})"
        agg_exprs["sum_others"] = f"sum(n * centre * (1 - {LABEL}))"
    moments = (
        partial_stats.withColumn("pooled", F.expr(pooled_mean))
        .groupBy("place")
        .agg(*named(**agg_exprs))
    )
    moments = materialize_in_small_tasks(moments)
    indexed_names = list(enumerate(get_feature_names(ALL_FEATURES)))
    features = create_literal_df(
        weighted_values.sparkSession, indexed_names, place="int", feature="string"
    )
    return features.join(moments, "place", "left").fillna(
        0, ["value_count", "zero_count"]
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 752 features to detect empty, constant and extreme ones before training."""
    raw = RawTables(spark, data_dir)
    return describe_features(raw.lines, raw.products, raw.latest_day)


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all 752 features with the label to detect uninformative ones or target leakage."""
    raw = RawTables(spark, data_dir)
    as_of = add_days(raw.latest_day, -HORIZON_DAYS)
    return correlate_with_label(raw.lines, raw.products, as_of, raw.latest_day)
