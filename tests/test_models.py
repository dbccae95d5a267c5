"""Tests for model holdout accuracy, data leakage and persistence."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketcast.features.metrics import (
    COMMODITY_LEVEL,
    build_feature_set,
    get_feature_names,
)
from basketcast.functions.literals import create_literal_df
from basketcast.models import logistic
from basketcast.models.coupon_response import (
    build_response_examples,
)
from basketcast.models.new_commodities import new_commodity_scores, recommend
from basketcast.models.newton import fit_logistic
from basketcast.operators.pairs import PAIR_KEYS
from basketcast.sources.scratch import materialize
from tests.compare import query_indexed, to_pandas
from tests.held_out import auc, get_known_pairs
from tests.samples import reopen_in_new_session, line, on, product, create_raw_tables


def fit_gradient_descent(
    features: np.ndarray, labels: np.ndarray, ridge: float, prior=0.0
) -> np.ndarray:
    """Minimise the mean log loss plus a ridge penalty by gradient descent with momentum."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty_mask = np.arange(design.shape[1]) > 0
    learning_rate = 1 / (np.linalg.norm(design, 2) ** 2 / (4 * len(design)) + 2 * ridge)
    weights = velocity = np.zeros(design.shape[1])
    for _ in range(8000):
        errors = 1 / (1 + np.exp(-design @ weights)) - labels
        gradient = design.T @ errors / len(design) + 2 * ridge * penalty_mask * (
            weights - prior
        )
        velocity = 0.95 * velocity - learning_rate * gradient
        weights = weights + velocity
    return weights


def test_logistic_model_converges_to_optimum(spark, odd_dir, warehouse):
    train = get_known_pairs(odd_dir, 30)
    latest = get_known_pairs(odd_dir, 0)
    weights = fit_gradient_descent(
        np.log1p(train.iloc[:, :5]), train.purchased.to_numpy(), logistic.RIDGE_PENALTY
    )
    expected = 1 / (
        1 + np.exp(-weights[0] - np.log1p(latest.iloc[:, :5]) @ weights[1:])
    )
    scored = to_pandas(
        logistic.logistic_purchase_model(spark, odd_dir, warehouse), PAIR_KEYS
    )
    pd.testing.assert_series_equal(
        scored.probability, expected, check_names=False, rtol=1e-8
    )
    saved_model = warehouse.read(logistic.LOGISTIC_TABLE).first()
    assert [saved_model.intercept, *saved_model.weights] == pytest.approx(weights)


@pytest.mark.parametrize(
    ("lines", "expected"),
    [([line(1), line(100)], 1.0), ([line(1), line(100, 2)], 0.0), ([line(100)], None)],
)
def test_logistic_model_with_fewer_than_two_classes(spark, tmp_path, lines, expected):
    scored_df = logistic.logistic_purchase_model(
        spark, create_raw_tables(spark, tmp_path, lines).folder
    )
    assert {row.probability for row in scored_df.collect()} == {expected}


def test_grouped_fit_matches_independent_fits(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 2))
    labels = {
        "noisy": x @ [1, -2] + rng.logistic(size=300) > 1,
        "separable": x[:, 0] > 0,
    }
    rows = [
        (name, *row, int(y))
        for name in labels
        for row, y in zip(x.tolist(), labels[name])
    ]
    train_df = create_literal_df(
        spark, rows, name="string", a="double", b="double", purchased="int"
    )
    prior = np.array([0.0, -1.0, 0.5])
    weights = fit_logistic(
        train_df, "name", ["a", "b"], dict.fromkeys(labels, prior), strength=3.0
    )
    for name, y in labels.items():
        assert weights[name] == pytest.approx(
            fit_gradient_descent(x, y, 3.0 / 2 / 300, prior)
        )


def test_commodity_scores_use_model_or_fall_back_to_base_rate(
    spark, store_dir, warehouse
):
    scored = to_pandas(
        logistic.commodity_models(spark, store_dir, warehouse), PAIR_KEYS
    )
    holdout = get_known_pairs(store_dir, 30)
    train_labels = get_known_pairs(store_dir, 60).purchased.groupby("commodity_desc")
    commodities = scored.index.get_level_values("commodity_desc")
    is_trainable = (
        np.minimum(train_labels.sum(), train_labels.count() - train_labels.sum()) >= 20
    )
    assert scored.purchased.equals(holdout.purchased)
    assert list(scored.has_model) == list(
        is_trainable.reindex(commodities, fill_value=False)
    )

    has_model = scored.has_model
    base_rates = train_labels.mean().reindex(commodities[~has_model], fill_value=0)
    assert list(scored.score[~has_model]) == pytest.approx(list(base_rates))
    labels = holdout.purchased[has_model]
    assert (
        auc(scored.score[has_model], labels)
        > auc(holdout.days_cmd_90d[has_model], labels) - 0.05
    )
    model = logistic.load_commodity_model(
        reopen_in_new_session(warehouse), is_trainable.idxmax()
    )
    assert len(model.weights) == len(model.terms)


def test_response_features_use_only_data_before_campaign_start(spark, tmp_path):
    enrolments = [
        {"household_key": key, "campaign": c} for key in (1, 2, 2, None) for c in (1, 2)
    ]
    raw = create_raw_tables(
        spark,
        tmp_path,
        [line(99), line(100), line(None)],
        campaign_desc=[
            {"campaign": 1, "start_day": 100},
            {"campaign": 2, "start_day": 101},
        ],
        campaign_table=enrolments,
        coupon_redempt=[
            {"household_key": key, "campaign": campaign, "day": day}
            for key, campaign, day in [
                (1, 1, 129),
                (2, 1, 99),
                (2, 1, 130),
                (2, 2, 100),
            ]
        ],
    )
    examples_df = build_response_examples(
        raw.lines,
        raw.read("hh_demographic"),
        raw.dated("campaign_desc"),
        raw.read("campaign_table"),
        raw.dated("coupon_redempt"),
        data_ends=on(129),
    )
    actual_df = examples_df.select(
        "household_key", "line_items_90d", "redemptions_180d", "redeemed"
    )
    assert sorted(map(tuple, actual_df.collect())) == [(1, 1, 0, 1), (2, 0, 1, 0)]


def test_recommendations_exclude_past_purchases_and_beat_random(
    spark, store_dir, odd_dir, broad_dir
):
    sql = """
        SELECT
            household_key, commodity_desc,
            bool_or(day <= last_day - 30) AS before, bool_or(day > last_day - 30) AS after
        FROM pair_lines, calendar WHERE day IS NOT NULL GROUP BY ALL
    """
    for folder in (odd_dir, store_dir, broad_dir):
        pairs = query_indexed(folder, sql, PAIR_KEYS)
        history = pairs.before[pairs.before].unstack(fill_value=False)
        holdout = pairs.after.unstack(fill_value=False).loc[
            history.index, history.columns
        ]
        recommendations = to_pandas(
            new_commodity_scores(spark, folder), ["household_key", "rank"]
        )
        counts = np.minimum((~history).sum(axis=1), 10)
        expected_ranks = [
            (key, n + 1) for key, count in counts.items() for n in range(count)
        ]
        assert list(recommendations.index) == expected_ranks
        for household, rows in recommendations.groupby(level=0):
            assert rows.commodity_desc.is_unique and rows.score.is_monotonic_decreasing
            purchases = pairs.loc[household].reindex(
                rows.commodity_desc, fill_value=False
            )
            assert (
                not purchases.before.any()
                and rows.commodity_desc.isin(history.columns).all()
            )
            assert list(rows.purchased) == list(purchases.after)
        random_baseline = (
            counts * (holdout & ~history).sum(axis=1) / (~history).sum(axis=1)
        ).sum()
        assert (
            recommendations.purchased.sum() > 1.5 * random_baseline or folder == odd_dir
        )


def test_recommendations_reflect_household_purchase_history(spark, tmp_path):
    history = {key: (1, 2) if key % 2 else (3, 4) for key in range(40)} | {
        100: (1,),
        101: (3,),
    }
    lines = [
        line(1, key, product_id=item)
        for key, items in history.items()
        for item in items
    ]
    products = [
        product(*entry)
        for entry in enumerate(["TEA", "MILK", "BEER", "NUTS", "NEW"], 1)
    ]
    raw = create_raw_tables(spark, tmp_path, lines, product=products)
    recommendations = to_pandas(
        recommend(raw.lines, raw.products, on(1)), ["household_key", "rank"]
    )
    assert (
        recommendations.commodity_desc[100, 1],
        recommendations.commodity_desc[101, 1],
    ) == ("MILK", "NUTS")
    assert "NEW" not in set(recommendations.commodity_desc)


@pytest.fixture(scope="module")
def planted(spark):
    """Return features and examples whose label is a nonlinear function of only the third feature."""
    features = build_feature_set(COMMODITY_LEVEL, ["30d"])[:8]
    noise = {
        f.name: F.nullif(F.rint(F.rand(n) * 9), F.lit(0))
        for n, f in enumerate(features)
    }
    examples_df = (
        spark.range(0, 2000, numPartitions=1).toDF("household_key").withColumns(noise)
    )
    label = F.expr(f"IF({features[2].name} BETWEEN 5 AND 7, 1, 0)")
    return features, materialize(examples_df.withColumn("purchased", label))
