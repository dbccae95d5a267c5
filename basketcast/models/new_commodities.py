"""Collaborative filtering to recommend commodities that a household has never bought.

A score is the commodity's popularity plus a personalised term based on purchase history. That term
is a ridge regression of each commodity on the others, restricted to the top principal components
of the household-commodity matrix. Subspace iteration finds them by aggregating over observed
pairs, so the model is a table with a few values per commodity, regardless of catalogue size.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.functions.days import filter_date_range, add_days
from basketcast.labels.purchases import LABEL
from basketcast.operators.grid import fill_grid
from basketcast.operators.lookup import skew_safe_left_join
from basketcast.operators.pairs import HOUSEHOLD_KEYS, PAIR_KEYS, pair_lines
from basketcast.operators.windows import HORIZON_DAYS
from basketcast.sources.raw import RawTables
from basketcast.sources.scratch import materialize

RIDGE_PENALTY = 500.0
NUM_COMPONENTS = 8

_ITERATIONS = 4
_LOADING_COLUMNS = [f"loading_{i}" for i in range(NUM_COMPONENTS)]
_HOUSEHOLD_FACTOR_COLUMNS = [f"taste_{i}" for i in range(NUM_COMPONENTS)]


def recommend(
    lines: DataFrame, products: DataFrame, as_of: date, top_k: int = 10
) -> DataFrame:
    """Return each household's top commodities among those only others had bought by ``as_of``.

    ``purchased`` indicates whether the household bought the commodity in the next 30 days.
    """
    pairs = materialize(
        filter_date_range(
            pair_lines(lines, products), last=add_days(as_of, HORIZON_DAYS)
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            (F.min("day") <= as_of).alias("before"),
            (F.max("day") > as_of).alias("after"),
        )
    )
    history = pairs.filter("before").select(*PAIR_KEYS)
    model_df, eigenvalues = _fit(history)
    components = zip(
        (eigenvalues / (eigenvalues + RIDGE_PENALTY)).tolist(),
        _LOADING_COLUMNS,
        _HOUSEHOLD_FACTOR_COLUMNS,
    )
    affinity_sql = " + ".join(
        f"{shrinkage!r}D * {loading} * {factor}"
        for shrinkage, loading, factor in components
    )
    rank_window = Window.partitionBy(*HOUSEHOLD_KEYS).orderBy(
        F.desc("score"), "commodity_desc"
    )
    return (
        fill_grid(
            _compute_household_factors(history, model_df),
            HOUSEHOLD_KEYS,
            model_df.select("commodity_desc"),
            pairs,
        )
        .filter("before IS NOT TRUE")
        .join(model_df, "commodity_desc")
        .selectExpr(
            *PAIR_KEYS,
            f"popularity + {affinity_sql} AS score",
            f"INT(after IS TRUE) AS {LABEL}",
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_k)
        .select(*HOUSEHOLD_KEYS, "rank", "commodity_desc", "score", LABEL)
    )


def _fit(history: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Estimate each commodity's ``popularity`` and loadings, and the scatter matrix eigenvalues."""
    num_households = max(history.select(*HOUSEHOLD_KEYS).distinct().count(), 1)
    popularity = (F.count("*") / num_households).alias("popularity")
    initial_loadings = (
        F.expr(f"hash(commodity_desc, '{name}') / 2e9 AS {name}")
        for name in _LOADING_COLUMNS
    )
    model_df = materialize(
        history.groupBy("commodity_desc").agg(popularity).select("*", *initial_loadings)
    )
    for _ in range(_ITERATIONS):
        factor_sums = (
            F.sum(factor).alias(loading)
            for factor, loading in zip(_HOUSEHOLD_FACTOR_COLUMNS, _LOADING_COLUMNS)
        )
        by_commodity = history.join(
            _compute_household_factors(history, model_df), HOUSEHOLD_KEYS
        ).groupBy("commodity_desc")
        model_df, eigenvalues = _orthonormalize_loadings(
            materialize(by_commodity.agg(popularity, *factor_sums))
        )
    return model_df, eigenvalues


def _compute_household_factors(history: DataFrame, model_df: DataFrame) -> DataFrame:
    """Project each household's mean-centred purchase history onto the components."""
    means = model_df.agg(
        *(F.sum(F.col("popularity") * F.col(name)) for name in _LOADING_COLUMNS)
    ).first()
    components = zip(_LOADING_COLUMNS, means, _HOUSEHOLD_FACTOR_COLUMNS)
    return (
        skew_safe_left_join(
            history,
            model_df,
            ["commodity_desc"],
            weight="popularity",
            spread="household_key",
        )
        .groupBy(*HOUSEHOLD_KEYS)
        .agg(
            *(
                (F.sum(loading) - mean).alias(factor)
                for loading, mean, factor in components
            )
        )
    )


def _orthonormalize_loadings(model_df: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return the model with orthonormal loadings, and the input loadings' singular values."""
    gram_sql = ", ".join(
        f"sum({a} * {b})" for a in _LOADING_COLUMNS for b in _LOADING_COLUMNS
    )
    gram = np.nan_to_num(
        np.array(model_df.selectExpr(f"array({gram_sql})").first()[0], float)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram.reshape(NUM_COMPONENTS, NUM_COMPONENTS)
    )
    # With few commodities or households, some components are only rounding error; zero them out.
    singular_values = np.sqrt(
        np.where(eigenvalues > 1e-12 * max(eigenvalues[-1], 1), eigenvalues, 0)
    )
    transform = np.divide(
        eigenvectors,
        singular_values,
        out=np.zeros_like(eigenvectors),
        where=singular_values > 0,
    )
    orthonormal_loadings = {
        name: F.expr(
            " + ".join(
                f"{weight!r}D * {loading}"
                for weight, loading in zip(weights, _LOADING_COLUMNS)
            )
        )
        for name, weights in zip(_LOADING_COLUMNS, transform.T.tolist())
    }
    return model_df.withColumns(orthonormal_loadings), singular_values


def new_commodity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's top ten new commodities as of 30 days ago, with purchase labels."""
    raw = RawTables(spark, data_dir)
    return recommend(raw.lines, raw.products, add_days(raw.latest_day, -HORIZON_DAYS))
