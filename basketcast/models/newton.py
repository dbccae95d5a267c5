"""Fit many regularised logistic regressions at once using Newton's method.

MLlib fits one model per job, and fitting each model inside a task would send all rows of the
largest commodity to one task. Here each iteration is a single aggregation over all rows that
computes every model's gradient and Hessian, a few dozen values per model. Convergence to full
precision takes about six iterations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.literals import named, create_literal_df
from basketcast.labels.purchases import LABEL

# Maps each model name to its intercept followed by its weights.
Coefficients = Mapping[str, np.ndarray]

_MAX_ITERATIONS = 50

# Maximum coefficient change per iteration; a full Newton step can overshoot far from the optimum.
_MAX_STEP_SIZE = 3.0

# Broadcast the coefficients for up to this many models (a few megabytes).
_MAX_BROADCAST_MODELS = 50_000


def fit_logistic(
    examples: DataFrame,
    group_col: str,
    terms: Sequence[str],
    priors: Coefficients,
    strength: float,
    tolerance: float = 1e-6,
) -> Coefficients:
    """Fit one model per key in ``priors``, on the examples whose ``group_col`` matches that key.

    Args:
        examples: Materialized training rows, since every iteration reads them. Each model needs
            examples of both classes.
        terms: The features, as SQL expressions.
        priors: Each model's initial coefficients, which its weights are also shrunk towards.
        strength: L2 regularisation strength. The penalty added to the summed log loss is
            ``strength / 2 * ||weights - prior||^2``. Intercepts are not penalised.
        tolerance: Stop at the first iteration in which no coefficient changes by more than this.
    """
    penalty = np.diag([0.0] + [strength] * len(terms))
    upper_indices = np.triu_indices(len(terms) + 1)
    models = dict(priors)
    for _ in range(_MAX_ITERATIONS):
        largest_step = 0.0
        for name, loss_gradient, hessian_upper in _compute_gradient_and_hessian(
            examples, group_col, terms, models
        ).collect():
            hessian = np.zeros_like(penalty)
            hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
            gradient = np.array(loss_gradient) + penalty @ (models[name] - priors[name])
            step = np.linalg.solve(hessian + penalty, gradient)
            step_size = np.abs(step).max()
            models[name] = models[name] - step / max(1.0, step_size / _MAX_STEP_SIZE)
            largest_step = max(largest_step, step_size)
        if largest_step <= tolerance:
            return models
    raise ArithmeticError(f"the fit has not converged after {_MAX_ITERATIONS} steps")


def create_coefficients_df(
    spark: SparkSession, group_col: str, models: Coefficients
) -> DataFrame:
    """Return one row per model with its name in ``group_col``, ``intercept`` and ``weights``."""
    rows = [
        (name, float(coefs[0]), coefs[1:].tolist()) for name, coefs in models.items()
    ]
    return create_literal_df(
        spark,
        rows,
        **{group_col: "string"},
        intercept="double",
        weights="array<double>",
    )


def with_coefficients(
    df: DataFrame, group_col: str, models: Coefficients, how: str
) -> DataFrame:
    """Join rows to their coefficients. With few models, broadcast to avoid a skewed shuffle."""
    coefficients_df = create_coefficients_df(df.sparkSession, group_col, models)
    if len(models) <= _MAX_BROADCAST_MODELS:
        coefficients_df = F.broadcast(coefficients_df)
    return df.join(coefficients_df, group_col, how)


def probability(terms: Sequence[str]) -> Column:
    """Return the predicted probability, using each row's ``intercept`` and ``weights`` columns."""
    dot_product_sql = " + ".join(
        f"get(weights, {i}) * {term}" for i, term in enumerate(terms)
    )
    return F.expr(f"1 / (1 + exp(-(intercept + {dot_product_sql})))")


def _compute_gradient_and_hessian(
    examples: DataFrame, group_col: str, terms: Sequence[str], models: Coefficients
) -> DataFrame:
    """Compute the gradient and the Hessian's upper triangle for each model's summed log loss."""
    x_cols = [f"x{i}" for i in range(len(terms) + 1)]
    gradient_exprs = [f"sum((p - {LABEL}) * {x})" for x in x_cols]
    hessian_exprs = [
        f"sum(p * (1 - p) * {x_cols[i]} * {x_cols[j]})"
        for i, j in zip(*np.triu_indices(len(x_cols)))
    ]
    features_df = examples.selectExpr(
        group_col, LABEL, *(f"{term} AS {x}" for term, x in zip(["1D", *terms], x_cols))
    )
    return (
        with_coefficients(features_df, group_col, models, "inner")
        .withColumn("p", probability(x_cols[1:]))
        .groupBy(group_col)
        .agg(
            *named(
                slopes=f"array({', '.join(gradient_exprs)})",
                bends=f"array({', '.join(hessian_exprs)})",
            )
        )
    )
