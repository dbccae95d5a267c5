"""Interpretable logistic purchase models, either pooled or fitted per commodity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import add_days
from basketcast.functions.literals import named
from basketcast.labels.purchases import LABEL
from basketcast.models.inputs import periods_ending, purchase_examples
from basketcast.models.newton import (
    Coefficients,
    create_coefficients_df,
    fit_logistic,
    probability,
    with_coefficients,
)
from basketcast.operators.pairs import PAIR_KEYS
from basketcast.operators.windows import HORIZON_DAYS
from basketcast.sources.raw import RawTables
from basketcast.sources.scratch import materialize
from basketcast.sources.warehouse import Warehouse

LOGISTIC_TABLE = "logistic_purchase_model"
COMMODITY_MODEL_TABLE = "commodity_models"

_POOLED_INPUTS = (
    "days_cmd_30d",
    "days_cmd_60d",
    "days_cmd_90d",
    "days_cmd_1yr",
    "days_90d",
)
_COMMODITY_INPUTS = (
    "days_cmd_90d",
    "days_cmd_360d",
    "days_30d",
    "days_90d",
    "days_360d",
)

POOLED_TERMS = [f"log1p({name})" for name in _POOLED_INPUTS]
COMMODITY_TERMS = [f"log1p({name})" for name in _COMMODITY_INPUTS]

# L2 penalty: a pooled model minimises mean log loss + RIDGE_PENALTY * sum(weights ** 2).
RIDGE_PENALTY = 0.0005

# Minimum number of examples per class required to fit a commodity-specific model.
MIN_EXAMPLES = 20

# Strength of shrinkage towards the pooled weights, which stabilises low-volume commodities.
_PRIOR_STRENGTH = 20.0

# Name and constant value of the grouping column that assigns all examples to a single model.
_POOLED_MODEL_KEY = "pool"


def fit_pooled(
    examples: DataFrame, terms: Sequence[str], tolerance: float = 1e-6
) -> Coefficients:
    """Fit one model on all examples. Empty input gives no model; a single class, a constant one."""
    count, positives = examples.agg(F.count("*"), F.sum(LABEL)).first()
    initial_coefs = np.zeros(len(terms) + 1)
    if count == 0:
        return {}
    if positives in (0, count):
        initial_coefs[0] = np.inf if positives else -np.inf
        return {_POOLED_MODEL_KEY: initial_coefs}
    return fit_logistic(
        examples,
        _POOLED_MODEL_KEY,
        terms,
        {_POOLED_MODEL_KEY: initial_coefs},
        2 * RIDGE_PENALTY * count,
        tolerance,
    )


def fit_per_commodity(examples: DataFrame) -> DataFrame:
    """Return each commodity's purchase ``rate`` and, given enough examples, its fitted model."""
    rates = materialize(
        examples.groupBy("commodity_desc").agg(
            *named(
                rate=f"avg({LABEL})",
                has_model=f"least(sum({LABEL}), sum(1 - {LABEL})) >= {MIN_EXAMPLES}",
            )
        )
    )
    models: Coefficients = {}
    if commodities := [
        row.commodity_desc for row in rates.filter("has_model").collect()
    ]:
        priors = dict.fromkeys(
            commodities,
            fit_pooled(examples, COMMODITY_TERMS, tolerance=0.05)[_POOLED_MODEL_KEY],
        )
        models = fit_logistic(
            examples,
            "commodity_desc",
            COMMODITY_TERMS,
            priors,
            _PRIOR_STRENGTH,
            tolerance=0.01,
        )
    coefficients_df = create_coefficients_df(
        examples.sparkSession, "commodity_desc", models
    )
    models_df = coefficients_df.withColumn("terms", F.lit(COMMODITY_TERMS))
    return rates.join(models_df, "commodity_desc", "left")


def score_per_commodity(features_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add ``has_model`` and the model's ``score``, falling back to the purchase rate, then 0."""
    score = F.coalesce(probability(COMMODITY_TERMS), "rate", F.lit(0.0))
    joined_df = features_df.join(models_df, "commodity_desc", "left").fillna(
        False, ["has_model"]
    )
    return joined_df.select(*features_df.columns, "has_model", score.alias("score"))


def load_commodity_model(warehouse: Warehouse, commodity: str) -> Row:
    """Load a commodity's saved ``rate``, ``intercept``, ``weights`` and ``terms``."""
    models_df = warehouse.read(COMMODITY_MODEL_TABLE)
    model = models_df.filter(F.col("commodity_desc") == commodity).first()
    if model is None:
        raise LookupError(f"commodity {commodity!r} had no training examples")
    return model


def _build_training_and_scoring_sets(
    raw: RawTables, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return the examples whose label window closed on ``as_of``, and that day's scoring rows."""
    examples = purchase_examples(
        raw.lines, raw.products, periods_ending(as_of, 2), raw.latest_day
    )
    feature_cols = dict.fromkeys(_POOLED_INPUTS + _COMMODITY_INPUTS)
    examples = materialize(
        examples.select(
            "as_of",
            *PAIR_KEYS,
            LABEL,
            *feature_cols,
            F.lit(_POOLED_MODEL_KEY).alias(_POOLED_MODEL_KEY),
        )
    )
    return examples.filter(F.col("as_of") < as_of), examples.filter(
        F.col("as_of") == as_of
    )


def logistic_purchase_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a five-feature logistic model to convergence, save it, and score the next 30 days."""
    raw = RawTables(spark, data_dir)
    training_df, scoring_df = _build_training_and_scoring_sets(raw, raw.latest_day)
    model = fit_pooled(training_df, POOLED_TERMS)
    model_df = create_coefficients_df(spark, _POOLED_MODEL_KEY, model).withColumn(
        "terms", F.lit(POOLED_TERMS)
    )
    (warehouse or Warehouse.temporary(spark)).replace(
        LOGISTIC_TABLE, model_df.drop(_POOLED_MODEL_KEY)
    )
    joined_df = with_coefficients(scoring_df, _POOLED_MODEL_KEY, model, "left")
    return joined_df.select(*PAIR_KEYS, probability(POOLED_TERMS).alias("probability"))


def commodity_models(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and save a model per commodity as of 30 days ago, and score the holdout period."""
    raw = RawTables(spark, data_dir)
    training_df, scoring_df = _build_training_and_scoring_sets(
        raw, add_days(raw.latest_day, -HORIZON_DAYS)
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    models_df = warehouse.replace(COMMODITY_MODEL_TABLE, fit_per_commodity(training_df))
    return score_per_commodity(scoring_df, models_df).select(
        *PAIR_KEYS, "has_model", LABEL, "score"
    )
