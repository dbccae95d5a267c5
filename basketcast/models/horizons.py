"""Purchase models for prediction horizons shorter and longer than 30 days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.concurrency import side_by_side
from basketcast.functions.days import add_days
from basketcast.labels.purchases import HORIZONS, LABEL
from basketcast.models.classifier import Classifier, Recipe, measure_groups
from basketcast.models.inputs import INPUTS, purchase_examples
from basketcast.models.purchase import PURCHASE_MODEL, RECIPE, TRAINING_PERIODS, rows_on
from basketcast.models.registry import ModelRegistry, Trial
from basketcast.operators.pairs import PAIR_KEYS
from basketcast.operators.windows import SnapshotDays
from basketcast.sources.raw import RawTables
from basketcast.sources.scratch import materialize
from basketcast.sources.warehouse import Warehouse


def get_horizon_model_name(days: int) -> str:
    """Return the registry name of the model for the given horizon."""
    return f"{PURCHASE_MODEL}_{days}d"


def scores_by_horizon(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    horizons: Sequence[int] = HORIZONS,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Train, save and evaluate a purchase model for each prediction horizon.

    All models are evaluated on the latest snapshot date that the longest horizon allows, and
    trained on snapshots whose longest label window had closed by then. A purchase within one
    horizon also falls within any longer one, so scores are made monotonic by taking the
    cumulative maximum across horizons.
    """
    raw = RawTables(spark, data_dir)
    registry = ModelRegistry(warehouse or Warehouse.temporary(spark))
    horizons = sorted(set(horizons))
    horizon_by_label = {f"{LABEL}_{days}d": days for days in horizons}
    as_of = add_days(raw.latest_day, -horizons[-1])
    snapshots = SnapshotDays(as_of, training_periods + 1, horizons[-1])
    examples = purchase_examples(
        raw.lines, raw.products, snapshots, raw.latest_day, horizon_by_label
    )
    examples = materialize(examples)

    def train_model(label: str) -> Classifier:
        recipe = Recipe(INPUTS, "logistic", RECIPE.settings, label=label)
        model = recipe.fit(examples.filter(F.col("as_of") < as_of))
        registry.save(get_horizon_model_name(horizon_by_label[label]), model, as_of)
        return model

    models = side_by_side(spark, train_model, horizon_by_label)
    scores = F.array(*(model.probability(model.log_odds(INPUTS)) for model in models))
    scored_df = (
        rows_on(examples, as_of)
        .withColumn("scores", scores)
        .select(
            *PAIR_KEYS,
            "scores",
            F.posexplode(F.array(*horizon_by_label)).alias("place", LABEL),
        )
        .select(
            *PAIR_KEYS,
            F.lit(horizons)[F.col("place")].alias("horizon_days"),
            LABEL,
            F.expr("array_max(slice(scores, 1, place + 1)) AS score"),
        )
    )
    horizon_metrics = measure_groups(scored_df, "horizon_days", horizons)
    trials = [
        Trial(as_of, model.recipe, metrics)
        for model, metrics in zip(models, horizon_metrics)
    ]
    registry.record(f"{PURCHASE_MODEL}_by_horizon", trials)
    return scored_df
