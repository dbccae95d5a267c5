"""Measure the effect of demographic, campaign and coupon features on a purchase model."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.concurrency import side_by_side
from basketcast.features.coupons import (
    count_upcoming_coupons,
    map_coupons_to_commodities,
    aggregate_recent_redemptions,
)
from basketcast.features.demographics import with_demographics
from basketcast.functions.days import add_days
from basketcast.labels.purchases import LABEL
from basketcast.models.classifier import Classifier, Recipe, measure_groups
from basketcast.models.inputs import INPUTS, periods_ending
from basketcast.models.purchase import (
    TRAINING_PERIODS,
    fit_as_of,
    recent_examples,
    rows_on,
)
from basketcast.models.registry import ModelRegistry, Trial
from basketcast.operators.campaigns import (
    get_campaign_periods,
    get_distinct_enrolments,
    overlaps_period,
)
from basketcast.operators.pairs import HOUSEHOLD_KEYS, PAIR_KEYS
from basketcast.operators.windows import HORIZON_DAYS, WINDOWS, next_days
from basketcast.sources.raw import RawTables
from basketcast.sources.schemas import HOUSEHOLD_ATTRIBUTES
from basketcast.sources.scratch import materialize, materialize_in_small_tasks
from basketcast.sources.warehouse import Warehouse

BASE_MODEL = "purchase_base"
ENRICHED_MODEL = "purchase_enriched"

_MARKETING_FEATURES = (
    "campaigns_90d",
    "campaigns_next_30d",
    "coupons_next_30d",
    "redemptions_90d",
)

# The L1 penalty drops uninformative features.
_BASE_RECIPE = Recipe(
    INPUTS, "logistic", {"regParam": 1e-3, "elasticNetParam": 0.5, "tol": 1e-4}
)
RECIPES = {
    BASE_MODEL: _BASE_RECIPE,
    ENRICHED_MODEL: replace(
        _BASE_RECIPE,
        features=INPUTS + _MARKETING_FEATURES,
        categories=HOUSEHOLD_ATTRIBUTES,
    ),
}


def build_enriched_examples(
    raw: RawTables, last_as_of: date, num_periods: int
) -> DataFrame:
    """Build purchase examples with demographics and point-in-time campaign and coupon features.

    Campaigns and enrolments are known in advance; redemptions count only up to each as-of date.
    """
    campaigns = raw.dated("campaign_desc")
    enrolments = raw.read("campaign_table")
    offers = materialize(map_coupons_to_commodities(raw.read("coupon"), raw.products))
    redemptions = raw.dated("coupon_redempt")

    def count_campaign_exposures(as_of: date) -> DataFrame:
        counts = (
            F.count_if(overlaps_period(*window.bounds(as_of))).alias(
                f"campaigns_{window.name}"
            )
            for window in (WINDOWS["90d"], next_days())
        )
        enrolment_periods = get_distinct_enrolments(enrolments).join(
            get_campaign_periods(campaigns), "campaign"
        )
        return enrolment_periods.groupBy(*HOUSEHOLD_KEYS).agg(*counts)

    feature_builders = (
        (HOUSEHOLD_KEYS, count_campaign_exposures),
        (
            PAIR_KEYS,
            lambda as_of: count_upcoming_coupons(offers, campaigns, enrolments, as_of),
        ),
        (
            PAIR_KEYS,
            lambda as_of: aggregate_recent_redemptions(offers, redemptions, as_of),
        ),
    )
    as_of_dates = periods_ending(last_as_of, num_periods).dates
    examples = recent_examples(raw, last_as_of, num_periods)
    for join_keys, build_features in feature_builders:
        snapshots = (
            build_features(day).withColumn("as_of", F.lit(day)) for day in as_of_dates
        )
        examples = examples.join(
            reduce(DataFrame.unionByName, snapshots), ["as_of", *join_keys], "left"
        )
    return with_demographics(
        examples.fillna(0, _MARKETING_FEATURES), raw.read("hh_demographic")
    )


def enriched_purchase_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Evaluate a purchase model with demographic and campaign features against a baseline."""
    raw = RawTables(spark, data_dir)
    registry = ModelRegistry(warehouse or Warehouse.temporary(spark))
    as_of = add_days(raw.latest_day, -HORIZON_DAYS)
    examples = materialize_in_small_tasks(
        build_enriched_examples(raw, as_of, training_periods + 1)
    )

    def train_and_save(model_name: str) -> Classifier:
        model = fit_as_of(examples, as_of, training_periods, RECIPES[model_name])
        registry.save(model_name, model, as_of)
        return model

    base_model, enriched_model = side_by_side(spark, train_and_save, RECIPES)
    base_scored = base_model.score(rows_on(examples, as_of)).withColumnRenamed(
        "score", "base_score"
    )
    score_cols = ["base_score", "score"]
    scored = enriched_model.score(base_scored).selectExpr(
        *PAIR_KEYS,
        "has_demographics",
        "campaigns_next_30d > 0 AS in_campaign",
        LABEL,
        *score_cols,
    )
    metrics = measure_groups(
        scored.unpivot(LABEL, score_cols, "model", "score"), "model", score_cols
    )
    trials = [Trial(as_of, *result) for result in zip(RECIPES.values(), metrics)]
    registry.record(ENRICHED_MODEL, trials)
    return scored
