"""Predict which enrolled households will redeem a campaign's coupons in its first 30 days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.features.demographics import UNKNOWN, with_demographics
from basketcast.functions.days import add_days
from basketcast.functions.literals import named
from basketcast.functions.money import cents_sql
from basketcast.models.classifier import Recipe, measure
from basketcast.models.registry import ModelRegistry, Trial
from basketcast.operators.campaigns import get_distinct_enrolments
from basketcast.operators.pairs import HOUSEHOLD_KEYS, filter_household_lines
from basketcast.sources.raw import RawTables
from basketcast.sources.scratch import materialize
from basketcast.sources.warehouse import Warehouse

RESPONSE_MODEL = "coupon_response"

# Length of the response window in days, including the campaign start date.
RESPONSE_DAYS = 30

# Campaigns starting within this many days of the end of the data form the holdout test set.
TEST_DAYS = 180

# Pre-campaign behavioural features; ``age`` is the days from the activity to the campaign start.
_BEHAVIOUR_FEATURES_SQL = {
    "line_items_30d": "sum(IF(age BETWEEN 1 AND 30, lines, 0))",
    "line_items_90d": "sum(IF(age BETWEEN 1 AND 90, lines, 0))",
    "line_items_180d": "sum(IF(age BETWEEN 1 AND 180, lines, 0))",
    "days_90d": "count_if(age BETWEEN 1 AND 90 AND lines > 0)",
    "amount_paid_90d": "sum(IF(age BETWEEN 1 AND 90, cents, 0)) / 100",
    "coupon_lines_180d": "sum(IF(age BETWEEN 1 AND 180, coupon_lines, 0))",
    "redemptions_180d": "sum(IF(age BETWEEN 1 AND 180, redemptions, 0))",
}

RECIPE = Recipe(
    features=tuple(_BEHAVIOUR_FEATURES_SQL),
    # The L1 penalty drops uninformative demographic categories.
    settings={"regParam": 0.02, "elasticNetParam": 0.5, "tol": 1e-4},
    categories=(
        "campaign_kind",
        "age_desc",
        "income_desc",
        "hh_comp_desc",
        "homeowner_desc",
    ),
    label="redeemed",
)


def build_response_examples(
    line_items: DataFrame,
    demographics: DataFrame,
    campaigns: DataFrame,
    campaign_households: DataFrame,
    redemptions: DataFrame,
    data_ends: date,
) -> DataFrame:
    """Build one example per enrolment with a complete response window, using pre-campaign features.

    Activity is pre-aggregated by household and day, so the number of days bounds the join fan-out.
    """
    eligible_campaigns = campaigns.filter(
        F.col("start_day") <= add_days(data_ends, 1 - RESPONSE_DAYS)
    ).selectExpr(
        "campaign",
        "start_day",
        f"coalesce(lower(trim(description)), '{UNKNOWN}') AS campaign_kind",
    )
    daily_purchases = filter_household_lines(line_items).groupBy(*HOUSEHOLD_KEYS, "day")
    daily_redemptions = filter_household_lines(redemptions).groupBy(
        *HOUSEHOLD_KEYS, "day", "campaign"
    )
    activity = daily_purchases.agg(
        *named(
            lines="count(*)",
            cents=f"sum({cents_sql('amount_paid')})",
            coupon_lines="count_if(campaign_coupon_discount > 0 OR manuf_coupon_discount > 0)",
        )
    ).unionByName(
        daily_redemptions.agg(*named(redemptions="count(*)")).withColumnRenamed(
            "campaign", "redeemed_in"
        ),
        allowMissingColumns=True,
    )
    response_condition = (
        f"redeemed_in = campaign AND age BETWEEN {1 - RESPONSE_DAYS} AND 0"
    )
    examples = (
        get_distinct_enrolments(campaign_households)
        .join(eligible_campaigns, "campaign")
        .join(activity, HOUSEHOLD_KEYS, "left")
        .withColumn("age", F.datediff("start_day", "day"))
        .groupBy(*HOUSEHOLD_KEYS, *eligible_campaigns.columns)
        .agg(
            *named(
                **_BEHAVIOUR_FEATURES_SQL,
                redeemed=f"max(IF({response_condition}, 1, 0))",
            )
        )
    )
    return with_demographics(examples, demographics)


def coupon_response_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and save a response model on older campaigns, and score those of the last 180 days."""
    raw = RawTables(spark, data_dir)
    examples = materialize(
        build_response_examples(
            raw.lines,
            raw.read("hh_demographic"),
            raw.dated("campaign_desc"),
            raw.read("campaign_table"),
            raw.dated("coupon_redempt"),
            raw.latest_day,
        )
    )
    cutoff = add_days(raw.latest_day, -TEST_DAYS)
    model = RECIPE.fit(
        examples.filter(F.col("start_day") <= add_days(cutoff, 1 - RESPONSE_DAYS))
    )
    scored = model.score(examples.filter(F.col("start_day") > cutoff))
    registry = ModelRegistry(warehouse or Warehouse.temporary(spark))
    registry.save(RESPONSE_MODEL, model, cutoff)
    registry.record(
        RESPONSE_MODEL, [Trial(cutoff, RECIPE, measure(scored, RECIPE.label))]
    )
    return scored.select(*HOUSEHOLD_KEYS, "campaign", RECIPE.label, "score")
