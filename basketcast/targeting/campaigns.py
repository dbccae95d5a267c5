"""Campaign response metrics for targeted households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import filter_date_range
from basketcast.functions.literals import named
from basketcast.functions.money import cents_sql, from_cents
from basketcast.operators.campaigns import get_campaign_periods, get_distinct_enrolments
from basketcast.operators.pairs import HOUSEHOLD_KEYS, filter_household_lines
from basketcast.sources.raw import RawTables

_ENROLMENT_KEYS = [*HOUSEHOLD_KEYS, "campaign"]
_AMOUNTS = ("paid_during", "paid_before", "covered_paid_during", "covered_paid_before")

_PRE_PERIOD_START_SQL = "date_sub(start_day, datediff(end_day, start_day) + 1)"
_IN_CAMPAIGN_SQL = "day BETWEEN start_day AND end_day"
_IN_PRE_PERIOD_SQL = f"day < start_day AND day >= {_PRE_PERIOD_START_SQL}"


def measure_response(
    lines: DataFrame,
    campaigns: DataFrame,
    campaign_households: DataFrame,
    coupons: DataFrame,
    redemptions: DataFrame,
) -> DataFrame:
    """Compute redemption metrics and enrolled households' spend for each campaign.

    Spend is reported for the campaign period and for a pre-period of equal length. The ``covered_``
    amounts include only products that the campaign has coupons for. Lines are pre-aggregated before
    joining to enrolments, so a high-volume household cannot skew those joins.
    """
    periods = get_campaign_periods(campaigns)
    enrolments = get_distinct_enrolments(campaign_households)
    lines_in_range = filter_date_range(
        lines,
        *periods.selectExpr(f"min({_PRE_PERIOD_START_SQL})", "max(end_day)").first(),
    )
    purchases = filter_household_lines(lines_in_range).withColumn(
        "cents", F.expr(cents_sql("amount_paid"))
    )

    def build_spend_aggs(prefix: str) -> list:
        conditions = {
            f"{prefix}_during": _IN_CAMPAIGN_SQL,
            f"{prefix}_before": _IN_PRE_PERIOD_SQL,
        }
        return named(
            **{name: f"sum(IF({sql}, cents, 0))" for name, sql in conditions.items()}
        )

    total_spend = (
        purchases.groupBy(*HOUSEHOLD_KEYS, "day")
        .agg(F.sum("cents").alias("cents"))
        .join(enrolments.join(periods, "campaign"), HOUSEHOLD_KEYS)
        .groupBy("campaign")
        .agg(*build_spend_aggs("paid"))
    )
    covered_products = (
        coupons.select("campaign", "product_id").distinct().join(periods, "campaign")
    )
    covered_spend = (
        purchases.join(covered_products, "product_id")
        .filter(f"({_IN_CAMPAIGN_SQL}) OR ({_IN_PRE_PERIOD_SQL})")
        .groupBy(*_ENROLMENT_KEYS)
        .agg(*build_spend_aggs("covered_paid"))
    )
    redemption_counts = (
        redemptions.join(periods, "campaign")
        .filter(_IN_CAMPAIGN_SQL)
        .groupBy(*_ENROLMENT_KEYS)
        .count()
    )
    response = (
        enrolments.join(covered_spend, _ENROLMENT_KEYS, "left")
        .join(redemption_counts, _ENROLMENT_KEYS, "left")
        .groupBy("campaign")
        .agg(
            F.count("*").alias("enrolled"),
            F.count("count").alias("redeemers"),
            *(
                F.sum(amount).alias(amount)
                for amount in _AMOUNTS
                if amount in covered_spend.columns
            ),
        )
    )
    return (
        campaigns.join(response, "campaign", "left")
        .join(total_spend, "campaign", "left")
        .select(
            "campaign",
            *named(
                enrolled="coalesce(enrolled, 0)",
                redeemers="coalesce(redeemers, 0)",
                redemption_rate="redeemers / enrolled",
            ),
            *(from_cents(amount).alias(amount) for amount in _AMOUNTS),
        )
    )


def campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's redemption metrics and household spend during and before it."""
    raw = RawTables(spark, data_dir)
    return measure_response(
        raw.lines,
        raw.dated("campaign_desc"),
        raw.read("campaign_table"),
        raw.read("coupon"),
        raw.dated("coupon_redempt"),
    )
