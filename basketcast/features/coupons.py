"""Upcoming coupons and recent redemptions per household-commodity pair."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import days_before, filter_date_range
from basketcast.operators.campaigns import (
    OFFER_KEYS,
    get_campaign_periods,
    overlaps_period,
)
from basketcast.operators.pairs import (
    HOUSEHOLD_KEYS,
    PAIR_KEYS,
    filter_household_lines,
    with_commodity,
)
from basketcast.operators.windows import WINDOWS, next_days
from basketcast.session import get_task_count
from basketcast.sources.raw import RawTables


def map_coupons_to_commodities(coupons: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct (coupon, campaign, commodity) combinations."""
    return (
        with_commodity(coupons, products)
        .select(*OFFER_KEYS, "commodity_desc")
        .dropna()
        .distinct()
    )


def count_upcoming_coupons(
    offers: DataFrame, campaigns: DataFrame, campaign_households: DataFrame, as_of: date
) -> DataFrame:
    """Count distinct coupons per pair across the household's campaigns in the next 30 days.

    Households in the same campaigns receive the same coupons, so coupons are counted once per
    campaign set rather than per household. Set size is bounded by the number of upcoming campaigns.
    There are few distinct sets, so the join is salted to avoid skew: households are hashed into
    salt buckets and the counts are replicated to every bucket.
    """
    upcoming_campaigns = get_campaign_periods(campaigns).filter(
        overlaps_period(*next_days().bounds(as_of))
    )
    num_salt_buckets = get_task_count(offers.sparkSession)
    households = (
        filter_household_lines(campaign_households)
        .join(upcoming_campaigns, "campaign", "left_semi")
        .groupBy(*HOUSEHOLD_KEYS)
        .agg(F.sort_array(F.collect_set("campaign")).alias("mix"))
        .withColumn("lane", F.pmod(F.hash(*HOUSEHOLD_KEYS), F.lit(num_salt_buckets)))
    )
    coupon_counts = (
        households.select("mix", F.explode("mix").alias("campaign"))
        .distinct()
        .join(offers, "campaign")
        .groupBy("mix", "commodity_desc")
        .agg(F.count_distinct("coupon_upc").alias("coupons_next_30d"))
        .selectExpr("*", f"explode(sequence(0, {num_salt_buckets - 1})) AS lane")
    )
    return households.join(coupon_counts, ["mix", "lane"]).drop("mix", "lane")


def aggregate_recent_redemptions(
    offers: DataFrame, redemptions: DataFrame, as_of: date
) -> DataFrame:
    """Count each pair's distinct redemptions in the last 90 days and the days since the latest."""
    return (
        filter_date_range(
            filter_household_lines(redemptions), *WINDOWS["90d"].bounds(as_of)
        )
        .select(*HOUSEHOLD_KEYS, "day", *OFFER_KEYS)
        .distinct()
        .join(offers, OFFER_KEYS)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("redemptions_90d"),
            days_before(as_of, F.max("day")).alias("days_since_redemption"),
        )
    )


def coupon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upcoming and redeemed coupons for each household-commodity pair that has either."""
    raw = RawTables(spark, data_dir)
    offers = map_coupons_to_commodities(raw.read("coupon"), raw.products)
    campaigns = raw.dated("campaign_desc")
    campaign_households = raw.read("campaign_table")
    upcoming = count_upcoming_coupons(
        offers, campaigns, campaign_households, raw.latest_day
    )
    redeemed = aggregate_recent_redemptions(
        offers, raw.dated("coupon_redempt"), raw.latest_day
    )
    return upcoming.join(redeemed, PAIR_KEYS, "full").fillna(
        0, ["coupons_next_30d", "redemptions_90d"]
    )
