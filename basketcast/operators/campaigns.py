"""Campaign periods, enrolments and coupons, with nulls and duplicates removed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies a coupon within a campaign.
OFFER_KEYS = ["coupon_upc", "campaign"]


def get_campaign_periods(campaigns: DataFrame) -> DataFrame:
    """Return campaigns that cover at least one day, with their ``start_day`` and ``end_day``."""
    return campaigns.filter("start_day <= end_day").select(
        "campaign", "start_day", "end_day"
    )


def overlaps_period(start_date: date, end_date: date) -> Column:
    """Return a predicate for campaigns that overlap the given inclusive date range."""
    return (F.col("start_day") <= end_date) & (F.col("end_day") >= start_date)


def get_distinct_enrolments(campaign_households: DataFrame) -> DataFrame:
    """Return the distinct, non-null (household, campaign) pairs."""
    return campaign_households.select("household_key", "campaign").dropna().distinct()


def get_distinct_coupon_products(coupons: DataFrame) -> DataFrame:
    """Return the distinct, non-null (coupon, campaign, product) combinations."""
    return coupons.select(*OFFER_KEYS, "product_id").dropna().distinct()
