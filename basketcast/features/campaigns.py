"""Household exposure to past and upcoming marketing campaigns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.day_bits import day_count_sql, day_bitmap_sql
from basketcast.functions.days import day_between, days_before
from basketcast.functions.literals import named
from basketcast.operators.campaigns import (
    get_campaign_periods,
    get_distinct_enrolments,
    overlaps_period,
)
from basketcast.operators.pairs import HOUSEHOLD_KEYS, filter_household_lines
from basketcast.operators.windows import WINDOWS, next_days
from basketcast.sources.raw import RawTables

_WINDOW = WINDOWS["90d"]
_COUNT_COLUMNS = [
    "campaigns_started",
    "campaigns_90d",
    "campaigns_next_30d",
    "campaign_days_90d",
]


def compute_campaign_exposure(
    lines: DataFrame, campaigns: DataFrame, campaign_households: DataFrame, as_of: date
) -> DataFrame:
    """Compute campaign exposure and in-campaign basket counts for each household with purchases."""
    bitmap_exprs = day_bitmap_sql(*_WINDOW.bounds(as_of))
    campaign_bitmap = {f"covered_{i}": sql for i, sql in enumerate(bitmap_exprs)}
    purchase_bitmap = {f"shopped_{i}": sql for i, sql in enumerate(bitmap_exprs)}
    exposure = _aggregate_household_exposure(
        campaigns, campaign_households, as_of, campaign_bitmap
    )

    # Pre-aggregate baskets by day bitmap so that high-volume households add few rows to the join.
    recent_basket_id = F.when(
        day_between(lines, *_WINDOW.bounds(as_of)), F.col("basket_id")
    )
    basket_counts = (
        filter_household_lines(lines)
        .groupBy(*HOUSEHOLD_KEYS, recent_basket_id.alias("basket_id"))
        .agg(*named(**purchase_bitmap))
        .groupBy(*HOUSEHOLD_KEYS, *purchase_bitmap)
        .agg(F.count("basket_id").alias("baskets"))
    )
    in_campaign = " OR ".join(
        f"({left} & {right}) != 0"
        for left, right in zip(purchase_bitmap, campaign_bitmap)
    )
    return (
        basket_counts.join(exposure, HOUSEHOLD_KEYS, "left")
        .groupBy(*HOUSEHOLD_KEYS)
        .agg(
            *named(
                **{column: f"coalesce(max({column}), 0)" for column in _COUNT_COLUMNS}
            ),
            *named(baskets_in_campaign_90d=f"sum(IF({in_campaign}, baskets, 0))"),
            days_before(as_of, F.max("latest_start")).alias(
                "days_since_campaign_start"
            ),
        )
    )


def _aggregate_household_exposure(
    campaigns: DataFrame,
    campaign_households: DataFrame,
    as_of: date,
    campaign_bitmap: dict[str, str],
) -> DataFrame:
    """Aggregate campaign counts and a bitmap of campaign days for each enrolled household."""
    start_date, end_date = _WINDOW.bounds(as_of)
    window_days = F.sequence(F.lit(start_date), F.lit(end_date))
    active_days = F.filter(
        window_days, lambda day: day.between(F.col("start_day"), F.col("end_day"))
    )
    periods = (
        get_campaign_periods(campaigns)
        .withColumn("day", F.explode_outer(active_days))
        .groupBy("campaign", "start_day", "end_day")
        .agg(*named(**campaign_bitmap))
    )
    has_started = F.col("start_day") <= as_of
    return (
        get_distinct_enrolments(campaign_households)
        .join(periods, "campaign")
        .groupBy(*HOUSEHOLD_KEYS)
        .agg(
            F.count_if(has_started).alias("campaigns_started"),
            F.count_if(overlaps_period(start_date, end_date)).alias("campaigns_90d"),
            F.count_if(overlaps_period(*next_days().bounds(as_of))).alias(
                "campaigns_next_30d"
            ),
            F.max(F.when(has_started, F.col("start_day"))).alias("latest_start"),
            *(F.bit_or(column).alias(column) for column in campaign_bitmap),
        )
        .withColumn("campaign_days_90d", F.expr(day_count_sql(list(campaign_bitmap))))
    )


def campaign_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household campaign exposure to date, in the last 90 days and in the next 30."""
    raw = RawTables(spark, data_dir)
    campaigns = raw.dated("campaign_desc")
    campaign_households = raw.read("campaign_table")
    return compute_campaign_exposure(
        raw.lines, campaigns, campaign_households, raw.latest_day
    )
