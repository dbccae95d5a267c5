"""Purchase rates per commodity, which determine which commodities can be modelled."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import filter_date_range, add_days
from basketcast.functions.literals import named
from basketcast.operators.pairs import (
    HOUSEHOLD_KEYS,
    PAIR_KEYS,
    get_distinct_commodities,
    filter_household_lines,
    pair_lines,
)
from basketcast.operators.windows import HORIZON_DAYS
from basketcast.sources.raw import RawTables


def compute_purchase_rates(
    lines: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Compute buyer counts and purchase rates per commodity among households seen by ``as_of``."""
    population = (
        filter_date_range(filter_household_lines(lines), last=as_of)
        .select(*HOUSEHOLD_KEYS)
        .distinct()
    )
    count_exprs = {
        "prior_buyers": "count_if(before)",
        "buyers": "count_if(after)",
        "repeat_buyers": "count_if(before AND after)",
    }
    buyer_counts = (
        filter_date_range(
            pair_lines(lines, products), last=add_days(as_of, HORIZON_DAYS)
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            (F.min("day") <= as_of).alias("before"),
            (F.max("day") > as_of).alias("after"),
        )
        .join(population, HOUSEHOLD_KEYS)
        .groupBy("commodity_desc")
        .agg(*named(**count_exprs))
    )
    return (
        get_distinct_commodities(products)
        .withColumn("households", population.agg(F.count("*")).scalar())
        .join(buyer_counts, "commodity_desc", "left")
        .fillna(0, list(count_exprs))
        .selectExpr(
            "*",
            "try_divide(buyers, households) AS purchase_rate",
            "try_divide(repeat_buyers, prior_buyers) AS repeat_rate",
            "try_divide(buyers - repeat_buyers, households - prior_buyers) AS first_time_rate",
        )
    )


def label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall, repeat and first-time purchase rates per commodity for the last 30 days."""
    raw = RawTables(spark, data_dir)
    return compute_purchase_rates(
        raw.lines, raw.products, add_days(raw.latest_day, -HORIZON_DAYS)
    )
