"""Top-N commodity offers for each household."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.operators.pairs import HOUSEHOLD_KEYS
from basketcast.sources.raw import RawTables
from basketcast.sources.warehouse import Warehouse
from basketcast.targeting.baseline import compute_recent_scores

OFFER_TABLE = "household_offers"


def select_top_offers(scores: DataFrame, top_n: int = 5) -> DataFrame:
    """Select each household's top commodities, ranked by score, then recency, then name.

    A household has at most one row per commodity, so each window partition fits in one task.
    """
    rank_window = Window.partitionBy(*HOUSEHOLD_KEYS).orderBy(
        F.desc("score"), "days_since_last", "commodity_desc"
    )
    return (
        scores.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(*HOUSEHOLD_KEYS, "rank", "commodity_desc", "score", "days_since_last")
    )


def read_household_offers(warehouse: Warehouse, household_key: int) -> DataFrame:
    """Read one household's offers. Files are sorted by household, so most pages are skipped."""
    return warehouse.read(OFFER_TABLE).filter(F.col("household_key") == household_key)


def top_offers_per_household(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Select and store each household's top five commodities by baseline score."""
    raw = RawTables(spark, data_dir)
    offers = select_top_offers(compute_recent_scores(raw.pair_lines, raw.latest_day))
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.replace(OFFER_TABLE, offers.sortWithinPartitions(*HOUSEHOLD_KEYS))
