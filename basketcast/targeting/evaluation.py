"""Ranking and accuracy metrics for backtesting scores against actual purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import add_days
from basketcast.functions.literals import named
from basketcast.labels.purchases import LABEL
from basketcast.operators.pairs import PAIR_KEYS
from basketcast.operators.ranking import with_rank
from basketcast.operators.windows import HORIZON_DAYS
from basketcast.sources.raw import RawTables
from basketcast.targeting.baseline import PERIODS, compute_scores_with_outcome


def compute_ranking_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute ROC AUC and Brier score per commodity and overall (null ``commodity_desc``).

    Both are computed exactly from the label counts at each of the baseline's thirteen score
    levels, so individual pairs are never sorted or compared.
    """
    group_cols = ["commodity_desc", "score"]
    grouped = outcomes.groupingSets([group_cols, ["score"]], *group_cols)
    cumulative_negatives = (
        "sum(others) OVER (PARTITION BY commodity_desc ORDER BY score)"
    )
    return (
        grouped.agg(*named(buyers=f"sum({LABEL})", others=f"sum(1 - {LABEL})"))
        .withColumn("beaten", F.expr(f"{cumulative_negatives} - others / 2"))
        .groupBy("commodity_desc")
        .agg(
            *named(
                pairs="sum(buyers + others)",
                buyers="sum(buyers)",
                auc="try_divide(sum(buyers * beaten), DOUBLE(sum(buyers)) * sum(others))",
                brier="sum(buyers * pow(1 - score, 2) + others * pow(score, 2)) "
                "/ sum(buyers + others)",
            )
        )
    )


def build_gains_table(outcomes: DataFrame) -> DataFrame:
    """Rank pairs by score and compute buyer counts, lift and cumulative gain per decile."""
    rank_input = outcomes.select(
        *PAIR_KEYS, "periods", LABEL, F.lit("all").alias("list")
    )
    deciles = (
        with_rank(rank_input, ["list"], [F.desc("periods"), *PAIR_KEYS])
        .groupBy(
            "group_size", F.expr("INT(10 * (rank - 1) DIV group_size) + 1 AS decile")
        )
        .agg(*named(pairs="count(*)", buyers=f"sum({LABEL})", periods="sum(periods)"))
    )
    total_buyers = "sum(buyers) OVER (PARTITION BY group_size)"
    cumulative_buyers = "sum(buyers) OVER (PARTITION BY group_size ORDER BY decile)"
    return deciles.selectExpr(
        "decile",
        "pairs",
        "buyers",
        f"periods / ({PERIODS} * pairs) AS mean_score",
        "buyers / pairs AS purchase_rate",
        f"try_divide(buyers / pairs, {total_buyers} / group_size) AS lift",
        f"try_divide({cumulative_buyers}, {total_buyers}) AS cumulative_gain",
    )


def _load_latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return compute_scores_with_outcome(
        raw.pair_lines, add_days(raw.latest_day, -HORIZON_DAYS)
    )


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest baseline scores per commodity, as of 30 days before the latest day."""
    return compute_ranking_metrics(_load_latest_outcomes(spark, data_dir))


def score_lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gains table for baseline scores as of 30 days before the latest day."""
    return build_gains_table(_load_latest_outcomes(spark, data_dir))
