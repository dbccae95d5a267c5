"""Targeting pipeline: train a model on purchase lines and select offers and audiences by score."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.functions.days import add_days
from basketcast.functions.literals import named
from basketcast.labels.purchases import LABEL
from basketcast.models.purchase import (
    PURCHASE_MODEL,
    TRAINING_PERIODS,
    fit_as_of,
    publish_scores,
    recent_examples,
    rows_on,
)
from basketcast.models.registry import ModelRegistry
from basketcast.operators.pairs import HOUSEHOLD_KEYS, PAIR_KEYS
from basketcast.operators.ranking import with_rank
from basketcast.operators.windows import HORIZON_DAYS
from basketcast.sources.raw import RawTables
from basketcast.sources.scratch import materialize
from basketcast.sources.tables import SnapshotTable
from basketcast.sources.warehouse import Warehouse
from basketcast.targeting.baseline import compute_scores_with_outcome

MODEL_OFFER_TABLE = "model_offers"
MODEL_AUDIENCE_TABLE = "model_audiences"
REACH_TABLE = "targeting_reach"


def select_offers_and_audiences(
    scores: DataFrame, max_offers: int = 5, num_quantiles: int = 10
) -> DataFrame:
    """Add ``offer_rank`` for each household's top offers and an ``in_audience`` flag per ``as_of``.

    An audience is the top quantile (decile by default) of a commodity's households, rounded up.
    """
    rank_window = Window.partitionBy("as_of", *HOUSEHOLD_KEYS).orderBy(
        F.desc("score"), "commodity_desc"
    )
    return (
        with_rank(
            scores, ["as_of", "commodity_desc"], [F.desc("score"), *HOUSEHOLD_KEYS]
        )
        .withColumn("place", F.row_number().over(rank_window))
        .selectExpr(
            *scores.columns,
            f"IF(place <= {max_offers}, place, NULL) AS offer_rank",
            f"(rank - 1) * {num_quantiles} < group_size AS in_audience",
        )
    )


def count_purchases_reached(
    selections: DataFrame, scored_by: str, as_of: date
) -> DataFrame:
    """Return one row counting a snapshot's purchases and those reached by offers and audiences."""
    reach_exprs = named(
        purchases=f"count_if({LABEL} = 1)",
        by_offers=f"count_if({LABEL} = 1 AND offer_rank IS NOT NULL)",
        by_audiences=f"count_if({LABEL} = 1 AND in_audience)",
    )
    metadata_cols = {"scored_by": F.lit(scored_by), "as_of": F.lit(as_of)}
    return rows_on(selections, as_of).agg(*reach_exprs).withColumns(metadata_cols)


def model_targeting_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Train a model and select offers and audiences for the next period and a holdout period.

    The warehouse's database becomes the session's current database. Offers are written sorted by
    household and audiences by commodity, so that lookups benefit from data skipping.
    """
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.use()
    dates = holdout_date, latest_date = (
        add_days(raw.latest_day, -HORIZON_DAYS),
        raw.latest_day,
    )
    examples = materialize(recent_examples(raw, latest_date, training_periods + 2))
    model = fit_as_of(examples, holdout_date, training_periods)
    ModelRegistry(warehouse).save(PURCHASE_MODEL, model, holdout_date)

    join_keys = ["as_of", *PAIR_KEYS]
    scores = publish_scores(warehouse, examples, *dates).select(*join_keys, "score")
    selections = materialize(
        select_offers_and_audiences(
            scores.join(rows_on(examples, *dates).select(*join_keys, LABEL), join_keys)
        )
    )
    offers = selections.dropna(subset="offer_rank").select(
        *scores.columns, "offer_rank"
    )
    audiences = selections.filter("in_audience").select(*scores.columns)
    baseline = compute_scores_with_outcome(raw.pair_lines, holdout_date).withColumn(
        "as_of", F.lit(holdout_date)
    )
    tables = {
        MODEL_OFFER_TABLE: offers.orderBy("as_of", *HOUSEHOLD_KEYS, "offer_rank"),
        MODEL_AUDIENCE_TABLE: audiences.orderBy(
            "as_of", "commodity_desc", *HOUSEHOLD_KEYS
        ),
        REACH_TABLE: count_purchases_reached(
            selections, "model", holdout_date
        ).unionByName(
            count_purchases_reached(
                select_offers_and_audiences(baseline), "baseline", holdout_date
            )
        ),
    }
    for name, df in tables.items():
        SnapshotTable(warehouse, name).overwrite(
            df, [holdout_date] if name == REACH_TABLE else dates
        )
    return selections.select(*scores.columns, "offer_rank", "in_audience", LABEL)
