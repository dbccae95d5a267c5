"""Holdout tests for targeting, the full grid, model refresh, horizons and enriched features."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from basketcast.models.enriched import enriched_purchase_model
from basketcast.models.horizons import scores_by_horizon
from basketcast.models.registry import TRIAL_TABLE
from basketcast.operators.pairs import PAIR_KEYS
from basketcast.plans.targeting_run import model_targeting_run
from basketcast.sources.tables import BatchTable
from basketcast.sources.warehouse import Warehouse
from tests.compare import to_pandas
from tests.held_out import auc, get_known_pairs, write_tables_with_altered_holdout

SNAPSHOT_PAIR_KEYS = ["as_of", *PAIR_KEYS]


def get_recorded_aucs(warehouse) -> list[float]:
    return [
        row.auc
        for row in BatchTable(warehouse, TRIAL_TABLE).rows().orderBy("trial").collect()
    ]


def test_offers_and_audiences_are_consistent_with_stored_scores(
    spark, store_dir, warehouse
):
    session = spark.newSession()
    run_warehouse = Warehouse(session, warehouse.settings)
    result = to_pandas(
        model_targeting_run(session, store_dir, run_warehouse), SNAPSHOT_PAIR_KEYS
    )
    holdout, latest = (rows.droplevel(0) for _, rows in result.groupby("as_of"))
    assert (holdout.purchased == get_known_pairs(store_dir, 30).purchased).all()
    assert (
        latest.index.equals(get_known_pairs(store_dir, 0).index)
        and latest.purchased.isna().all()
    )

    for rows in (holdout, latest):
        assert 0.75 < rows.score.mean() / holdout.purchased.mean() < 1.25
        by_household, by_commodity = (rows.score.groupby(key) for key in PAIR_KEYS)
        rank = by_household.rank(method="first", ascending=False)
        assert rows.offer_rank.equals(rank.where(rank <= 5))
        decile_size = np.ceil(by_commodity.transform("size") / 10)
        assert rows.in_audience.equals(
            by_commodity.rank(method="first", ascending=False) <= decile_size
        )

    reach = to_pandas(session.table("targeting_reach"), ["scored_by"])
    assert (
        reach.by_offers["model"] == holdout.purchased[holdout.offer_rank.notna()].sum()
    )
    for column in ("by_offers", "by_audiences"):
        assert reach[column]["model"] >= 0.97 * reach[column]["baseline"]
    assert session.table("model_offers").count() == result.offer_rank.count()
    assert session.table("model_audiences").count() == result.in_audience.sum()


@pytest.mark.parametrize(
    ("job", "days", "keys"),
    [
        (enriched_purchase_model, 30, PAIR_KEYS),
        (scores_by_horizon, 90, [*PAIR_KEYS, "horizon_days"]),
        (model_targeting_run, 30, PAIR_KEYS),
    ],
)
def test_holdout_data_does_not_leak_into_scores(
    spark, odd_dir, tmp_path, job, days, keys
):
    altered, original = (
        to_pandas(job(spark.newSession(), folder).where("purchased IS NOT NULL"), keys)
        for folder in (write_tables_with_altered_holdout(tmp_path, days), odd_dir)
    )
    assert not altered.purchased.equals(original.purchased)
    pd.testing.assert_series_equal(altered.score, original.score, rtol=1e-6)
