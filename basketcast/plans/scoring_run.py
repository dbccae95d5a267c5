"""Daily scoring pipeline: load raw CSV files, train a model and publish purchase scores."""

from __future__ import annotations

import logging
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.concurrency import side_by_side
from basketcast.config import Settings
from basketcast.functions.days import latest_day, add_days
from basketcast.functions.literals import named
from basketcast.ingest.tables import (
    ADJUSTED_TABLE,
    PRODUCTS_TABLE,
    TRANSACTIONS_TABLE,
    load_products,
    load_transactions,
    write_adjusted_transactions,
)
from basketcast.labels.purchases import LABEL
from basketcast.models.inputs import periods_ending, purchase_examples
from basketcast.models.purchase import (
    PURCHASE_MODEL,
    SCORE_TABLE,
    TRAINING_PERIODS,
    fit_as_of,
    publish_scores,
)
from basketcast.models.registry import ModelRegistry
from basketcast.operators.windows import HORIZON_DAYS
from basketcast.sources import files
from basketcast.sources.tables import SnapshotTable
from basketcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Model features by snapshot day, with labels for the days whose period has closed.
EXAMPLE_TABLE = "purchase_examples"


class ScoringRun:
    """A five-stage pipeline that persists each stage's output so an interrupted run can resume.

    Each stage writes a completion marker with a fingerprint of the CSV files. The stage is skipped
    while those files are unchanged, and reruns when new ones arrive.

    Args:
        csv_dir: Directory with ``transaction_data.csv`` and ``product.csv``, as files or folders.
        training_periods: Number of most recent closed periods to train on.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        csv_dir: str,
        training_periods: int = TRAINING_PERIODS,
    ) -> None:
        self.spark = spark
        self._training_periods = training_periods
        self.warehouse = Warehouse(spark, settings)
        self._loaders = {
            f"{csv_dir}/transaction_data.csv": load_transactions,
            f"{csv_dir}/product.csv": load_products,
        }
        self._examples = SnapshotTable(self.warehouse, EXAMPLE_TABLE)
        self.stages = {
            "load": self._load,
            "adjust": self._adjust,
            "features": self._store_features_and_labels,
            "train": self._train,
            "publish": self._publish,
        }

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run the pending stages, through ``stop_after`` if given, and return their names."""
        stage_names = list(self.stages)
        if stop_after not in (None, *stage_names):
            raise ValueError(
                f"unknown stage {stop_after!r}: choose one of {', '.join(stage_names)}"
            )
        fingerprint = f"{files.fingerprint(self.spark, list(self._loaders))} {self._training_periods}"
        markers = [self.warehouse.note(self._marker(name)) for name in stage_names]
        start = next(
            (index for index, marker in enumerate(markers) if marker != fingerprint),
            len(stage_names),
        )
        # Invalidate the first pending stage and all downstream stages, which are stale too.
        for name, marker in zip(stage_names[start:], markers[start:]):
            if marker:
                self.warehouse.mark(self._marker(name), "")
        pending_stages = stage_names[
            start : stage_names.index(stop_after or stage_names[-1]) + 1
        ]
        for name in pending_stages:
            log.info("starting stage %s", name)
            self.stages[name]()
            self.warehouse.mark(self._marker(name), fingerprint)
        return pending_stages

    def expected_buyers(self) -> DataFrame:
        """Return the sum of published scores and last period's repeat buyer count per commodity."""
        scores = SnapshotTable(self.warehouse, SCORE_TABLE).read([self._as_of])
        last_period = self._examples.read([add_days(self._as_of, -HORIZON_DAYS)])
        scores_and_buyers = scores.select("commodity_desc", "score").unionByName(
            last_period.filter(F.col(LABEL) == 1).select("commodity_desc", LABEL),
            allowMissingColumns=True,
        )
        agg_exprs = named(
            households="count(score)",
            repeat_buyers=f"count({LABEL})",
            expected_buyers="sum(score)",
        )
        return scores_and_buyers.groupBy("commodity_desc").agg(*agg_exprs)

    def _marker(self, stage: str) -> str:
        return f"{self.warehouse.folder}/stages/{stage}"

    @cached_property
    def _as_of(self) -> date:
        return latest_day(self.warehouse.read(ADJUSTED_TABLE))

    def _load(self) -> None:
        loaders = self._loaders
        side_by_side(
            self.spark, lambda path: loaders[path](self.warehouse, path), loaders
        )

    def _adjust(self) -> None:
        self._as_of = latest_day(
            write_adjusted_transactions(
                self.warehouse, self.warehouse.read(TRANSACTIONS_TABLE)
            )
        )

    def _store_features_and_labels(self) -> None:
        lines = self.warehouse.read(ADJUSTED_TABLE)
        products = self.warehouse.read(PRODUCTS_TABLE)
        periods = periods_ending(self._as_of, self._training_periods + 1)
        examples = purchase_examples(lines, products, periods, self._as_of)
        self._examples.overwrite(examples, periods.dates)

    def _train(self) -> None:
        periods = periods_ending(
            add_days(self._as_of, -HORIZON_DAYS), self._training_periods
        )
        model = fit_as_of(
            self._examples.read(periods.dates), self._as_of, periods.count
        )
        ModelRegistry(self.warehouse).save(PURCHASE_MODEL, model, self._as_of)

    def _publish(self) -> None:
        publish_scores(self.warehouse, self._examples.read([self._as_of]), self._as_of)


def score_daily(
    spark: SparkSession,
    settings: Settings,
    csv_dir: str,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Run or resume the scoring pipeline and return the expected buyers per commodity."""
    pipeline = ScoringRun(spark, settings, csv_dir, training_periods)
    pipeline.run()
    return pipeline.expected_buyers()
