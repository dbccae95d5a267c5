"""Model refresh pipeline: retrain as labels mature and promote versions that perform better."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import add_days
from basketcast.functions.literals import create_literal_df
from basketcast.labels.purchases import LABEL
from basketcast.models.inputs import periods_ending
from basketcast.models.purchase import (
    TRAINING_PERIODS,
    fit_as_of,
    recent_examples,
    rows_on,
)
from basketcast.models.registry import ModelRegistry
from basketcast.operators.pairs import PAIR_KEYS
from basketcast.operators.windows import HORIZON_DAYS
from basketcast.sources.raw import RawTables
from basketcast.sources.scratch import materialize
from basketcast.sources.tables import SnapshotTable
from basketcast.sources.warehouse import Warehouse

REFRESHED_MODEL = "purchase_refreshed"

_KEYS = ["as_of", *PAIR_KEYS]

# A run's promotion decision. The errors refer to the previous run, whose labels have just matured.
_DECISION_SCHEMA = {
    "served_version": "int",
    "served_error": "double",
    "new_error": "double",
    "new_version": "int",
    "as_of": "date",
}


class ModelRefresh:
    """Champion/challenger retraining: each period, score with the served version and a new one.

    A run's decision is written last as its completion marker, so a run without one is retried.

    Args:
        examples: Stored purchase examples covering the run dates and their training periods.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        examples: DataFrame,
        training_periods: int = TRAINING_PERIODS,
    ) -> None:
        self.registry = ModelRegistry(warehouse)
        self.scores = SnapshotTable(warehouse, "refresh_scores")
        self.decisions = SnapshotTable(warehouse, "refresh_decisions")
        self._examples = examples
        self._training_periods = training_periods

    def catch_up(self, run_dates: Sequence[date]) -> list[date]:
        """Process the ``run_dates`` without a completed run in date order, and return them."""
        pending_dates = sorted(set(run_dates).difference(self.decisions.finished()))
        for as_of in pending_dates:
            self._run(as_of)
        return pending_dates

    def outcomes(self, *run_dates: date) -> DataFrame:
        """Join the stored scores to their labels, which are null until the period closes."""
        labels = rows_on(self._examples, *run_dates).select(*_KEYS, LABEL)
        return self.scores.read(run_dates).join(labels, _KEYS, "left")

    def _run(self, as_of: date) -> None:
        if self.registry.training_day(REFRESHED_MODEL) != as_of:
            model = fit_as_of(self._examples, as_of, self._training_periods)
            self.registry.save(REFRESHED_MODEL, model, as_of)
        new_version = self.registry.version(REFRESHED_MODEL)
        served_version, *errors = self._judge(add_days(as_of, -HORIZON_DAYS)) or (
            new_version,
            None,
            None,
        )

        df = rows_on(self._examples, as_of).withColumn(
            "served_version", F.lit(served_version)
        )
        df = self.registry.load(REFRESHED_MODEL, new_version).score(df)
        df = df.withColumnRenamed("score", "new_score")
        df = self.registry.load(REFRESHED_MODEL, served_version).score(df)
        self.scores.overwrite(
            df.select(*_KEYS, "served_version", "score", "new_score"), [as_of]
        )
        decision = create_literal_df(
            df.sparkSession,
            [(served_version, *errors, new_version, as_of)],
            **_DECISION_SCHEMA,
        )
        self.decisions.overwrite(decision, [as_of])

    def _judge(
        self, cutoff_date: date
    ) -> tuple[int, float | None, float | None] | None:
        """Evaluate the latest completed run on or before ``cutoff_date``.

        Return the better version and both sums of squared errors, or None if there is no such run.
        """
        run_date = max(
            (day for day in self.decisions.finished() if day <= cutoff_date),
            default=None,
        )
        if run_date is None:
            return None
        decision = self.decisions.read([run_date]).first()
        sse_exprs = (
            f"sum(pow({score_col} - {LABEL}, 2))"
            for score_col in ("score", "new_score")
        )
        served_error, new_error = self.outcomes(run_date).selectExpr(*sse_exprs).first()
        improved = new_error is not None and new_error < served_error
        return (
            decision.new_version if improved else decision.served_version,
            served_error,
            new_error,
        )


def model_refresh_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    num_runs: int = 4,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Backfill the last ``num_runs`` monthly retrainings, promoting better-performing versions."""
    raw = RawTables(spark, data_dir)
    examples = materialize(
        recent_examples(raw, raw.latest_day, num_runs + training_periods)
    )
    refresh = ModelRefresh(
        warehouse or Warehouse.temporary(spark), examples, training_periods
    )
    run_dates = periods_ending(raw.latest_day, num_runs).dates
    refresh.catch_up(run_dates)
    return refresh.outcomes(*run_dates)
