"""Logistic regression on hundreds of features, without a dense vector per example.

Half of a pair's features repeat household-level values, and most of the rest are zero or null.
Tasks therefore pack rows into blocks in which each column is either sparse-encoded (non-zero
values only) or delta-encoded (row-to-row changes only). Each optimiser step is one aggregation over
all blocks. Row order does not affect the result, but blocks compress best when rows are clustered
by household.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import callJavaFunc
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.models.classifier import Classifier, Recipe
from basketcast.models.quasi_newton import minimise
from basketcast.session import default_options
from basketcast.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUPPORTED_PARAMS = {"regParam", "elasticNetParam", "tol", "maxIter"}

_WIDE_ROW_CONF = {
    # With a byte limit in effect, Spark would check the batch size after every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Keep batches of feature rows small enough to fit in the CPU cache.
    "orc.row.batch.size": "100",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Blocks are megabytes each, so the writer must not buffer 100 before checking the page size.
    "parquet.page.size.row.check.min": "1",
}

# Blocks are megabytes each, so the reader must not fetch thousands per batch.
_SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "4"}

# A subset of a batch's features: (feature indices, row indices, one value column per feature).
# Each row index points into the value columns, so identical rows can share their values.
FeaturePart = tuple[np.ndarray, np.ndarray, np.ndarray]


class InputSpec(NamedTuple):
    """The SQL ``columns`` to read in batches of ``batch_rows``, and how to ``split`` each batch."""

    columns: Sequence[str]
    split: Callable[[pa.RecordBatch], list[FeaturePart]]
    batch_rows: int


# Builds the InputSpec for the given feature names.
InputSpecFactory = Callable[[Sequence[str]], InputSpec]


class _PackedBlock(NamedTuple):
    """A compressed column-major feature matrix of ``size`` rows and ``counts`` entries per column.

    Entries are dictionary-encoded as ``values[code]``. A slot below ``size`` is the entry's row
    index; otherwise the entry is a delta added to row ``slot - size`` and all subsequent rows.
    """

    size: int
    counts: np.ndarray
    slots: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        terms = self.values.take(self.codes) * column_weights.repeat(self.counts)
        sums = np.bincount(self.slots, terms, 2 * self.size).astype(float)
        return sums[: self.size] + sums[self.size :].cumsum()

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        slot_weights = np.concatenate([row_weights, row_weights[::-1].cumsum()[::-1]])
        terms = self.values.take(self.codes) * slot_weights.take(self.slots)
        sums = np.zeros(len(self.counts))
        has_entries = self.counts > 0
        sums[has_entries] = np.add.reduceat(
            terms, (self.counts.cumsum() - self.counts)[has_entries]
        )
        return sums


class _PackedBatch(NamedTuple):
    """A batch's feature parts, each with its columns replaced by the fields of a packed block."""

    parts: list[tuple]

    @classmethod
    def of(cls, parts: Iterable[FeaturePart]) -> _PackedBatch:
        packed_parts = []
        for feature_indices, row_indices, columns in parts:
            size = columns.shape[1]
            packed_parts.append(
                (
                    feature_indices,
                    row_indices.astype(np.min_scalar_type(size)),
                    *_pack_block(columns, size),
                )
            )
        return cls(packed_parts)

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        return sum(
            _PackedBlock(*block)
            .row_sums(column_weights[feature_indices])
            .take(row_indices)
            for feature_indices, row_indices, *block in self.parts
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(sum(len(part[0]) for part in self.parts))
        for feature_indices, row_indices, *block in self.parts:
            sums[feature_indices] = _PackedBlock(*block).column_sums(
                np.bincount(row_indices, row_weights)
            )
        return sums


class _Moments(NamedTuple):
    """Sample weight totals, and each column's ``mean`` and sum of squared deviations."""

    weight: float
    squared_weight: float
    positive: float
    mean: np.ndarray
    squares: np.ndarray

    def merged(self, other: _Moments) -> _Moments:
        if not (self.weight and other.weight):
            return self if self.weight else other
        fraction = other.weight / (self.weight + other.weight)
        delta = other.mean - self.mean
        squares = self.squares + other.squares + delta * delta * self.weight * fraction
        return _Moments(
            *map(add, self[:3], other[:3]), self.mean + delta * fraction, squares
        )

    @property
    def spread(self) -> np.ndarray:
        dof = self.weight - self.squared_weight / (self.weight or 1.0)
        return np.sqrt(self.squares / dof) if dof > 0 else np.zeros_like(self.squares)


def can_pack(recipe: Recipe) -> bool:
    """Return whether a recipe is a numeric-only logistic regression with supported parameters."""
    is_supported = not recipe.categories and _SUPPORTED_PARAMS.issuperset(
        recipe.settings
    )
    return recipe.family == "logistic" and is_supported


def from_columns(names: Sequence[str]) -> InputSpec:
    """Build an input spec that reads each feature from its own column."""

    def split_batch(batch: pa.RecordBatch) -> list[FeaturePart]:
        return [
            (
                np.arange(len(names)),
                np.arange(len(batch)),
                _to_column_matrix(batch["numbers"]),
            )
        ]

    return InputSpec([f"{_numeric_array_sql(names)} AS numbers"], split_batch, 5000)


def fit_packed(
    recipe: Recipe, examples: DataFrame, spec_factory: InputSpecFactory = from_columns
) -> Classifier:
    """Fit the same model as ``recipe.fit`` with a single scan of all ``examples``."""
    if not can_pack(recipe):
        raise ValueError(
            f"only numeric logistic recipes with {sorted(_SUPPORTED_PARAMS)} can be packed"
        )
    packed_df = _pack_examples(recipe, examples, spec_factory)
    moments = _aggregate_moments(recipe, packed_df)
    positive_rate = float(moments.positive / (moments.weight or 1.0))
    if positive_rate in (0.0, 1.0):
        return Classifier(recipe, positive_rate, None)
    with default_options(examples.sparkSession, _SMALL_READ_BATCH_CONF):
        blocks = _unpickle_column(packed_df, "block").persist(StorageLevel.DISK_ONLY)
    estimator = LogisticRegression(**recipe.settings)
    try:
        weights, intercept = _fit_coefficients(estimator, blocks, moments)
    finally:
        blocks.unpersist()
    sc = examples.sparkSession.sparkContext
    java_class = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    java_model = callJavaFunc(
        sc, java_class, estimator.uid, Vectors.dense(weights), intercept
    )
    return Classifier(
        recipe,
        positive_rate,
        LogisticRegressionModel(java_model),
        tuple(moments.spread),
    )


def compute_input_stddev(recipe: Recipe, examples: DataFrame) -> np.ndarray:
    """Compute the sample standard deviation of each of the model's numeric inputs."""
    unweighted = Recipe(recipe.features, label="0")
    return _aggregate_moments(
        unweighted, _pack_examples(unweighted, examples, blocks=False)
    ).spread


def compute_packed_log_odds(
    classifier: Classifier,
    df: DataFrame,
    features: Sequence[str],
    keep_cols: Sequence[str],
    spec_factory: InputSpecFactory = from_columns,
) -> DataFrame:
    """Return ``keep_cols`` and the features' contribution to a logistic model's ``log_odds``."""
    default_df = df.select(*keep_cols, F.lit(0.0).alias("log_odds"))
    if classifier.model is None:
        return default_df
    weight_by_feature = dict(
        zip(classifier.recipe.features, classifier.model.coefficients.toArray())
    )
    if not (active_features := [name for name in features if weight_by_feature[name]]):
        return default_df
    weights = np.array([weight_by_feature[name] for name in active_features])
    output_cols = default_df.columns
    input_spec = spec_factory(active_features)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = _PackedBatch.of(input_spec.split(batch)).row_sums(weights)
            yield pa.record_batch(
                [*batch.columns[: len(keep_cols)], pa.array(log_odds)], output_cols
            )

    input_df = df.selectExpr(*keep_cols, *input_spec.columns)
    return _materialize_batches(
        input_df.mapInArrow(score_batches, default_df.schema), input_spec
    )


def _fit_coefficients(
    estimator: LogisticRegression, blocks: RDD, moments: _Moments
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept. Penalties apply to the weights of standardised features."""
    stddev = moments.spread
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
    penalty = np.append(np.full(len(scale), estimator.getRegParam()), 0.0)
    l1_penalty = penalty * estimator.getElasticNetParam()
    l2_penalty = penalty - l1_penalty

    def unscale(coefs: np.ndarray) -> tuple[np.ndarray, float]:
        weights = coefs[:-1] * scale
        return weights, float(coefs[-1] - weights @ moments.mean)

    def evaluate_objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        means = (
            blocks.map(partial(_compute_loss_and_gradient, *unscale(coefs))).reduce(add)
            / moments.weight
        )
        loss = means[0]
        intercept_grad = means[1]
        weight_grad = means[2:]
        gradient = np.append(
            (weight_grad - intercept_grad * moments.mean) * scale, intercept_grad
        )
        return loss + l2_penalty @ (coefs * coefs) / 2, gradient + l2_penalty * coefs

    initial_coefs = np.zeros_like(penalty)
    initial_coefs[-1] = np.log(moments.positive / (moments.weight - moments.positive))
    return unscale(
        minimise(
            evaluate_objective,
            initial_coefs,
            l1_penalty,
            estimator.getTol(),
            estimator.getMaxIter(),
        )
    )


def _compute_loss_and_gradient(
    weights: np.ndarray, intercept: float, examples: tuple
) -> np.ndarray:
    """Return a block's log loss, followed by its gradient for the intercept and each weight."""
    block, (labels, sample_weights) = _PackedBatch(examples[0]), examples[1:]
    log_odds = block.row_sums(weights) + intercept
    softplus = np.logaddexp(0, log_odds)
    residuals = sample_weights * (np.exp(log_odds - softplus) - labels)
    loss = (sample_weights * (softplus - labels * log_odds)).sum()
    return np.concatenate([[loss, residuals.sum()], block.column_sums(residuals)])


def _pack_examples(
    recipe: Recipe,
    examples: DataFrame,
    spec_factory: InputSpecFactory = from_columns,
    blocks: bool = True,
) -> DataFrame:
    """Return each batch's pickled ``moments`` and, optionally, its packed ``block`` with labels."""
    input_spec = spec_factory(recipe.features)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, (labels, weights) = input_spec.split(batch), _to_column_matrix(
                batch["outcomes"]
            )
            block = (_PackedBatch.of(parts).parts, labels, weights) if blocks else None
            record = {
                "moments": tuple(_compute_batch_moments(parts, labels, weights)),
                "block": block,
            }
            yield pa.record_batch(
                {name: [pickle.dumps(value)] for name, value in record.items()}
            )

    outcomes_sql = (
        f"{_numeric_array_sql([recipe.label, recipe.weight or '1'])} AS outcomes"
    )
    input_df = examples.selectExpr(outcomes_sql, *input_spec.columns)
    return _materialize_batches(
        input_df.mapInArrow(pack_batches, "moments binary, block binary"), input_spec
    )


def _materialize_batches(df: DataFrame, input_spec: InputSpec) -> DataFrame:
    batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(input_spec.batch_rows)
    }
    with default_options(df.sparkSession, _WIDE_ROW_CONF | batch_conf):
        return materialize(df)


def _unpickle_column(packed_df: DataFrame, column: str) -> RDD:
    return packed_df.select(column).rdd.map(lambda row: pickle.loads(row[0]))


def _aggregate_moments(recipe: Recipe, packed_df: DataFrame) -> _Moments:
    def merge_moments(left: tuple, right: tuple) -> tuple:
        return tuple(_Moments(*left).merged(_Moments(*right)))

    zero_value = (0.0, 0.0, 0.0, *np.zeros((2, len(recipe.features))))
    return _Moments(
        *_unpickle_column(packed_df, "moments").fold(zero_value, merge_moments)
    )


def _compute_batch_moments(
    parts: Sequence[FeaturePart], labels: np.ndarray, weights: np.ndarray
) -> _Moments:
    total_weight, (means, squares) = weights.sum(), np.zeros(
        (2, sum(len(part[0]) for part in parts))
    )
    for feature_indices, row_indices, columns in parts:
        row_weights = np.bincount(row_indices, weights)
        for i, column in zip(feature_indices, columns):
            run_starts = _find_run_starts(column)
            values = _signed_log1p(column[run_starts])
            run_weights = np.add.reduceat(row_weights, run_starts)
            # Shift by the first value so that a constant column has exactly zero variance.
            means[i] = values[0] + (run_weights * (values - values[0])).sum() / (
                total_weight or 1.0
            )
            squares[i] = (run_weights * (values - means[i]) ** 2).sum()
    return _Moments(
        total_weight,
        (weights * weights).sum(),
        (weights * labels).sum(),
        means,
        squares,
    )


def _pack_block(columns: Iterable[np.ndarray], size: int) -> _PackedBlock:
    slots, values = [], []
    for column in columns:
        run_starts = _find_run_starts(column)
        is_nonzero = column != 0
        if len(run_starts) < np.count_nonzero(is_nonzero):
            slots.append(run_starts + size)
            values.append(np.diff(_signed_log1p(column[run_starts]), prepend=0.0))
        else:
            slots.append(np.flatnonzero(is_nonzero))
            values.append(_signed_log1p(column[slots[-1]]))
    encoded = pa.array(np.concatenate(values)).dictionary_encode()
    return _PackedBlock(
        size,
        np.array([len(column_slots) for column_slots in slots]),
        np.concatenate(slots).astype(np.min_scalar_type(2 * size)),
        encoded.indices.to_numpy().astype(np.min_scalar_type(len(encoded.dictionary))),
        encoded.dictionary.to_numpy(),
    )


def _numeric_array_sql(columns: Sequence[str]) -> str:
    """Build one SQL array, which transfers to Python much faster than hundreds of columns."""
    return f"array({', '.join(f'coalesce(DOUBLE({c}), 0D)' for c in columns)})"


def _to_column_matrix(arrays: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(arrays.flatten().to_numpy().reshape(len(arrays), -1).T)


def _find_run_starts(column: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))


def _signed_log1p(values: np.ndarray) -> np.ndarray:
    return np.copysign(np.log1p(np.abs(values)), values)
