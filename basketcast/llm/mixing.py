"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within each source, one random offset is added to the cumulative sum of expected copy counts, and a
document is sampled once for each integer its interval crosses. Documents are sorted by size, which
keeps each source's sampled word count within one document's size of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.corpus import (
    WORD_PATTERN,
    join_selected_documents,
    document_key,
    read_table,
    text_or_empty,
)
from basketcast.operators.lookup import skew_safe_left_join
from basketcast.operators.ranking import with_rank, with_running_total
from basketcast.sources.scratch import materialize

WEIGHT_CYCLE = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2

# Expected copy counts are summed in exact fixed-point arithmetic so that the sample does not depend
# on how rows are partitioned.
_FIXED_POINT_SCALE = 10**12


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are sorted in code point order, with nulls last.
    """
    sources = documents.select(F.col("source").cast("string")).distinct()
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return with_rank(sources, [], [F.asc_nulls_last("source")]).select(
        "source",
        weights[((F.col("rank") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per input row, with the number of ``copies`` to include in the mix.

    ``size`` is the document's full word count, and ``taken`` is the total across its copies. The
    word budget, ``budget`` times the corpus word count, is allocated to sources in proportion to
    ``weights`` (columns ``source`` and ``weight``). Each ``target`` is capped at ``max_repeats``
    times its ``source_size``, and the excess is redistributed to the other sources.

    Null is treated as a regular source. Sources without a positive weight and null or empty texts
    get no copies. Ties in size are broken by hash. Duplicate rows and null ids are sampled like any
    other row. The result is deterministic for a given ``seed``. Other columns are ignored. Empty
    input returns no rows.
    """
    return _sample_copy_counts(documents, weights, budget, max_repeats, seed).select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "origin.source",
        "copies",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return each document, with all its columns, once per copy assigned by ``plan_mix``."""
    copy_counts = (
        _sample_copy_counts(documents, weights, budget, max_repeats, seed)
        .filter("copies > 0")
        .groupBy("doc", "origin")
        .agg(F.sum("copies").alias("copies"))
    )
    sampled_documents = join_selected_documents(
        documents, copy_counts, _source_join_key()
    )
    return sampled_documents.select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 5, 2 and 1."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sample_copy_counts(
    documents: DataFrame, weights: DataFrame, budget: float, max_repeats: int, seed: int
) -> DataFrame:
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "budget must not be negative, and max_repeats must be at least 1"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        documents.select(document_key(), _source_join_key(), word_count.alias("size"))
    )
    targets = _compute_source_targets(doc_sizes, weights, budget, max_repeats)
    expected_copies = F.when(
        F.col("size") > 0, F.try_divide("target", "source_size")
    ).otherwise(0)
    sampling_rates = skew_safe_left_join(
        doc_sizes, targets, ["origin"], weight="documents", spread="doc"
    ).withColumns(
        {
            "expected": (expected_copies * _FIXED_POINT_SCALE).cast("decimal(18, 0)"),
            "lot": F.xxhash64("doc", F.lit(seed)),
        }
    )
    running_totals = with_running_total(
        sampling_rates, ["origin"], ["size", "lot", "doc"], F.col("expected")
    )
    offset = F.pmod(F.xxhash64("origin", F.lit(seed)), F.lit(_FIXED_POINT_SCALE))
    return running_totals.withColumn(
        "reached", F.col("running_total") + offset
    ).withColumn(
        "copies",
        F.expr(
            f"reached DIV {_FIXED_POINT_SCALE} - (reached - expected) DIV {_FIXED_POINT_SCALE}"
        ),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The allocation per unit of weight increases until no additional source reaches its cap.
    """
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    word_cap = F.col("source_size") * max_repeats
    fill_level = 0.0
    while True:
        is_capped = F.col("weight") * fill_level >= word_cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, word_cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget * total_words - capped_words) / uncapped_weight)
            <= fill_level
        ):
            break
        fill_level = next_level
    target = F.least(word_cap.cast("double"), F.col("weight") * fill_level)
    return sources.select("origin", "source_size", "documents", target.alias("target"))
