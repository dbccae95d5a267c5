"""From raw documents to the token ids of a training mix.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one and is materialized as Parquet in the shared
``spark.checkpoint.dir`` directory, so losing an executor recomputes at most part of one stage. All
stages but the last preserve their input columns, regardless of name. Every stage reads texts
without truncation, tolerates nulls in ids and other columns, and returns empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from basketcast.llm.bpe import Vocabulary, compute_round_trip_digests
from basketcast.llm.corpus import read_table
from basketcast.llm.exact_dedup import drop_exact_duplicates
from basketcast.llm.mixing import assign_cyclic_weights, mix_sources
from basketcast.llm.quality import drop_low_quality, train_line_model_from_folder
from basketcast.llm.simhash import drop_near_duplicates
from basketcast.session import build_session
from basketcast.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and mostly boilerplate texts.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, train_line_model_from_folder(spark, sf_dir))


def dedup_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null and empty texts are treated as equal.
    """
    return drop_exact_duplicates(docs, keep="largest")


def dedup_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster.

    Texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, according to its source's weight.

    Documents without words are dropped. A null source is treated as its own source.
    """
    return mix_sources(docs, assign_cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token ids and round-trip digests for every row, including duplicates.

    A null text produces no token ids.
    """
    return compute_round_trip_digests(docs, Vocabulary.load(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", dedup_exactly),
    ("simhash_near_dedup", dedup_nearly),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
