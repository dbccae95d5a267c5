"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints within Hamming distance k match on at least one of k + 1 blocks, so only those that
share a block value are bucketed together and compared. Oversized buckets are split recursively by
applying the same principle to the bits that vary within the bucket. No matches are lost, and the
buckets that are compared stay bounded in size, however large the corpus or a duplicate cluster is.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.batches import apply_text_udf, rebatch_by_key
from basketcast.llm.components import find_connected_components
from basketcast.llm.corpus import (
    join_selected_documents,
    document_key,
    read_table,
    text_or_empty,
)
from basketcast.operators.lookup import skew_safe_left_join
from basketcast.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BUCKET_SIZE = 2048

_ROWS_PER_BATCH = 8192


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns one row per input row with ``doc_id``, the hex ``fingerprint``, ``component_id`` and
    ``component_size``. Other input columns are ignored, and empty input returns no rows.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the full text's
    shingles, after lowercasing A-Z; ties give 0. Text shorter than ``shingle_words`` is a single
    shingle, and null or empty text has fingerprint 0.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Duplicate rows get the same result and all count towards ``component_size``.
    """
    return _assign_duplicate_groups(
        documents, shingle_words, max_distance, bucket_size
    ).select(
        "doc.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, chosen by smallest id, with all columns."""
    grouped = _assign_duplicate_groups(
        documents, shingle_words, max_distance, BUCKET_SIZE
    )
    min_id_rows = grouped.filter("doc.doc_id <=> component_id")
    representatives = min_id_rows.groupBy("root").agg(F.min("doc").alias("doc"))
    return join_selected_documents(documents, representatives.select("doc")).select(
        "row.*"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by a SimHash Hamming distance of at most four bits."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values into near-duplicate groups.

    The edges give the same connected components as all pairs within ``max_distance`` would. Each
    bucket emits only a spanning forest, so a dense cluster costs one edge per member and block.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    num_blocks = max_distance + 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = F.lit(np.array(block_masks, np.uint64).view(np.int64).tolist()).cast(
        "array<long>"
    )
    pending = fingerprints.select(
        "fingerprint", F.lit(0).alias("bucket"), masks.alias("masks")
    )
    finalized_dfs = []
    while True:
        bucketed = pending.withColumn("mask", F.explode("masks")).selectExpr(
            "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
        )
        oversized = materialize(
            _find_oversized_buckets(bucketed, num_blocks, bucket_size)
        )
        if oversized.isEmpty():
            break
        flagged = materialize(
            skew_safe_left_join(
                bucketed, oversized, ["bucket"], "members", "fingerprint"
            )
        )
        finalized_dfs.append(
            flagged.filter("members IS NULL").select(*bucketed.columns)
        )
        pending = flagged.filter("members IS NOT NULL")
    return (
        reduce(lambda acc, df: acc.union(df), finalized_dfs, bucketed)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(
            partial(_iter_verified_edges, max_distance), "fingerprint long, linked long"
        )
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = apply_text_udf(
        partial(_compute_simhash, shingle_words), text_or_empty(), "long"
    )
    hashed_docs = materialize(
        documents.select(document_key(), fingerprint.alias("fingerprint"))
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc.doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    roots = find_connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, bucket_size)
    )
    with_roots = materialize(
        fingerprints.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    assignments = materialize(
        skew_safe_left_join(
            with_roots, components, ["root"], "component_size", "fingerprint"
        )
    )
    return skew_safe_left_join(
        hashed_docs, assignments, ["fingerprint"], weight="copies", spread="doc"
    )


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, itertools.repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _find_oversized_buckets(
    bucketed: DataFrame, num_blocks: int, bucket_size: int
) -> DataFrame:
    """Return buckets to split, with ``masks`` assigning their varying bits to blocks round-robin."""
    varying_bits_sql = "filter(sequence(0, 63), bit -> bit_get(varying, bit) = 1)"
    masks_sql = f"""
        transform(sequence(0, {num_blocks - 1}), block -> aggregate(
            filter({varying_bits_sql}, (bit, turn) -> turn % {num_blocks} = block),
            0L, (mask, bit) -> mask | shiftleft(1L, bit)))
    """
    return (
        bucketed.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
        )
        .filter(
            (F.col("members") > bucket_size) & (F.bit_count("varying") >= num_blocks)
        )
        .select("bucket", "members", F.expr(masks_sql).alias("masks"))
    )


def _iter_verified_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket", _ROWS_PER_BATCH):
        buckets = batch["bucket"].to_numpy()
        hashes = batch["fingerprint"].to_numpy()
        bucket_end = buckets.searchsorted(buckets, side="right")
        roots = np.arange(len(batch))
        left = np.arange(len(batch))
        for offset in itertools.count(1):
            left = left[left + offset < bucket_end[left]]
            if not len(left):
                break
            differing_bits = (hashes[left] ^ hashes[left + offset]).view(np.uint64)
            matches = left[np.bitwise_count(differing_bits) <= max_distance]
            _union_sets(roots, matches, matches + offset)
        children = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {"fingerprint": hashes[children], "linked": hashes[roots[children]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, pointing ``roots`` at the smallest member of each set."""
    while (disjoint := roots[left] != roots[right]).any():
        left_root = roots[left[disjoint]]
        right_root = roots[right[disjoint]]
        np.minimum.at(
            roots, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
