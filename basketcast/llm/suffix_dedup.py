"""Remove long duplicate byte strings using suffix arrays built by bucket-pointer refinement.

Suffixes are first bucketed by their leading q-gram. A suffix's *bucket pointer* is the start index
of its bucket in the suffix array. A bucket is refined by sorting its suffixes on the pointers at
later offsets. Each pass reuses the updated pointers, so the sorted prefix length grows
geometrically (Schürmann and Stoye, 2007). Refinement stops at the search length, where two
suffixes share a bucket if and only if their prefixes of that length are equal.

One suffix array is built per shard of ``stretches``; a shard holds all occurrences of its strings.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.batches import changes, get_run_start_indices
from basketcast.llm.corpus import let, read_table
from basketcast.llm.stretches import (
    Spans,
    WindowSearch,
    find_duplicate_spans,
    slice_outside_spans,
    total_span_length,
    with_removed_spans,
)

MIN_BYTES = 400
SHARD_BYTES = 1 << 20

_Q = 8


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove all occurrences of repeated byte strings of at least ``min_bytes``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the removed ``spans`` and the
    ``kept`` bytes. Spans are maximal, zero-based and end-exclusive. They may split a multi-byte
    character, so ``kept`` is binary.

    A byte of the UTF-8 text is removed if it is in a window of ``min_bytes`` that also occurs
    elsewhere in the same or another document. No occurrence is retained, so there is no
    tie-breaking: duplicate rows match each other, and ids, null or not, have no effect. Null text
    is treated as empty, and long text is not truncated. Other input columns are ignored, and empty
    input returns no rows.
    """
    config = WindowSearch(
        window=min_bytes,
        shard_units=shard_bytes,
        unit_values=partial(np.frombuffer, dtype=np.uint8),
        units=lambda text: text,
        cut=_slice_bytes,
        search=partial(_find_repeated_spans, min_bytes),
    )

    def remove_spans(data: Column) -> Column:
        parts = slice_outside_spans(
            F.col("spans"), F.length(data), partial(_slice_bytes, data)
        )
        return F.array_join(parts.cast("array<string>"), "").cast("binary")

    return with_removed_spans(
        documents, find_duplicate_spans(documents, config)
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        let(F.col("text").cast("binary"), remove_spans).alias("kept"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 400-byte string and summarize the result for each document."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def compute_bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return each suffix's bucket pointer after sorting suffixes by their first ``depth`` bytes.

    Pointers are undefined for suffixes shorter than ``depth``.
    """
    size, sorted_depth = len(data), min(_Q, depth)
    qgrams = np.ndarray(size, ">u8", data + bytes(_Q), strides=(1,))
    keys = qgrams.astype(np.uint64) >> np.uint64(8 * (_Q - sorted_depth))
    pointer_bits = max(size - 1, 1).bit_length()
    pointers = np.zeros(size + depth, np.int64)
    unresolved = np.arange(size)
    while len(unresolved):
        order = keys.argsort()
        unresolved = unresolved[order]
        is_bucket_start = changes(keys[order])
        prev_pointers = pointers[unresolved]
        pointers[unresolved] = (
            prev_pointers
            + get_run_start_indices(is_bucket_start)
            - get_run_start_indices(changes(prev_pointers))
        )
        if sorted_depth == depth:
            break
        is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
        unresolved = unresolved[~is_singleton]
        # Pack as many pointers as fit into a sort key; the last one ends exactly at the new depth.
        next_depth = min(depth, sorted_depth * (64 // pointer_bits))
        keys = np.zeros(len(unresolved), np.uint64)
        for offset in [
            *range(0, next_depth - sorted_depth, sorted_depth),
            next_depth - sorted_depth,
        ]:
            keys = keys << np.uint64(pointer_bits) | pointers[offset:][unresolved].view(
                np.uint64
            )
        sorted_depth = next_depth
    return pointers[:size]


def _slice_bytes(data: Column, start: Column, length: Column) -> Column:
    return F.substring(data, start + 1, length)


def _find_repeated_spans(min_bytes: int, shard: pa.RecordBatch) -> Spans:
    texts = shard["text"].to_pylist()
    lengths = np.array([len(text) for text in texts])
    window_rows = np.repeat(np.arange(len(texts)), lengths - min_bytes + 1)
    # Only consider suffixes whose first min_bytes bytes lie within a single stretch.
    positions = np.arange(len(window_rows)) + window_rows * (min_bytes - 1)
    buckets = compute_bucket_pointers(b"".join(texts), min_bytes)[positions]
    is_repeated = (
        np.bincount(buckets, weights=shard["copies"].to_numpy()[window_rows])[buckets]
        > 1
    )
    run_starts = np.flatnonzero(changes(is_repeated) | changes(window_rows))
    run_lengths = np.diff(run_starts, append=len(window_rows))[is_repeated[run_starts]]
    run_starts = run_starts[is_repeated[run_starts]]
    span_rows = window_rows[run_starts]
    starts = positions[run_starts] - (np.cumsum(lengths) - lengths)[span_rows]
    return (
        span_rows,
        starts,
        starts + run_lengths + min_bytes - 1,
        np.zeros_like(span_rows),
    )
