"""Remove passages that occur in an earlier document, using sharded Aho-Corasick automata.

Documents are split into ``stretches``, and each stretch is routed to the one shard whose passages
it can contain. Each shard verifies by exact word comparison which windows recur across documents,
and merges windows that always co-occur into passages. It compiles these into a word-level
automaton and scans its stretches to locate every occurrence. Automaton size does not grow with the
corpus, and each stretch is scanned by only one automaton.
"""

from __future__ import annotations

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    id_sort_key,
    let,
    read_table,
    words,
)
from basketcast.llm.stretches import (
    Spans,
    WindowSearch,
    find_duplicate_spans,
    slice_outside_spans,
    total_span_length,
    with_removed_spans,
)

MIN_WORDS = 50
SHARD_WORDS = 1 << 18


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns one row per input row with ``doc_id``, the removed word ``spans`` and the remaining
    ``text``. Spans are maximal, zero-based and end-exclusive.

    A word and its trailing whitespace are removed if the word is in a window of ``min_words`` that
    also occurs in an input document with a smaller id. Rows with equal ids are not deduplicated
    against each other, and null ids sort last. Null text is treated as empty, and long text is not
    truncated. Other input columns are ignored, and empty input returns no rows.
    """
    config = WindowSearch(
        window=min_words,
        shard_units=shard_words,
        unit_values=_hash_words,
        units=lambda text: words(text.cast("string")),
        cut=lambda *args: F.array_join(_slice_array(*args), " ").cast("binary"),
        search=partial(_locate_repeated_passages, min_words),
    )
    spans_to_remove = find_duplicate_spans(documents, config).filter(
        F.col("owner") < id_sort_key("doc.doc_id")
    )

    def remove_spans(tokens: Column) -> Column:
        parts = slice_outside_spans(
            F.col("spans"), F.size(tokens), partial(_slice_array, tokens)
        )
        return F.array_join(F.flatten(parts), "")

    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(f"[{WHITESPACE_CHARS}]*{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
    )
    cleaned_text = F.when(
        F.size("spans") > 0, let(words_with_whitespace, remove_spans)
    ).otherwise(F.col("text"))
    return with_removed_spans(documents, spans_to_remove).select(
        "doc_id", "spans", cleaned_text.alias("text")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word window found in an earlier document and summarize the result."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    with_counts = cleaned.select(
        "doc_id",
        total_span_length(F.col("spans")).alias("n_removed"),
        words(F.col("text")).alias("kept"),
    )
    return with_counts.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _slice_array(items: Column, start: Column, length: Column) -> Column:
    return F.slice(items, start + 1, length)


def _locate_repeated_passages(min_words: int, shard: pa.RecordBatch) -> Spans:
    tokenized = pc.split_pattern(shard["text"], " ")
    word_ids = tokenized.flatten().dictionary_encode().indices.to_numpy()
    lengths = tokenized.value_lengths().to_numpy()
    sequence = word_ids.tolist()

    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for start, length, owner in _verify_repeated_passages(
        shard, word_ids, lengths, min_words
    ):
        automaton.add_word(tuple(sequence[start : start + length]), (length, owner))
    matches = []
    if len(automaton):
        automaton.make_automaton()
        ends = np.cumsum(lengths).tolist()
        for row, (start, end) in enumerate(zip([0, *ends], ends)):
            for last_index, (length, owner) in automaton.iter(
                tuple(sequence[start:end])
            ):
                matches.append((row, last_index + 1 - length, last_index + 1, owner))
    return tuple(np.array(matches, np.int64).reshape(-1, 4).T.copy())


def _verify_repeated_passages(
    shard: pa.RecordBatch, word_ids: np.ndarray, lengths: np.ndarray, min_words: int
) -> list[list[int]]:
    """Return the start in ``word_ids``, length and owner of passages covering all repeated windows.

    Two windows belong to the same passage if they always co-occur, so every occurrence of a
    repeated window is part of its full passage. The owner is the first document that contains it.
    """
    rows = np.repeat(np.arange(len(lengths)), lengths - min_words + 1)
    positions = np.arange(len(rows)) + rows * (min_words - 1)
    window_buffer = pa.py_buffer(
        sliding_window_view(word_ids, min_words)[positions].ravel()
    )
    windows = pa.Array.from_buffers(
        pa.binary(4 * min_words), len(rows), [None, window_buffer]
    )
    window_ids = windows.dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        window_ids, return_index=True, return_counts=True
    )

    first, last = (shard[name].to_numpy()[rows] for name in ("first", "last"))
    owners = first[first_indices]
    last_docs = last[first_indices]
    np.minimum.at(owners, window_ids, first)
    np.maximum.at(last_docs, window_ids, last)

    next_ids = np.append(np.where(rows[1:] == rows[:-1], window_ids[1:], -1), -1)
    successors = next_ids[first_indices]
    successor_varies = (
        np.bincount(window_ids, weights=next_ids != successors[window_ids]) > 0
    )
    can_extend = (successors >= 0) & ~successor_varies & (counts[successors] == counts)

    # Window ids are assigned in order of first occurrence, so they are consecutive in a passage.
    starts = np.flatnonzero(np.append(True, ~can_extend[:-1]))
    passage_lengths = np.diff(starts, append=len(first_indices)) + min_words - 1
    passages = np.column_stack(
        [positions[first_indices[starts]], passage_lengths, owners[starts]]
    )
    return passages[owners[starts] < last_docs[starts]].tolist()
