"""Co-locate all occurrences of each fixed-length window in shards of bounded size.

A window's *anchor* is its minimizer, the n-gram with the smallest hash, so identical windows have
the same anchor regardless of position. Consecutive windows with the same anchor form a *stretch*.
Stretches are partitioned by anchor, and an exact search within each shard compares their content;
hashes are used only for partitioning. Three optimizations limit the data volume:

- A stretch whose anchor occurs only once cannot contain a duplicate, so its text is not extracted.
- Identical stretches are deduplicated and searched once, along with their copy count.
- A skewed anchor with too many distinct stretches, as at the boundaries of a passage shared by
  many documents, is split by re-anchoring those stretches with longer n-grams. At the last level
  the n-gram is the whole window, and each anchor has one stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.llm.batches import changes, apply_text_udf, rebatch_by_key
from basketcast.llm.corpus import id_sort_key, select_keyed_texts, let
from basketcast.operators.lookup import skew_safe_left_join
from basketcast.sources.scratch import materialize

# Must be odd so that its powers are never zero modulo 2**64.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Text is hashed in chunks whose positions fit into this many low bits of a sort key.
_POSITION_BITS = 20
# Periodic text can repeat one anchor indefinitely, so stretches are split every 2**11 units.
_STRETCH_BITS = 11
_STRETCHES_PER_BATCH = 96

# Parallel arrays: stretch row index in the shard, start, end, and owner id sort key (0 if none).
Spans = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WindowSearch:
    """Configuration for a duplicate-window search over units such as bytes or words.

    Attributes:
        window: Window length in units.
        shard_units: Maximum total length of one anchor's distinct stretches in a shard.
        unit_values: Encodes a text's units as unsigned integers; equal units get equal values.
        units: Converts a binary text column to a column of units.
        cut: Slices a column of units by zero-based start and length, returning bytes.
        search: Finds spans in a shard, a batch of distinct stretches. Each row has its ``text``,
            number of ``copies``, and the ``first`` and ``last`` id sort keys of its documents.
    """

    window: int
    shard_units: int
    unit_values: Callable[[bytes], np.ndarray]
    units: Callable[[Column], Column]
    cut: Callable[[Column, Column, Column], Column]
    search: Callable[[pa.RecordBatch], Spans]

    def __post_init__(self) -> None:
        if not 1 <= self.window <= 2 ** (_POSITION_BITS - 1):
            raise ValueError(
                f"a window has between 1 and {2 ** (_POSITION_BITS - 1)} units"
            )


def find_duplicate_spans(documents: DataFrame, config: WindowSearch) -> DataFrame:
    """Return ``doc``, ``start``, ``end`` and ``owner`` for every span the search finds."""
    sort_key = id_sort_key("doc.doc_id")
    texts = select_keyed_texts(documents).select(
        F.col("doc").alias("key"),
        F.col("text").cast("binary"),
        F.lit(1).alias("copies"),
        sort_key.alias("first"),
        sort_key.alias("last"),
    )
    return _find_spans_by_key(
        texts, config, slack=config.window * 2 // 3
    ).withColumnRenamed("key", "doc")


def with_removed_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and sorted ``spans``, merging any that touch."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    merged = _merged(spans, "doc").groupBy("doc").agg(sorted_spans.alias("spans"))
    return (
        select_keyed_texts(documents)
        .join(merged, "doc", "left")
        .select("doc.doc_id", "text", F.coalesce("spans", F.array()).alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def slice_outside_spans(
    spans: Column, size: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Map ``slice_fn(start, length)`` over the gaps before, between and after sorted spans."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], size)
    return F.zip_with(starts, ends, lambda start, end: slice_fn(start, end - start))


def _merged(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge overlapping or adjacent spans within each group into one ``start`` and ``end``."""
    window_spec = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(*group_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _find_spans_by_key(texts: DataFrame, config: WindowSearch, slack: int) -> DataFrame:
    """Find spans per ``key``, partitioning by n-grams ``slack`` units shorter than a window."""
    stretches = materialize(
        _extract_stretches(
            texts, _find_recurring_stretches(texts, config, slack), config
        )
    )
    deduped = materialize(
        stretches.groupBy("anchor", "digest", "length", "text").agg(
            F.sum("copies").alias("copies"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    anchor_sizes = deduped.groupBy("anchor").agg(F.sum("length").alias("units"))
    skewed_anchors = materialize(
        anchor_sizes.filter(F.col("units") > config.shard_units)
    )
    if not slack or skewed_anchors.isEmpty():
        spans = _search_stretches(deduped, config)
    else:
        flagged = materialize(
            skew_safe_left_join(
                deduped, skewed_anchors, ["anchor"], "units", spread="digest"
            )
        )
        skewed_rows = flagged.filter("units IS NOT NULL").withColumnRenamed(
            "digest", "key"
        )
        skewed_spans = _find_spans_by_key(
            skewed_rows.select(*texts.columns), config, slack // 8
        )
        # Merge before the join to avoid replicating many short spans for each copy of a stretch.
        skewed_spans = _merged(skewed_spans, "key", "copies", "owner").drop("run")
        spans = _search_stretches(flagged.filter("units IS NULL"), config).unionByName(
            skewed_spans
        )
    spans_by_stretch = spans.groupBy(F.col("key").alias("digest")).agg(
        F.max("copies").alias("uses"),
        F.collect_list(F.struct("start", "end", "owner")).alias("spans"),
    )
    occurrences = stretches.select("key", "copies", "offset", "digest")
    return (
        skew_safe_left_join(
            occurrences,
            materialize(spans_by_stretch),
            ["digest"],
            weight="uses",
            spread="key",
        )
        .select("key", "copies", "offset", F.inline("spans"))
        .withColumns(
            {bound: F.col("offset") + F.col(bound) for bound in ("start", "end")}
        )
        .drop("offset")
    )


def _find_recurring_stretches(
    texts: DataFrame, config: WindowSearch, slack: int
) -> DataFrame:
    """Collect, per ``key``, the anchor, offset and length of stretches with a repeated anchor."""
    anchored = apply_text_udf(
        partial(_anchor_text, config.unit_values, config.window, slack),
        F.col("text"),
        "anchor array<long>, offset array<int>, length array<int>, sightings array<int>",
    )
    stretches = materialize(
        texts.select("key", "copies", anchored.alias("found"))
        .select("key", "copies", "found.*")
        .select(
            "key",
            "copies",
            F.inline(F.arrays_zip("anchor", "offset", "length", "sightings")),
        )
    )
    anchor_counts = stretches.groupBy("anchor").agg(
        F.expr("sum(copies * sightings)").alias("seen")
    )
    return materialize(
        skew_safe_left_join(
            stretches,
            materialize(anchor_counts.filter("seen > 1")),
            ["anchor"],
            "seen",
            spread="key",
        )
        .filter("seen IS NOT NULL")
        .groupBy("key")
        .agg(F.collect_set(F.struct("offset", "length", "anchor")).alias("wanted"))
    )


def _extract_stretches(
    texts: DataFrame, candidates: DataFrame, config: WindowSearch
) -> DataFrame:
    def add_stretch_text(units: Column) -> Column:
        return F.transform(
            F.sort_array("wanted"),
            lambda s: s.withField("text", config.cut(units, s["offset"], s["length"])),
        )

    stretches = let(config.units(F.col("text")), add_stretch_text)
    return (
        texts.join(candidates, "key")
        .select("key", "copies", "first", "last", F.inline(stretches))
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    )


def _search_stretches(stretches: DataFrame, config: WindowSearch) -> DataFrame:
    search = config.search

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "anchor", _STRETCHES_PER_BATCH):
            rows, starts, ends, owners = search(shard)
            yield pa.record_batch(
                {
                    "key": shard["digest"].take(rows),
                    "copies": shard["copies"].take(rows),
                    "start": starts.astype(np.int32),
                    "end": ends.astype(np.int32),
                    "owner": owners,
                }
            )

    return (
        stretches.select("anchor", "digest", "text", "copies", "first", "last")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            search_shards, "key binary, copies long, start int, end int, owner long"
        )
    )


def _anchor_text(
    unit_values: Callable[[bytes], np.ndarray], window: int, slack: int, text: bytes
) -> tuple:
    """Return each stretch's anchor, offset, length and anchor occurrence count (capped at 2)."""
    values = unit_values(text)
    step = 2**_POSITION_BITS - window + 1
    chunks = []
    for base in range(0, len(values) - window + 1, step):
        hashes = _hash_ngrams(values[base : base + 2**_POSITION_BITS], window - slack)
        anchor_pos = _leftmost_minima(hashes, slack + 1)
        change_indices = np.flatnonzero(changes(anchor_pos))
        anchor_pos = anchor_pos[change_indices]
        starts = np.flatnonzero(
            changes(hashes[anchor_pos]) | changes(anchor_pos >> _STRETCH_BITS)
        )
        offsets = change_indices[starts]
        lengths = np.diff(offsets, append=len(hashes) - slack) + window - 1
        fields = (
            base + offsets,
            lengths,
            np.minimum(np.diff(starts, append=len(anchor_pos)), 2),
        )
        chunks.append(
            (hashes[anchor_pos[starts]].view(np.int64), *np.array(fields, np.int32))
        )
    return tuple(map(np.concatenate, zip(*chunks))) if chunks else ([], [], [], [])


def _hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram by iteratively combining the hashes of two shorter n-grams."""
    hashes = values.astype(np.uint64)
    current_size = 1
    factor = _HASH_MULTIPLIER
    while current_size < ngram_size:
        shift = min(current_size, ngram_size - current_size)
        hashes = hashes[:-shift] * np.uint64(factor) + hashes[shift:]
        current_size = current_size + shift
        factor = factor * factor % 2**64
    return hashes * np.uint64(_HASH_MULTIPLIER)


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of hashes, comparing only high bits."""
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        keys = np.minimum(keys[:-shift], keys[shift:])
        current_width = current_width + shift
    return (keys & position_mask).view(np.int64)
