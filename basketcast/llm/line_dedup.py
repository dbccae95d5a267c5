"""Remove exact and near-duplicate lines using only DataFrame operations.

Near duplicates are found with a partition-based edit similarity join. A line of any length is
allowed one edit per 16 characters. A line allowed k edits is split into at least k + 2 segments,
and a similar line must contain all but k of them at nearly the same position. Only distinct lines
are joined. Pairs that share enough segments go through a length filter and, for short lines, a
character-count filter. Their texts are then fetched and verified with a banded edit distance.
Every step is exact, so there are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.corpus import (
    WHITESPACE_CHARS,
    id_sort_key,
    select_keyed_texts,
    let,
    read_table,
)
from basketcast.llm.edit_distance import (
    SPARE_SEGMENTS,
    allowed_edits,
    bounded_distance,
    character_sketch,
    length_band,
    surviving_segments,
)
from basketcast.llm.segment_join import shared_segments
from basketcast.operators.lookup import skew_safe_left_join
from basketcast.session import default_options, get_task_count
from basketcast.sources.scratch import materialize

# Number of lines sharing a join key that counts as a full bucket.
BUCKET_LINES = 1024

# Number of tasks a full bucket's comparisons are split across. Larger buckets use more tasks.
_TILES = 4

# For keys with more segments than this, lines are bucketed before any pairs are generated.
_FREQUENT_KEY_THRESHOLD = 16

# Each join batch shuffles as many characters as the distinct lines contain, with this minimum.
_CHARS_PER_BATCH = 2**25

# Compress the distinct lines because they stay on disk until the job ends.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

# Only sketch lines shorter than this: a 64-bit sketch filters poorly when many edits are allowed.
_SKETCH_CHARS = 128

# A line's text is identified by two independent 64-bit hashes.
_LINE_KEYS = ["line", "check"]
_FILTER_COLUMNS = ["length", "line", "sketch", "first"]
_PAIR_KEYS = ["earlier_line", "later_line"]


def dedup_lines(
    documents: DataFrame, max_edits: int | None = None, bucket_lines: int = BUCKET_LINES
) -> DataFrame:
    """Deduplicate lines, returning ``doc_id``, ``removed``, ``n_lines`` and the remaining ``text``.

    The result has one row per input row. Lines are split on ``\\n`` and ordered by document id
    (nulls last), then line number. A line is removed if an earlier input line is identical or
    similar, as defined by ``find_similar_lines``. Each entry in ``removed`` has the zero-based line
    ``number`` and an ``exact`` duplicate flag. Blank lines are always kept. Different texts with
    the same id are ordered by hash, and duplicate rows get the same result. Null text is treated as
    empty, and lines are compared without truncation. Other columns are ignored. Empty input returns
    no rows.
    """
    occurrences, distinct_lines = _index_lines(documents)
    pairs, buckets = _build_pairs_and_buckets(distinct_lines, max_edits, bucket_lines)
    near_duplicates = _find_near_duplicate_lines(
        distinct_lines, pairs, buckets, max_edits
    )
    duplicates = distinct_lines.select(*_LINE_KEYS, "first", "copies").join(
        near_duplicates, _LINE_KEYS, "left"
    )
    duplicates = duplicates.filter("copies > 1 OR near")
    removed_lines = (
        skew_safe_left_join(
            occurrences,
            materialize(duplicates),
            _LINE_KEYS,
            weight="copies",
            spread="place",
        )
        .withColumn("exact", F.col("place") > F.col("first"))
        .filter("exact OR near")
        .groupBy("place.doc")
        .agg(
            F.sort_array(F.collect_set(F.struct("place.number", "exact"))).alias(
                "removed"
            )
        )
    )

    def rebuild_text(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed.number")
        )
        text = F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")
        return F.struct(F.size(lines).cast("long").alias("n_lines"), text.alias("text"))

    return (
        select_keyed_texts(documents)
        .join(materialize(removed_lines), "doc", "left")
        .withColumn("removed", F.coalesce("removed", F.array()))
        .select(
            "doc.doc_id",
            "removed",
            F.inline(F.array(let(_split_lines(), rebuild_text))),
        )
    )


def find_similar_lines(
    documents: DataFrame, max_edits: int | None = None, bucket_lines: int = BUCKET_LINES
) -> DataFrame:
    """Return each pair of distinct, similar lines once, as ``line``, ``other`` and ``distance``.

    Two lines are similar if their edit distance is at most one per 16 characters of the shorter
    line, capped at ``max_edits`` if given.
    """
    distinct_lines = _index_lines(documents)[1]
    pairs, buckets = _build_pairs_and_buckets(distinct_lines, max_edits, bucket_lines)
    candidates = _select_candidate_pairs(
        distinct_lines,
        pairs,
        _join_probe_matches(buckets, buckets, max_edits),
        max_edits,
    )
    candidates = materialize(candidates)
    text_columns = ("earlier.text", "later.text")
    return _verify_pairs(
        _fetch_line_texts(distinct_lines, candidates), candidates, max_edits
    ).select(
        F.least(*text_columns).alias("line"),
        F.greatest(*text_columns).alias("other"),
        "distance",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one edit per 16 characters of an earlier line; return text and counts."""
    exact_count = F.size(F.filter("removed", lambda line: line.exact))
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("removed").cast("long").alias("n_removed"),
        exact_count.cast("long").alias("n_exact"),
        (F.size("removed") - exact_count).cast("long").alias("n_near"),
        "text",
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _index_lines(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the position (``place``) of every non-blank line, and a table of distinct lines.

    Each distinct line has its ``text``, ``first`` position and occurrence count (``copies``). They
    are materialized sorted by length so that a single length band can be read on its own.
    """
    position = F.struct(id_sort_key("doc.doc_id").alias("order"), "doc", "number")
    occurrences = (
        select_keyed_texts(documents)
        .select("doc", F.posexplode(_split_lines()).alias("number", "text"))
        .filter(F.col("text").rlike(f"[^{WHITESPACE_CHARS}]"))
        .select(
            position.alias("place"),
            F.xxhash64("text").alias("line"),
            F.xxhash64(F.octet_length("text"), "text").alias("check"),
            "text",
        )
    )
    distinct_lines = (
        occurrences.groupBy(*_LINE_KEYS, "text")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .withColumn("length", F.length("text"))
        .sortWithinPartitions("length")
    )
    with default_options(documents.sparkSession, _COMPRESSION_CONF):
        return occurrences.drop("text"), materialize(distinct_lines)


def _build_pairs_and_buckets(
    distinct_lines: DataFrame, max_edits: int | None, bucket_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Return pairs for rare keys, and buckets with filter columns and ``tiles`` for the rest."""
    if max_edits is not None and max_edits < 1:
        raise ValueError("max_edits must be at least 1")
    batch_chars = max(
        distinct_lines.agg(F.sum("length")).first()[0] or 0, _CHARS_PER_BATCH
    )
    pairs, entries = shared_segments(
        distinct_lines,
        max_edits,
        min(_FREQUENT_KEY_THRESHOLD, bucket_lines),
        batch_chars,
    )
    tile_counts = entries.groupBy("key").agg(
        F.ceil(F.count("*") * _TILES / bucket_lines).alias("tiles")
    )
    return pairs, materialize(
        entries.join(materialize(tile_counts.filter("tiles > 1")), "key", "left")
        .fillna(1, "tiles")
        .join(_get_filter_attributes(distinct_lines, entries, "line"), "line")
    )


def _find_near_duplicate_lines(
    distinct_lines: DataFrame,
    pairs: DataFrame,
    buckets: DataFrame,
    max_edits: int | None,
) -> DataFrame:
    """Return the lines that are near duplicates of an earlier line, flagged as ``near``.

    One match is enough, so each line's most likely candidate is verified first. The other
    candidates are checked only for lines that remain unmatched, which avoids generating all pairs
    in a cluster of similar lines.
    """

    def confirm_duplicates(lines: DataFrame, candidates: DataFrame) -> DataFrame:
        matched_lines = _verify_pairs(lines, candidates, max_edits).select("later.*")
        return materialize(
            matched_lines.select(*_LINE_KEYS, F.lit(True).alias("near")).distinct()
        )

    def exclude_matched(candidates: DataFrame, matched_lines: DataFrame) -> DataFrame:
        return candidates.join(
            matched_lines.selectExpr("line AS later_line"), "later_line", "anti"
        )

    top_bucket_pairs = materialize(_get_top_bucket_candidates(buckets))
    initial_matches = confirm_duplicates(
        _fetch_line_texts(distinct_lines, top_bucket_pairs), top_bucket_pairs
    )
    unmatched = buckets.join(initial_matches, "line", "anti")
    as_shorter = _join_probe_matches(unmatched, buckets, max_edits).filter(
        "a.first > b.first"
    )
    as_longer = _join_probe_matches(buckets, unmatched, max_edits).filter(
        "a.first <= b.first"
    )
    candidates = _select_candidate_pairs(
        distinct_lines, pairs, as_shorter.union(as_longer), max_edits
    )
    candidates = materialize(
        exclude_matched(candidates, initial_matches).join(
            top_bucket_pairs, _PAIR_KEYS, "anti"
        )
    )

    lines = _fetch_line_texts(distinct_lines, candidates)
    best_pairs = materialize(_select_best_candidates(candidates))
    best_matches = confirm_duplicates(lines, best_pairs)
    other_matches = confirm_duplicates(
        lines,
        exclude_matched(candidates, best_matches).join(best_pairs, _PAIR_KEYS, "anti"),
    )
    return initial_matches.union(best_matches).union(other_matches)


def _get_top_bucket_candidates(buckets: DataFrame) -> DataFrame:
    """Pair each line with the other line that is most often the earliest in its buckets."""
    earliest_lines = buckets.groupBy("key").agg(
        F.min_by("line", "first").alias("earlier_line"), F.count("*").alias("members")
    )
    return _select_best_candidates(
        skew_safe_left_join(
            buckets.select("key", "line"),
            earliest_lines,
            ["key"],
            weight="members",
            spread="line",
        )
        .filter("line <> earlier_line")
        .groupBy(F.col("line").alias("later_line"), "earlier_line")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= SPARE_SEGMENTS)
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    best_candidate = F.max_by("earlier_line", "shared").alias("earlier_line")
    return candidates.groupBy("later_line").agg(best_candidate)


def _verify_pairs(
    lines: DataFrame, pairs: DataFrame, max_edits: int | None
) -> DataFrame:
    """Return each pair within the edit limit once, as ``earlier``, ``later`` and ``distance``."""
    for side in ("earlier", "later"):
        line_struct = F.struct(*_LINE_KEYS, "length", "text").alias(side)
        line_lookup = lines.select(F.col("line").alias(f"{side}_line"), line_struct)
        pairs = pairs.join(line_lookup, f"{side}_line")
    # Repartition explicitly: Spark would coalesce by data size, but the comparison is CPU-bound.
    pairs = pairs.repartition(get_task_count(pairs.sparkSession), *_PAIR_KEYS)
    edit_limit = allowed_edits(F.least("earlier.length", "later.length"), max_edits)
    distance = bounded_distance(F.col("earlier.text"), F.col("later.text"), edit_limit)
    # Explode a single-element array so Spark does not recompute the distance for the filter.
    scored_pairs = pairs.select(
        "earlier", "later", F.explode(F.array(distance)).alias("distance")
    )
    return scored_pairs.filter(F.col("distance") <= edit_limit)


def _filter_referenced_lines(
    lines: DataFrame, references: DataFrame, *columns: str
) -> DataFrame:
    """Return the ``lines`` whose hash appears in any of the ``columns`` of ``references``."""
    referenced_keys = references.select(
        F.explode(F.array(*columns)).alias("line")
    ).distinct()
    return lines.join(materialize(referenced_keys), "line")


def _fetch_line_texts(distinct_lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the distinct lines that occur in ``pairs``, with their ``text`` and ``length``."""
    return materialize(
        _filter_referenced_lines(
            distinct_lines.select(*_LINE_KEYS, "length", "text"), pairs, *_PAIR_KEYS
        )
    )


def _get_filter_attributes(
    distinct_lines: DataFrame, references: DataFrame, *columns: str
) -> DataFrame:
    """Return the prefilter attributes of the lines that appear in ``columns`` of ``references``."""
    is_short = F.col("length") < _SKETCH_CHARS
    text = F.col("text")
    lines = _filter_referenced_lines(
        distinct_lines.withColumn("text", F.when(is_short, text)), references, *columns
    )
    with_sketches = lines.withColumn("sketch", F.when(is_short, character_sketch(text)))
    return materialize(with_sketches.select(*_FILTER_COLUMNS))


def _passes_prefilters(max_edits: int | None) -> Column:
    """Check the length and character-count filters. Line ``b`` must be no shorter than ``a``."""
    edit_limit = allowed_edits(F.col("a.length"), max_edits)
    length_diff = F.col("b.length") - F.col("a.length")
    hamming_distance = F.expr("coalesce(bit_count(a.sketch ^ b.sketch), 0)")
    return (length_diff <= edit_limit) & (
        hamming_distance + length_diff <= 2 * edit_limit
    )


def _join_probe_matches(
    shorter: DataFrame, longer: DataFrame, max_edits: int | None
) -> DataFrame:
    """Join indexed lines ``a`` to probe lines ``b``, keeping pairs that pass both prefilters."""
    filter_attributes = F.struct(*_FILTER_COLUMNS)
    index = shorter.filter("listed > 0").select(
        "key",
        F.pmod("line", "tiles").alias("tile"),
        "listed",
        filter_attributes.alias("a"),
    )
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    probes = longer.filter("listed = 0").select(
        "key", all_tiles.alias("tile"), filter_attributes.alias("b")
    )
    return (
        index.join(probes, ["key", "tile"])
        .filter(_passes_prefilters(max_edits))
        .filter("a < b")
    )


def _select_candidate_pairs(
    distinct_lines: DataFrame,
    pairs: DataFrame,
    probe_matches: DataFrame,
    max_edits: int | None,
) -> DataFrame:
    """Return the unique pairs that have enough ``shared`` segments and pass the prefilters."""
    length = F.col("a.length")
    band = length_band(F.col("b.length"))
    edit_limit = allowed_edits(length, max_edits)
    bucket_pairs = probe_matches.select(
        "a.line", "b.line", "listed", surviving_segments(length, band, edit_limit)
    )
    candidates = materialize(
        pairs.union(bucket_pairs)
        .groupBy("shorter", "longer")
        .agg(F.sum("listed").alias("shared"), F.min("needed").alias("needed"))
        .filter("shared >= needed")
    )
    filter_attributes = _get_filter_attributes(
        distinct_lines, candidates, "shorter", "longer"
    )
    for side, alias in (("shorter", "a"), ("longer", "b")):
        line_lookup = filter_attributes.select(
            F.col("line").alias(side), F.struct(*_FILTER_COLUMNS).alias(alias)
        )
        candidates = candidates.join(line_lookup, side)
    return candidates.filter(_passes_prefilters(max_edits)).selectExpr(
        "IF(a.first <= b.first, a.line, b.line) AS earlier_line",
        "IF(a.first <= b.first, b.line, a.line) AS later_line",
        "shared",
    )
