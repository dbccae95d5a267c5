"""Quality filter: label lines as content or boilerplate and keep documents that are mostly content.

A linear-chain conditional random field (CRF) labels the lines, so headings and short sentences tend
to get the same label as their neighbours. Each document is scored independently, so evaluation
needs no shuffle and a good document is not penalized for having duplicates.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.batches import apply_text_udf
from basketcast.llm.corpus import doc_id, read_table, text_or_empty
from basketcast.llm.crf import ChainCrf, fit_chain_crf

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 2000

# Prior weight of each line feature, used as both the initial value and the regularization target.
# Rate features are multiplied by ``log_words`` so that a long line outweighs its neighbours.
PRIOR_WEIGHTS = {
    "constant": 0.5,
    "ends_sentence": 1.0,
    "repeats_earlier_line": -1.0,
    "log_words": 0.5,
    "symbols_per_word": -3.0,
    "exclamations_per_word": -2.0,
    "capitals_per_byte": -2.0,
    "digits_per_byte": -2.0,
    "stutters_per_word": -4.0,
}

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.?!"”。')

_QUALITY_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>
"""


def evaluate_quality(
    documents: DataFrame, model: ChainCrf, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Return ``doc_id``, quality metrics and a ``kept`` flag for each input row.

    ``base_failed`` flags documents with fewer than ten words, or with over 20% of their words in
    repeated 5-grams. Any other document is kept if ``content_share``, the fraction of its words on
    content lines, is at least ``min_content_share``. ``boilerplate_lines`` holds the zero-based
    numbers of the other lines. Null or empty text has no words and fails. Each row is evaluated
    independently and in full, so long texts, duplicate rows and null ids need no special handling.
    Other columns are ignored. Empty input returns no rows.
    """
    metrics = documents.select(
        doc_id(), _quality_metrics_column(model, min_content_share).alias("judgement")
    )
    return metrics.select("doc_id", "judgement.*")


def drop_low_quality(
    documents: DataFrame, model: ChainCrf, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all columns unchanged."""
    return documents.filter(_quality_metrics_column(model, min_content_share)["kept"])


def train_line_model(
    documents: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> ChainCrf:
    """Fit the line model on at most ``max_documents`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Rows with a null are skipped, and a
    document with multiple labels uses the lowest. Lines inherit their document's label. Since bad
    documents also contain good lines, an initial fit on shuffled lines relabels those that score as
    content without context. With no labelled documents, the model uses ``PRIOR_WEIGHTS``.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy(doc_id())
        .agg((F.min(F.col("quality").cast("int")) > 0).alias("good"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    training_data = (
        documents.select(doc_id(), text_or_empty())
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64("doc_id").alias("order"), "good")
        .agg(F.min("text").alias("text"))
        .select(
            "order",
            "good",
            apply_text_udf(_extract_flat_features, F.col("text"), "array<double>"),
        )
    )
    _, doc_labels, doc_features = training_data.toArrow().sort_by("order").columns
    doc_features = doc_features.combine_chunks()
    line_features = doc_features.flatten().to_numpy().reshape(-1, len(PRIOR_WEIGHTS))
    line_labels = np.repeat(
        doc_labels.to_numpy(),
        doc_features.value_lengths().to_numpy() // len(PRIOR_WEIGHTS),
    )
    return _fit_line_crf(line_features, line_labels)


def train_line_model_from_folder(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the line model on the ``documents`` and ``labels`` tables in ``data_dir``."""
    return train_line_model(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality from its word counts and content share."""
    documents = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        documents, train_line_model_from_folder(spark, data_dir)
    ).drop("boilerplate_lines")


def _fit_line_crf(features: np.ndarray, in_good_document: np.ndarray) -> ChainCrf:
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    permutation = np.random.default_rng(0).permutation(len(features))
    no_context_model = fit_chain_crf(
        [(features[permutation], in_good_document[permutation])], prior
    )
    is_content = in_good_document.copy()
    is_content[permutation] |= no_context_model.decode(features[permutation])
    return fit_chain_crf([(features, is_content)], prior)


def _quality_metrics_column(model: ChainCrf, min_content_share: float) -> Column:
    return apply_text_udf(
        partial(_judge, model, min_content_share),
        text_or_empty(),
        _QUALITY_METRICS_SCHEMA,
    )


def _judge(model: ChainCrf, min_content_share: float, text: bytes) -> tuple:
    lines = _split_nonblank_lines(text)
    words = [word for _, _, line_words in lines for word in line_words]
    labels = model.decode(_extract_line_features(lines))
    boilerplate = [line for line, is_content in zip(lines, labels) if not is_content]
    content_word_count = len(words) - sum(
        len(line_words) for _, _, line_words in boilerplate
    )
    content_share = content_word_count / max(len(words), 1)
    repeated_word_count = _count_repeated_words(words)
    base_failed = len(
        words
    ) < MIN_WORDS or 100 * repeated_word_count > MAX_REPEAT_PERCENT * len(words)
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        _count_characters(text, _SYMBOLS),
        len(lines) - len({line for _, line, _ in lines}),
        repeated_word_count,
        base_failed,
        not base_failed and content_share >= min_content_share,
        content_share,
        [line_number for line_number, _, _ in boilerplate],
    )


def _split_nonblank_lines(text: bytes) -> list[tuple[int, bytes, list[bytes]]]:
    """Return the line number, text and words of each non-blank line."""
    numbered_lines = enumerate(text.split(b"\n"))
    return [
        (line_number, line, words)
        for line_number, line in numbered_lines
        if (words := line.split())
    ]


def _extract_line_features(lines: list[tuple[int, bytes, list[bytes]]]) -> np.ndarray:
    rows, seen = [], set()
    for _, line, words in lines:
        rates = (
            min(_count_characters(line, _SYMBOLS) / len(words), 1.0),
            min(line.count(b"!") / len(words), 1.0),
            _count_characters(line, _CAPITALS) / len(line),
            _count_characters(line, _DIGITS) / len(line),
            sum(map(operator.eq, words, words[1:])) / len(words),
        )
        log_words = math.log1p(len(words))
        flags = (1.0, words[-1].endswith(_SENTENCE_ENDS), line in seen)
        rows.append([*flags, log_words, *[rate * log_words for rate in rates]])
        seen.add(line)
    return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))


def _extract_flat_features(text: bytes) -> np.ndarray:
    return _extract_line_features(_split_nonblank_lines(text)).ravel()


def _count_characters(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once in the text."""
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.__getitem__, ngrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))
