"""Byte-level BPE encoding and decoding without a shuffle."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.batches import changes
from basketcast.llm.corpus import doc_id, read_table, text_or_empty
from basketcast.llm.rank_queue import MergeRanks, merge_pieces
from basketcast.sources import files

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Approximate bytes of text per slice. Each distinct pre-token is encoded once per slice.
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id, which is also their merge rank, and the pre-tokenization pattern."""

    tokens: Sequence[bytes]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_RANK_FILE}"
        lines = [
            line.rpartition(" ")
            for line in files.read_text(spark, path).splitlines()
            if line
        ]
        if not lines:
            raise FileNotFoundError(f"no ranks in {path}")
        tokens_by_rank = {
            int(rank): base64.b64decode(token) for token, _, rank in lines
        }
        return cls(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)],
            pattern,
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document's full text, returning ``doc_id`` and ``token_ids`` per input row.

    Special token strings are treated as ordinary text. Null or empty text produces no ids.
    Pre-tokens are merged without a length limit, and ties between pairs go to the leftmost. Rows
    are encoded independently, so duplicate rows and null ids pass through. Other columns are
    ignored. Empty input returns no rows.
    """
    return _encode_documents(
        documents, vocabulary, lambda ids: {"token_ids": ids}, "token_ids array<int>"
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token id arrays to bytes. Null arrays return null; unknown ids raise an error."""
    tokens = pa.array(vocabulary.tokens, pa.binary())

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, tokens)

    return F.arrow_udf(decode_batch, "binary")(token_ids)


def compute_round_trip_digests(
    documents: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return ``encode`` output plus the token count and SHA-256 of the ids and the decoded text.

    Ids are hashed as little-endian unsigned 32-bit integers. Each slice is decoded on the same
    worker that encoded it.
    """
    tokens = pa.array(vocabulary.tokens, pa.binary())

    def build_digest_columns(ids: pa.ListArray) -> dict[str, pa.Array]:
        return {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": _compute_sha256_digests(
                row.values.to_numpy().astype("<u4") for row in ids
            ),
            "decoded_sha256": _compute_sha256_digests(
                text.as_buffer() for text in _decode_ids(ids, tokens)
            ),
            "token_ids": ids,
        }

    schema = (
        "n_tokens long, ids_sha256 string, decoded_sha256 string, token_ids array<int>"
    )
    return _encode_documents(documents, vocabulary, build_digest_columns, schema)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return compute_round_trip_digests(documents, Vocabulary.load(spark)).drop(
        "token_ids"
    )


def _encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    build_columns: Callable[[pa.ListArray], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Return each ``doc_id`` with the columns that ``build_columns`` derives from its token ids."""
    ranks = MergeRanks(vocabulary.tokens)
    pattern = vocabulary.pattern

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = regex.compile(pattern)
        for batch_slice in itertools.chain.from_iterable(map(_slice_batch, batches)):
            ids = _encode_texts(batch_slice["text"], splitter, ranks)
            yield pa.record_batch(
                {"doc_id": batch_slice["doc_id"], **build_columns(ids)}
            )

    texts = documents.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(encode_batches, f"doc_id long, {schema}")


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _SLICE_BYTES
    for start, end in itertools.pairwise(
        [*np.flatnonzero(changes(slice_ids)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def _encode_texts(
    texts: pa.Array, splitter: regex.Pattern, ranks: MergeRanks
) -> pa.ListArray:
    piece_to_index: dict[str, int] = defaultdict(itertools.count().__next__)
    piece_indices, text_offsets = array("i"), [0]
    for text in texts:
        pieces = splitter.findall(
            text.as_py().decode(errors="surrogateescape"), concurrent=False
        )
        piece_indices.extend(map(piece_to_index.__getitem__, pieces))
        text_offsets.append(len(piece_indices))
    distinct_pieces = [
        piece.encode(errors="surrogateescape") for piece in piece_to_index
    ]
    ids, offsets = merge_pieces(distinct_pieces, ranks)
    ids_by_piece = pa.ListArray.from_arrays(
        offsets.astype(np.int32), ids.astype(np.int32)
    )
    ordered_ids = ids_by_piece.take(np.frombuffer(piece_indices, np.int32))
    return pa.ListArray.from_arrays(
        ordered_ids.offsets.take(text_offsets), ordered_ids.values
    )


def _decode_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    token_bytes = pa.ListArray.from_arrays(
        ids.offsets, tokens.take(ids.values), mask=ids.is_null()
    )
    return pc.binary_join(token_bytes, b"")


def _compute_sha256_digests(buffers: Iterable[np.ndarray | pa.Buffer]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )
