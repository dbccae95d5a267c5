from __future__ import annotations

import itertools
import random
import struct

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from basketcast.llm.bpe import Vocabulary, decode, encode, token_round_trip
from basketcast.llm.rank_queue import MergeRanks, RankQueue, merge_pieces
from tests.llm.brute_force import sha256
from tests.llm.corpora import assert_rows, create_documents_df, generate_prose


def make_tiktoken_encoder(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def test_edge_cases_match_tiktoken_and_round_trip(spark, odd_rows, vocabulary):
    whitespace_text = "".join(
        f"a{chr(code)}{chr(code)} b" for code in [*range(256), *range(0x2000, 0x2060)]
    )
    rows = [
        *odd_rows,
        (30, "It's <|endoftext|> they'LL  \n\n 12345 ½²"),
        (31, whitespace_text),
    ]
    encoded_df = encode(create_documents_df(spark, rows), vocabulary)
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    assert_rows(
        encoded_df.withColumn("decoded", decode(F.col("token_ids"), vocabulary)),
        [
            (doc_id, tiktoken_encode(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_corpus_matches_tiktoken_and_round_trips(spark, corpus_dir, corpus, vocabulary):
    encoded = map(make_tiktoken_encoder(vocabulary), (text for _, text in corpus))
    expected = [
        (doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text))
        for (doc_id, text), ids in zip(corpus, encoded)
    ]
    assert_rows(token_round_trip(spark, corpus_dir), expected)


def test_long_pre_token_matches_tiktoken(vocabulary):
    text = "".join(filter(str.isalpha, generate_prose(1, 8000))) + "a" * 10_001
    ids, offsets = merge_pieces([text.encode()], MergeRanks(vocabulary.tokens))
    assert ids.tolist() == make_tiktoken_encoder(vocabulary)(text)
    assert offsets.tolist() == [0, len(ids)]


@pytest.mark.parametrize("seed", range(8))
def test_merges_match_tiktoken_with_random_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(t) for size in range(2, 6) for t in itertools.product(b"ab", repeat=size)
    ]
    vocabulary = Vocabulary(
        [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 35)
    )
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 60))) for _ in range(40)]
    ids, offsets = merge_pieces(
        [text.encode() for text in texts], MergeRanks(vocabulary.tokens)
    )
    merged = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert merged == list(map(make_tiktoken_encoder(vocabulary), texts))


def test_queue_pops_lowest_rank_across_bitmap_words():
    queue = RankQueue(300_000)
    for position, rank in enumerate([299_999, 64, 4096, 63, 64, 0]):
        queue.push(rank, np.array([position]))
    popped = [
        (rank, positions.tolist())
        for rank, positions in (queue.pop() for _ in range(5))
    ]
    assert popped == [(0, [5]), (63, [3]), (64, [1, 4]), (4096, [2]), (299_999, [0])]
    assert not queue


def test_empty_and_null_input(spark, no_documents, vocabulary):
    assert encode(no_documents, vocabulary).collect() == []
    assert_rows(encode(create_documents_df(spark, [(1, None)]), vocabulary), [(1, [])])
    null_ids = F.lit(None).cast("array<int>")
    assert_rows(spark.range(1).select(decode(null_ids, vocabulary)), [(None,)])


def test_missing_rank_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Vocabulary.load(spark, str(tmp_path / "absent.tiktoken"))
