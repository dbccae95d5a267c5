"""Tests for credential detection. All keys, passwords and hosts in this file are fake."""

from __future__ import annotations

import re

import pytest

from basketcast.llm.credentials import find_credentials, secret_spans
from tests.llm.brute_force import sha256
from tests.llm.corpora import assert_rows, create_documents_df

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "MadeUp0Key" * 4
HEX_DIGITS = "0123456789abcdef"

STRONG_PATTERNS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}


def summarize_strong_matches(text: str) -> tuple:
    matches = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern) in enumerate(STRONG_PATTERNS.items())
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex or 0]) >= (12, 18, 16)[pattern_index]
    )
    counts = (
        sum(pattern_index == i for _, pattern_index, _ in matches) for i in range(3)
    )
    return *counts, sha256(",".join(span for _, _, span in matches))


def assert_spans(spark, cases: dict[str, list[tuple]], **options) -> None:
    texts = list(cases)
    credentials_df = find_credentials(
        create_documents_df(spark, list(enumerate(texts))), **options
    )
    for doc_id, spans in credentials_df.collect():
        text = texts[doc_id]
        assert [(s.kind, text[s.start : s.end], s.linked) for s in spans] == cases[
            text
        ], text


def test_finds_strong_matches_in_edge_cases_and_corpus(
    spark, odd_rows, corpus, tmp_path
):
    texts = [
        f"🙂é TOKEN\"  :  '{HEX_DIGITS}' and Api_Key={FAKE_ACCESS_KEY}{FAKE_ACCESS_KEY}",
        f"token=token: {HEX_DIGITS[:15]} secret={'x' * 11} passwd={'x' * 12} {FAKE_ACCESS_KEY[:17]} {FAKE_ACCESS_KEY[:18]}",
        f"ſecret={'x' * 12} toKen={'x' * 12} password\t={'x' * 12}",
        f"{HEX_DIGITS} " * 3000,
    ]
    rows = [*odd_rows, *corpus, *enumerate(texts), (0, texts[0]), (None, texts[1])]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    summary_df = secret_spans(spark, str(tmp_path)).drop("spans", "n_linked")
    assert_rows(
        summary_df,
        [(doc_id, *summarize_strong_matches(text or "")) for doc_id, text in rows],
    )


@pytest.mark.parametrize("distance", [300, None])
def test_weak_matches_are_reported_only_when_linked(spark, distance):
    cases = {
        FAKE_SECRET: [],
        "user=alice at https://db.example.com": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY, True),
            ("key_blob", FAKE_SECRET, True),
        ],
        f"{FAKE_SECRET}{' ' * 300}{FAKE_ACCESS_KEY}": [
            ("key_blob", FAKE_SECRET, True),
            ("access", FAKE_ACCESS_KEY, True),
        ],
        f"{FAKE_SECRET}{' ' * 301}{FAKE_ACCESS_KEY}": [
            ("access", FAKE_ACCESS_KEY, False)
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY, False)],
        "[one]\nuser=alice\n[two]\npwd=made-up": [],
        "host: db.example.com\nlogin=alice; password=made-up": [
            ("endpoint", "host: db.example.com", True),
            ("account", "login=alice", True),
            ("short_password", "password=made-up", True),
        ],
        "mysql://alice:made-up@db.example.com:3306/shop": [
            ("url_login", "://alice:made-up", True),
            ("url_host", "@db.example.com:3306", True),
        ],
        f"https://example.com/?id={HEX_DIGITS}": [("hex", HEX_DIGITS, False)],
    }
    if distance is None:
        for gap in (301, 50_000):
            cases[f"{FAKE_SECRET}{' ' * gap}{FAKE_ACCESS_KEY}"] = cases[
                f"{FAKE_SECRET}{' ' * 300}{FAKE_ACCESS_KEY}"
            ]
    assert_spans(spark, cases, link_distance=distance)


def test_links_matches_of_any_length_within_scope(spark):
    session_id = "ASIA" + "MADEUP00" * 2
    token = FAKE_SECRET * 30
    url = "https://example.com/" + "x." * 3000
    login = f"://{'u' * 200}:{'made-up' * 100}"
    cases = {
        f"{session_id} {token}": [
            ("session_id", session_id, True),
            ("key_blob", token, True),
        ],
        f"{url} {FAKE_SECRET}": [
            ("endpoint", url, True),
            ("key_blob", FAKE_SECRET, True),
        ],
        f"redis{login}@example.com redis{login}@example.com": 2
        * [("url_login", login, True), ("url_host", "@example.com", True)],
        f"user=alice {'and so on ' * 500}{FAKE_SECRET}": [
            ("account", "user=alice", True),
            ("key_blob", FAKE_SECRET, True),
        ],
        f"{session_id}\n\n{token}": [],
    }
    assert_spans(spark, cases)


def test_empty_table(no_documents):
    assert find_credentials(no_documents).collect() == []
