from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from basketcast.llm.bpe import Vocabulary
from tests.llm import corpora


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    """Path to a sample corpus with a few hundred documents, their labels, and web pages."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> Vocabulary:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of rank files")
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> list[corpora.Document]:
    return corpora.stored(corpus_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="session")
def odd_rows() -> list[corpora.Document]:
    return corpora.make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession, odd_rows: list[corpora.Document]) -> DataFrame:
    return corpora.create_documents_df(spark, odd_rows)


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return corpora.create_documents_df(spark, [], "source")
