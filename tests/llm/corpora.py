"""Small test corpora for the text operators. All text in this module is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    doc row key line place number start end spans kept size target copies weight rank identity
    fingerprint bucket root origin repeat token_ids judgement _salt _hot
""".split()

_SYLLABLES = "an be co di el fa gu hi jo ka lé mö ni or pu qua ri so tu ve".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random text with about ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    parts = []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        parts.append(word + rng.choices([" ", ". ", ".\n"], [27, 2, 1])[0])
    return "".join(parts).rstrip(". \n") + "."


def make_edge_case_documents() -> list[Document]:
    """Return documents that cover edge cases for the text operators.

    Includes nulls, blanks, shared passages, duplicate texts, rows and ids, and one very long text.
    """
    passage = generate_prose(1, 90)
    base_text = generate_prose(2, 400)
    return [
        (0, None),
        (1, ""),
        (2, " \t\n\x0b\x0c\r"),
        (3, "One"),
        (4, base_text),
        (5, base_text),
        (6, base_text.replace("a", "A")),
        (7, base_text.replace("é", "É")),
        (8, base_text + " Coda."),
        (9, base_text.replace(" ", "  \t")),
        (10, f"{generate_prose(3, 70)} {passage}\n{generate_prose(4, 20)}"),
        (11, f"{passage} {generate_prose(5, 60)}"),
        (-12, f"{generate_prose(6, 30)}\n\n{passage}"),
        (13, f"{generate_prose(7, 80)}\n" * 2),
        (14, "la " * 3000),
        (15, "x" * 5000),
        (16, "no break here\x1c\x85 \x00 🙂🙂 日本語 " + generate_prose(8, 60)),
        (17, generate_prose(9, 100)),
        (17, generate_prose(9, 100)),
        (18, generate_prose(10, 70)),
        (18, generate_prose(11, 70)),
        (None, generate_prose(10, 70)),
        (None, generate_prose(12, 70)),
        (None, None),
        (2**62, f"{generate_prose(13, 20_000)} {passage}"),
    ]


def create_documents_df(
    spark: SparkSession, documents: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text``, extra string columns and ``CONFLICTING_COLUMNS``."""
    columns = ["doc_id", "text", *extra_columns]
    schema = pa.schema(
        [(name, pa.string() if i else pa.int64()) for i, name in enumerate(columns)]
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in documents], schema)
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns({c: F.lit(c) for c in CONFLICTING_COLUMNS})
    )


def stored(data_dir: str | Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert rows match in any order, counting duplicates. Arrays and structs compare as tuples."""
    assert Counter(map(_to_hashable, actual_df.collect())) == Counter(
        map(_to_hashable, expected)
    )


def _to_hashable(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value
