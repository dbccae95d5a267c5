"""Shared helpers for text operators: table loading, word tokenization and document keys.

Operators read only the columns they reference, so extra columns cannot cause name conflicts.
Null text is treated as empty. A ``doc_id`` may be null or duplicated, so results are keyed on
the id and a hash of the text. This stops joins from matching the wrong text or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The six ASCII whitespace characters, matching the delimiters used by bytes.split().
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def document_key() -> Column:
    """Build the ``doc`` join key, a non-null struct that matches even when ``doc_id`` is null."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(document_key(), text_or_empty())


def id_sort_key(id_col: Column | str) -> Column:
    """Return a numeric sort key that orders documents by id with nulls last."""
    return F.coalesce(id_col, F.lit(_MAX_ID))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def join_selected_documents(
    documents: DataFrame, selections: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Join each row of ``selections`` to its document, with all columns in the ``row`` struct.

    ``selections`` must be unique on ``doc`` and ``extra_keys``. Documents that share the same
    join keys are deduplicated deterministically.
    """
    keyed = documents.select(F.struct("*").alias("row"), document_key(), *extra_keys)
    join_keys = keyed.columns[1:]
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated = keyed.withColumn("repeat", F.row_number().over(dedup_window)).filter(
        "repeat = 1"
    )
    return deduplicated.drop("repeat").join(selections, join_keys)
