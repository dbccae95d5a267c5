"""Columnar Parquet encoding with PyArrow in tasks, with Spark writing and committing the files.

Spark's built-in writers work row by row and incur overhead for every cell, even nulls. With
hundreds of columns, that costs several times as much as computing the values.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from basketcast.sources import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Binary column holding one encoded file per row.
FILE_COLUMN = "file"

# Magic bytes at the end of every Parquet file.
_PARQUET_MAGIC = "PAR1"

# Omit the Arrow schema so that all readers load dictionary arrays as regular columns.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "store_schema": False,
    "write_batch_size": 8192,
}

# A fast compression level is sufficient for runs of identical values.
_RUNS_COMPRESSION_LEVEL = -5


def encode(
    table: pa.Table, key_columns: Sequence[str], plain_columns: Sequence[str] = ()
) -> bytes:
    """Encode ``table`` as a ``FILE_COLUMN`` value, with statistics for lookups by ``key_columns``.

    Dictionary encoding is disabled for ``plain_columns``. This saves a hash lookup per cell and
    suits long runs of identical values, which already compress well.
    """
    sink = pa.BufferOutputStream()
    dictionary_columns = sorted(set(table.column_names).difference(plain_columns))
    column_options = {
        "use_dictionary": dictionary_columns,
        "compression_level": dict.fromkeys(plain_columns, _RUNS_COMPRESSION_LEVEL),
    }
    pq.write_table(
        table,
        sink,
        write_statistics=list(key_columns),
        **column_options,
        **_PARQUET_OPTIONS,
    )
    return sink.getvalue()[: -len(_PARQUET_MAGIC)].to_pybytes()


def create_file_writer(encoded_df: DataFrame) -> DataFrameWriter:
    """Create a writer that saves each ``FILE_COLUMN`` value as a Parquet file on any Hadoop file system.

    Spark has no binary sink, so this uses the text sink, which copies each row's bytes and appends
    a line separator. The separator is set to the trailing magic bytes that :func:`encode` strips.
    """
    writer = encoded_df.withColumn(
        FILE_COLUMN, F.col(FILE_COLUMN).cast("string")
    ).write.format("text")
    return writer.options(
        lineSep=_PARQUET_MAGIC, maxRecordsPerFile=1, compression="none"
    )


def rename_to_parquet(spark: SparkSession, dir_glob: str) -> None:
    """Rename :func:`create_file_writer` output under ``dir_glob`` to use a Parquet extension."""
    files.replace_suffixes(spark, f"{dir_glob}/part-*", ".txt", ".zstd.parquet")
