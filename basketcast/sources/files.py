"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Maximum number of files sampled when estimating input size.
_MAX_SAMPLED_FILES = 32


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including the file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of every path that matches a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return {status.getPath().toString(): status.getLen() for status in matches}


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the paths, sizes and modification times of the given files or directory contents."""
    digest = hashlib.sha256()
    for path in paths:
        fs, hadoop_path = _locate(spark, path)
        entries = (
            f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}\n"
            for status in fs.listStatus(hadoop_path)
        )
        digest.update("".join(sorted(entries)).encode())
    return digest.hexdigest()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def replace_suffixes(
    spark: SparkSession, pattern: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the files matching the glob ``pattern + old_suffix`` to end in ``new_suffix``."""
    fs, hadoop_path = _locate(spark, pattern + old_suffix)
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    for status in fs.globStatus(hadoop_path) or []:
        path = status.getPath()
        if not fs.rename(
            path, path_class(path.toString().removesuffix(old_suffix) + new_suffix)
        ):
            raise OSError(f"could not rename {path.toString()}")


def make_temporary_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a randomly named directory in ``parent_dir`` that is deleted on application exit."""
    path = f"{parent_dir.rstrip('/')}/basketcast-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total bytes in the input files of ``df``, sampling them if there are many."""
    spark = df.sparkSession
    uris = sorted(df.inputFiles())
    sampled_uris = uris[:: len(uris) // _MAX_SAMPLED_FILES + 1]
    resolved_paths = (_locate(spark, unquote(uri)) for uri in sampled_uris)
    sampled_bytes = sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )
    return sampled_bytes * len(uris) // max(len(sampled_uris), 1)
