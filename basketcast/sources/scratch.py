"""Materialize and cache intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from basketcast.session import default_options
from basketcast.sources import files
from basketcast.sources.task_sizes import small_tasks

# Delete upstream shuffle files once the result is written, to free executor disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def make_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(files.make_temporary_folder(spark, tempfile.gettempdir()))
        checkpoint_dir = sc.getCheckpointDir()
    return files.make_temporary_folder(spark, checkpoint_dir)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared scratch storage and read it back.

    The result is computed once, so every read returns the same rows.
    """
    spark = frame.sparkSession
    path = f"{make_scratch_folder(spark)}/rows"
    with default_options(spark, _SHUFFLE_CLEANUP_CONF):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_in_small_tasks(frame: DataFrame) -> DataFrame:
    """Run :func:`materialize` with small tasks, for data that is far larger than its input files."""
    with small_tasks(frame):
        return materialize(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. Lost partitions are recomputed.

    Use this only for small rows. Spark caches in batches of 10,000 rows and rarely checks memory
    usage, so long vectors or whole files would exhaust the heap; materialize those instead.
    """
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
