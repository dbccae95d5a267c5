"""Spark session setup and recommended configuration for this library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only affect performance and timestamp display, not results.
RECOMMENDED_CONF = {
    # Feature tables have hundreds of columns, and their generated classes are reused across days.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("basketcast").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(options or {})}).getOrCreate()


def get_task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count or the default parallelism, whichever is larger."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL options, skipping any that are already set on the session."""
    applied_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
