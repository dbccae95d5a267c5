"""Lookup joins for skewed data, where a few hot keys may account for most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1024


def skew_safe_left_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], weight: str, spread: str
) -> DataFrame:
    """Left-join ``df`` to ``table`` without sending all of a hot key's rows to one task.

    ``table`` has one row per join key, and its ``weight`` column gives that key's frequency. The
    ``HOT_KEYS`` most frequent entries are broadcast, and matching rows are salted by their
    ``spread`` column for the shuffle. Any other key has under 1/``HOT_KEYS`` of the total weight.
    """
    value_cols = [name for name in table.columns if name not in keys]
    lookup_df = table.select(*keys, F.struct(*value_cols).alias("_cold"))
    hot_keys_df = lookup_df.orderBy(F.desc(f"_cold.{weight}"), *keys).limit(HOT_KEYS)
    salt = F.when(F.col("_hot").isNull(), F.hash(*keys)).otherwise(F.hash(spread))
    return (
        df.join(
            F.broadcast(hot_keys_df.withColumnRenamed("_cold", "_hot")),
            list(keys),
            "left",
        )
        .withColumn("_salt", salt)
        .join(lookup_df.withColumn("_salt", F.hash(*keys)), [*keys, "_salt"], "left")
        .select(
            *df.columns,
            *(F.coalesce("_hot", "_cold")[name].alias(name) for name in value_cols),
        )
    )
