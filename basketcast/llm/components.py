"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.operators.lookup import skew_safe_left_join
from basketcast.sources.scratch import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two node columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star. This takes a polylogarithmic number of rounds and
    never increases the edge count. Each round is materialized, so losing an executor recomputes
    only one round.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    for step in itertools.cycle([_large_star, _small_star]):
        edges = materialize(edges.filter("high <> low").distinct())
        nodes = _compute_node_stats(edges)
        if nodes.filter("least < node AND degree > 1").isEmpty():
            return edges.toDF("node", "root")
        edges = step(edges, nodes)


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and ``least``, the minimum of itself and its neighbours."""
    return (
        edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        .groupBy("node")
        .agg(F.min("low").alias("least"), F.count("*").alias("degree"))
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = skew_safe_left_join(
        edges, nodes.withColumnRenamed("node", "low"), ["low"], "degree", "high"
    )
    return joined.select("high", F.col("least").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node in its neighbourhood."""
    joined = skew_safe_left_join(
        edges, nodes.withColumnRenamed("node", "high"), ["high"], "degree", "low"
    )
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")
