"""Household segmentation by commodity mix.

MLlib's k-means does most of the work. It does not report convergence and may leave a cluster
empty, so the result is checked here and refined until it converges. Households are represented as
sparse vectors; only the centroids are dense, with a value for every commodity sold.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketcast.functions.literals import named, create_literal_df
from basketcast.operators.lookup import skew_safe_left_join
from basketcast.operators.pairs import HOUSEHOLD_KEYS, PAIR_KEYS
from basketcast.operators.ranking import with_rank
from basketcast.sources.raw import RawTables
from basketcast.sources.scratch import materialize
from basketcast.sources.warehouse import Warehouse

MEANS_TABLE = "segment_means"

# The clustering has converged when at most this fraction of households would be reassigned.
_REASSIGNMENT_TOLERANCE = 0.005

_EPSILON = 1e-12
_MAX_REFINEMENTS = 100


def build_commodity_index(pairs: DataFrame) -> DataFrame:
    """Assign each commodity a vector index (``place``) in name order and count its ``buyers``."""
    buyer_counts = pairs.groupBy("commodity_desc").agg(F.count("*").alias("buyers"))
    ranked = with_rank(buyer_counts, [], ["commodity_desc"])
    return ranked.selectExpr("commodity_desc", "buyers", "INT(rank - 1) AS place")


def compute_commodity_shares(pairs: DataFrame, commodity_index: DataFrame) -> DataFrame:
    """Compute each household's ``line_items`` and ``mix``, a map of commodity index to line share.

    ``pairs`` is pre-aggregated to one ``lines`` count per pair, so the list collected for each
    household is bounded by the number of commodities.
    """
    return (
        skew_safe_left_join(
            pairs,
            commodity_index,
            ["commodity_desc"],
            weight="buyers",
            spread="household_key",
        )
        .groupBy(*HOUSEHOLD_KEYS)
        .agg(
            *named(
                line_items="sum(lines)",
                mix="map_from_entries(collect_list((place, lines)))",
            )
        )
        .withColumn(
            "mix", F.expr("transform_values(mix, (place, lines) -> lines / line_items)")
        )
    )


def segment(
    shares: DataFrame, num_features: int, count: int = 8
) -> tuple[DataFrame, np.ndarray]:
    """Cluster households and return their assignments along with the centroids.

    Each household gets a ``segment`` and the squared ``distance`` to its centroid. Each refinement
    is one k-means iteration. An empty cluster is dropped, then reseeded with the household
    farthest from its centroid.
    """
    centroids = _first_centres(shares, num_features, count)
    for _ in range(_MAX_REFINEMENTS):
        nearest = F.expr("INT(array_position(distances, array_min(distances))) - 1")
        assignments = shares.withColumn(
            "distances", _compute_squared_distances(centroids)
        ).withColumn("segment", nearest)
        new_centroids = _compute_centroids(assignments, num_features)
        if len(new_centroids) == len(centroids):
            with_distances = assignments.withColumn(
                "distances", _compute_squared_distances(new_centroids)
            )
            with_distances = with_distances.withColumn(
                "distance", F.get("distances", "segment")
            )
            reassignment_rate, farthest_mix = with_distances.selectExpr(
                f"coalesce(avg(INT(distance - array_min(distances) > {_EPSILON})), 0)",
                f"max_by(mix, IF(distance > {_EPSILON}, distance, NULL))",
            ).first()
            if len(new_centroids) < count and farthest_mix:
                new_centroids = np.vstack(
                    [
                        new_centroids,
                        [farthest_mix.get(i, 0.0) for i in range(num_features)],
                    ]
                )
            elif reassignment_rate <= _REASSIGNMENT_TOLERANCE:
                return with_distances.drop("mix", "distances"), new_centroids
        centroids = new_centroids
    raise ArithmeticError(
        f"the segments have not settled after {_MAX_REFINEMENTS} refinements"
    )


def _first_centres(shares: DataFrame, num_features: int, count: int) -> np.ndarray:
    if shares.isEmpty():
        return np.zeros((0, num_features))
    vectors = materialize(
        shares.select(_to_sparse_vector(num_features).alias("features"))
    )
    return np.array(KMeans(k=count, maxIter=100, seed=1).fit(vectors).clusterCenters())


def _to_sparse_vector(num_features: int) -> Column:
    """Convert ``mix`` to an MLlib sparse vector, which Spark SQL can only build by parsing JSON."""
    entries = "sort_array(map_entries(mix))"
    fields = f"0 AS type, {num_features} AS size, {entries}.key AS indices, {entries}.value AS values"
    vector_json = F.expr(f"to_json(struct(struct({fields}) AS vector))")
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _compute_squared_distances(centroids: np.ndarray) -> Column:
    """Compute the squared distance to each centroid, visiting only the non-zero ``mix`` entries."""
    centroid_records = [
        {"shares": centroid.tolist(), "norm": centroid @ centroid}
        for centroid in centroids
    ]
    centroids_col = F.from_json(
        F.lit(json.dumps(centroid_records)),
        "array<struct<shares: array<double>, norm: double>>",
    )

    def squared_distance(centroid: Column) -> Column:
        def add_term(acc: Column, entry: Column) -> Column:
            return acc + entry.value * (
                entry.value - 2 * F.get(centroid.shares, entry.key)
            )

        return F.greatest(
            F.aggregate(F.map_entries("mix"), centroid.norm, add_term), F.lit(0.0)
        )

    return F.transform(centroids_col, squared_distance)


def _compute_centroids(assignments: DataFrame, num_features: int) -> np.ndarray:
    """Compute the centroid of each non-empty segment. Each centroid's shares sum to 1."""
    entries = assignments.select("segment", F.explode("mix").alias("place", "share"))
    sums: dict[int, np.ndarray] = {}
    for segment_id, index, share in (
        entries.groupBy("segment", "place").sum("share").collect()
    ):
        sums.setdefault(segment_id, np.zeros(num_features))[index] = share
    centroids = [
        sums[segment_id] / sums[segment_id].sum() for segment_id in sorted(sums)
    ]
    return np.array(centroids).reshape(len(centroids), num_features)


def household_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster households into eight segments by commodity mix, and store the centroids."""
    raw = RawTables(spark, data_dir)
    pairs = materialize(
        raw.pair_lines.groupBy(*PAIR_KEYS).agg(F.count("*").alias("lines"))
    )
    commodity_index = build_commodity_index(pairs)
    assignments, centroids = segment(
        materialize(compute_commodity_shares(pairs, commodity_index)),
        commodity_index.count(),
    )
    rows = [(*indices, share) for indices, share in np.ndenumerate(centroids)]
    centroid_shares = create_literal_df(
        spark, rows, segment="int", place="int", share="double"
    )
    segment_means = centroid_shares.join(commodity_index, "place").select(
        "segment", "commodity_desc", "share"
    )
    (warehouse or Warehouse.temporary(spark)).replace(MEANS_TABLE, segment_means)
    return assignments
