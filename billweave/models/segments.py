"""Segment customers by the mix of services they use.

K-means with a small k often converges to a poor local optimum, and restarts multiply its cost.
Instead, customers are first grouped into several times as many clusters as there are segments.
Ward's method merges those clusters, and the merged centroids initialize the final k-means run.
"""

import json
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from billweave.functions.money import is_finite
from billweave.runtime import collect_bounded, logger, materialize
from billweave.schemas import MAX_FIELDS

_SEED = 1
_FINE_CENTRES_PER_SEGMENT = 8
_FINE_ITERATIONS = 5
_TOLERANCE = 1e-3


def customer_profiles(usage: DataFrame) -> DataFrame:
    """Compute each customer's ``total_cost`` and ``profile`` (cost share per meter category).

    Only positive costs are included. Shares follow the sorted list of categories in use.
    """
    cost = col("billingpretaxtotal")
    spend = materialize(
        usage.filter(is_finite(cost) & (cost > 0))
        .dropna(subset=["customerid", "metercategory"])
        .groupBy("customerid", "metercategory")
        .agg(F.sum(cost).alias("cost"))
    )
    rows = collect_bounded(
        spend.select("metercategory").distinct(), MAX_FIELDS, "categories"
    )
    categories = from_json(
        lit(json.dumps(sorted(name for (name,) in rows))), "array<string>"
    )
    customers = spend.groupBy("customerid").agg(
        F.sum("cost").alias("total_cost"),
        map_from_entries(collect_list(struct("metercategory", "cost"))).alias("costs"),
    )

    def cost_share(category: Column) -> Column:
        return coalesce(try_element_at("costs", category), lit(0.0)) / col("total_cost")

    return customers.withColumn("catalogue", categories).select(
        "customerid", "total_cost", transform("catalogue", cost_share).alias("profile")
    )


def segment_customers(
    usage: DataFrame, n_segments: int = 5, max_iterations: int = 50
) -> DataFrame:
    """Return each customer's ``segment`` and its ``distance`` to that segment's centroid.

    Logs a warning if the centroids have not converged after ``max_iterations``.
    """
    if max_iterations < 1:
        raise ValueError("max_iterations must be positive")
    profiles = materialize(customer_profiles(usage))
    if profiles.isEmpty():
        return profiles.drop("profile").withColumns(
            {"segment": lit(0), "distance": lit(0.0)}
        )

    points = profiles.withColumn("features", array_to_vector("profile"))
    centroids = _initial_centroids(points, n_segments)
    for _ in range(max_iterations):
        assigned = points.withColumn("segment", _nearest_centroid(centroids))
        new_centroids = centroids.copy()
        summary = assigned.groupBy("segment").agg(Summarizer.mean(col("features")))
        for segment, mean in summary.collect():
            new_centroids[segment] = mean.toArray()
        if np.abs(new_centroids - centroids).max() < _TOLERANCE:
            break
        centroids = new_centroids
    else:
        logger.warning(
            "the segments had not converged after %d iterations", max_iterations
        )

    distance = sqrt(_squared_distances(new_centroids)[col("segment")]).alias("distance")
    return assigned.select("customerid", "total_cost", "segment", distance)


def _initial_centroids(points: DataFrame, count: int) -> np.ndarray:
    k_means = KMeans(
        k=count * _FINE_CENTRES_PER_SEGMENT, seed=_SEED, maxIter=_FINE_ITERATIONS
    )
    model = k_means.fit(points)
    fine_clusters = zip(
        model.summary.clusterSizes, model.clusterCenters(), strict=False
    )
    clusters = [(size, centroid) for size, centroid in fine_clusters if size]

    def ward_cost(pair: tuple[int, int]) -> float:
        (m, a), (n, b) = clusters[pair[0]], clusters[pair[1]]
        return m * n / (m + n) * ((a - b) ** 2).sum()

    while len(clusters) > count:
        i, j = min(combinations(range(len(clusters)), 2), key=ward_cost)
        (m, a), (n, b) = clusters[i], clusters.pop(j)
        clusters[i] = (m + n, (m * a + n * b) / (m + n))
    return np.array([centroid for _, centroid in clusters])


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array of squared distances from ``profile`` to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    centroids_col = from_json(
        lit(json.dumps(centroids.tolist())), "array<array<double>>"
    )
    return transform(centroids_col, squared_distance)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def with_index(distance: Column, index: Column) -> Column:
        return struct(distance, index.alias("index"))

    return array_min(transform(_squared_distances(centroids), with_index))["index"]
