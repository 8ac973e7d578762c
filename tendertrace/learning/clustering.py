"""Cluster cases by their activity counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.columns import CASE, EVENT
from tendertrace.operators.cases import get_distinct_events
from tendertrace.operators.skew import join_counted
from tendertrace.procurement import LIFECYCLE
from tendertrace.sources.delimited import write_delimited
from tendertrace.workspace import checkpoint, checkpoint_with_count, run_concurrently

CLUSTER_MEANS = "cluster_means.csv"

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def _assign(vectors: DataFrame, n_vectors: int, k: int) -> DataFrame:
    if n_vectors <= k:
        return vectors.withColumn(
            "cluster", F.row_number().over(Window.orderBy("counts")) - 1
        )
    points = vectors.withColumn("features", array_to_vector("vector"))
    estimators = [
        KMeans(k=k, weightCol="n_cases", predictionCol="cluster", tol=1e-3, seed=seed)
        for seed in _SEEDS
    ]
    models = run_concurrently(
        vectors.sparkSession,
        (partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def _compute_centroids(assignments: DataFrame, n_features: int) -> DataFrame:
    means_sql = ", ".join(
        f"sum(vector[{index}] * n_cases) / sum(n_cases)" for index in range(n_features)
    )
    return assignments.groupBy("cluster").agg(
        F.sum("n_cases").alias("cluster_size"), F.expr(f"array({means_sql}) AS mean")
    )


def _with_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    squared_distance = "aggregate(zip_with(vector, mean, (x, y) -> (x - y) * (x - y)), 0D, (total, part) -> total + part)"
    # The centroids have one row per cluster, so they are safe to broadcast.
    return assignments.join(F.broadcast(centroids), "cluster").withColumn(
        "distance", F.sqrt(F.expr(squared_distance))
    )


def cluster_by_activities(
    log: DataFrame, k: int, output_dir: str, activities: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Return each case's cluster, cluster size and distance to the centroid, and write the centroids.

    A case's feature vector holds ln(1 + event count) per activity. There are far fewer distinct vectors than
    cases, so k-means runs on the distinct vectors, weighted by case count. All ``k`` clusters are non-empty
    if there are at least ``k`` distinct vectors.
    """
    counts = F.array(*(F.count_if(F.col(EVENT) == name) for name in activities))
    cases = checkpoint(
        get_distinct_events(log).groupBy(CASE).agg(counts.alias("counts"))
    )
    frequencies = cases.groupBy("counts").agg(F.count("*").alias("n_cases"))
    vectors, n_vectors = checkpoint_with_count(
        frequencies.withColumn("vector", F.transform("counts", lambda n: F.log1p(n)))
    )

    assignments = _assign(vectors, n_vectors, k)
    centroids, n_clusters = checkpoint_with_count(
        _compute_centroids(assignments, len(activities))
    )
    while n_clusters < min(k, n_vectors):
        # k-means can leave a cluster empty. Assigning it the vector farthest from its own centroid lowers
        # the within-cluster sum of squares.
        empty_cluster = min(
            set(range(k)) - {row.cluster for row in centroids.collect()}
        )
        farthest = (
            _with_distance(assignments, centroids)
            .orderBy(F.desc("distance"), "counts")
            .first()["counts"]
        )
        updated_cluster = F.when(
            F.col("counts") == F.lit(farthest), empty_cluster
        ).otherwise(F.col("cluster"))
        assignments = assignments.withColumn("cluster", updated_cluster)
        centroids, n_clusters = checkpoint_with_count(
            _compute_centroids(assignments, len(activities))
        )

    coordinates = [
        F.get("mean", index).alias(name) for index, name in enumerate(activities)
    ]
    report = centroids.select("cluster", "cluster_size", *coordinates).orderBy(
        "cluster"
    )
    write_delimited(report, f"{output_dir}/{CLUSTER_MEANS}")
    cluster_lookup = _with_distance(assignments, centroids).select(
        "counts", "cluster", "cluster_size", "distance"
    )
    return join_counted(cases, cluster_lookup, n_vectors, ["counts"], "inner").drop(
        "counts"
    )
