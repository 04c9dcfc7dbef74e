"""Topic clustering of reviews using k-means on their TF-IDF vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, unwrap_udt, xxhash64

from lodgelex.functions.sql import array_of, literals, to_aliased_columns
from lodgelex.models.linear import explode_vector_weights
from lodgelex.models.ml_input import check_convergence, ml_input
from lodgelex.operators import joins
from lodgelex.session import materialize_with_metrics

# A vector repeated more than (row count / this divisor) times is fitted as one weighted point.
FREQUENT_VECTOR_DIVISOR = 1_000

# Random initializations to try before accepting fewer clusters than requested.
MAX_INIT_ATTEMPTS = 4


def cluster_vectors(
    vectors: DataFrame,
    key: str,
    n_features: int,
    n_clusters: int = 10,
    tolerance: float = 5e-3,
    random_state: int = 42,
    max_iterations: int = 100,
) -> DataFrame:
    """Return each non-zero vector's ``cluster_no`` and ``squared_distance`` to its centroid.

    Centroids are initialized to random distinct vectors. MLlib's default initialization favours
    outliers, which on sparse text produces one huge cluster and several singletons.
    Training stops when no centroid moves by more than ``tolerance``; exceeding ``max_iterations``
    raises ``NotConvergedError``. Vectors are never shuffled.
    """
    flagged_df = vectors.selectExpr(
        key, "features", "size(features.indices) > 0 AS has_terms"
    )
    points = ml_input(flagged_df, n_features, n_clusters).filter("has_terms")
    if points.isEmpty():
        return points.selectExpr(key, "0L AS cluster_no", "0D AS squared_distance")
    kmeans = KMeans(
        k=n_clusters,
        initMode="random",
        tol=tolerance,
        maxIter=max_iterations + 1,
        weightCol="count",
        predictionCol="cluster_no",
    )
    weighted_df = collapse_frequent_vectors(points, key)
    for attempt in range(MAX_INIT_ATTEMPTS):
        model = kmeans.setSeed(random_state + attempt).fit(weighted_df)
        if len(model.clusterCenters()) == n_clusters:
            break
    check_convergence("k-means", model.summary.numIter, max_iterations)
    assigned_df, sizes = materialize_with_metrics(
        model.transform(points).withColumn("features", unwrap_udt("features")),
        by_cluster=array_of(f"count_if(cluster_no = {k})" for k in range(n_clusters)),
    )
    weights = explode_vector_weights(assigned_df, [key, "cluster_no"])
    return _compute_centroid_distances(weights, key, list(sizes["by_cluster"]))


def collapse_frequent_vectors(points: DataFrame, key: str) -> DataFrame:
    """Collapse each frequent ``features`` vector into one row with its ``count``; others get 1.

    Random initialization could otherwise pick such a vector several times and yield fewer clusters.
    Only hashes are counted, and at most ``FREQUENT_VECTOR_DIVISOR`` of them are broadcast.
    """
    hashed_df = points.withColumn("_hash", xxhash64(unwrap_udt("features")))
    frequent_hashes = (
        hashed_df.groupBy("_hash")
        .agg(*to_aliased_columns({"count": "count(*)", "_first": f"min({key})"}))
        .filter(f"count > {max(points.count() // FREQUENT_VECTOR_DIVISOR, 1)}")
    )
    return (
        hashed_df.join(broadcast(frequent_hashes), "_hash", "left")
        .filter(f"_first IS NULL OR _first = {key}")
        .selectExpr("features", "coalesce(count, 1) AS count")
    )


def _compute_centroid_distances(
    weights: DataFrame, key: str, cluster_sizes: list[int]
) -> DataFrame:
    """Return squared distances to recomputed centroids, as the fitted ones lag by one iteration."""
    squared_norm_exprs = {
        f"square_{k}": f"coalesce(sum(if(cluster_no = {k}, mean * mean, 0D)), 0D)"
        for k in range(len(cluster_sizes))
    }
    mean_expr = f"sum(weight) / array({literals(cluster_sizes)})[cluster_no]"
    centroids, metrics = materialize_with_metrics(
        weights.groupBy("cluster_no", "term_index").agg(
            *to_aliased_columns({"mean": mean_expr})
        ),
        n_bytes=joins.table_bytes_expr(),
        **squared_norm_exprs,
    )
    squared_norm = (
        f"array({literals(metrics[name] for name in squared_norm_exprs)})[cluster_no]"
    )
    distance_expr = f"greatest(sum(weight * (weight - 2 * mean)) + {squared_norm}, 0D)"
    return (
        joins.lookup_join(
            weights, centroids, ["cluster_no", "term_index"], metrics["n_bytes"]
        )
        .groupBy(key, "cluster_no")
        .agg(*to_aliased_columns({"squared_distance": distance_expr}))
        .selectExpr(key, "bigint(cluster_no) AS cluster_no", "squared_distance")
    )
