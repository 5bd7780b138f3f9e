"""Clustering of users by the resources they request."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    transform,
    transform_values,
    try_element_at,
    zeroifnull,
)

from doorward.analytics.usage import with_token_owner
from doorward.functions.arrays import collect_sorted_set
from doorward.plans.concurrency import run_concurrently
from doorward.plans.groups import count_by
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize
from doorward.tables import Tables


def build_usage_profiles(
    tables: Tables, requests: DataFrame, min_requests: int = 10
) -> DataFrame:
    """Return the request count and `shares` by resource for users with at least `min_requests` to known resources."""
    resource_requests = requests.select("request_id", "token", "resource")
    matched_requests = lookup_join(
        resource_requests,
        tables.permissions.select("resource"),
        ["resource"],
        "left_semi",
    )
    counts_by_token = count_by(
        matched_requests.distinct(), ["token", "resource"], "asked"
    )
    return (
        with_token_owner(tables.sessions, counts_by_token)
        .groupBy("user_id", "resource")
        .agg(F.sum("asked").alias("asked"))
        .groupBy("user_id")
        .agg(
            F.sum("asked").alias("requests"),
            expr("min_by(resource, struct(-asked, resource)) AS top_resource"),
            map_from_entries(collect_list(struct("resource", "asked"))).alias("shares"),
        )
        .where(col("requests") >= min_requests)
        .withColumn(
            "shares",
            transform_values("shares", lambda _, count: count / col("requests")),
        )
    )


def cluster_users(
    tables: Tables, requests: DataFrame, num_clusters: int = 8, num_runs: int = 3
) -> DataFrame:
    """Add a k-means `cluster` to the output of `build_usage_profiles`, using one feature per catalog resource.

    K-means can converge to a poor local optimum, so the lowest-cost model of `num_runs` initializations is used.
    """
    resources = tables.permissions.select(collect_sorted_set("resource")).scalar()
    dense_shares = transform(
        "resources", lambda resource: zeroifnull(try_element_at("shares", resource))
    )
    profiles = build_usage_profiles(tables, requests)
    dense_profiles = profiles.withColumn("resources", resources).select(
        *profiles.columns, dense_shares.alias("point")
    )
    points = materialize(dense_profiles)
    if points.isEmpty():
        return points.select(*profiles.columns, lit(0).alias("cluster"))
    points = points.withColumn("features", array_to_vector("point"))
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        points.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select(*profiles.columns, "cluster")


def compute_mean_profiles(clustered_users: DataFrame) -> DataFrame:
    """Aggregate the output of `cluster_users` to `(cluster, resource, users, mean_share)`."""
    return (
        clustered_users.select("cluster", explode("shares").alias("resource", "share"))
        .groupBy("cluster", "resource")
        .agg(F.sum("share").alias("total"))
        .join(count_by(clustered_users, ["cluster"], "users"), "cluster")
        .selectExpr("cluster", "resource", "users", "total / users AS mean_share")
    )
