"""Cluster stations into climate types by the shape and level of their seasonal profiles."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    element_at,
    lit,
    size,
    sort_array,
    struct,
)

from skyledger.operators.climate import select_station_values
from skyledger.plans.reuse import materialize

logger = logging.getLogger(__name__)

MONTHS = range(1, 13)
MAX_STARTS = 10
MAX_PASSES = 300


def compute_seasonal_profiles(readings: DataFrame, measure: str) -> DataFrame:
    """Return each station's ``profile`` of twelve monthly means, pooled across years.

    Stations without data for all twelve months are excluded.
    """
    return (
        select_station_values(readings, measure)
        .groupBy("station", "month")
        .agg(avg("value").alias("mean"))
        .groupBy("station")
        .agg(sort_array(collect_list(struct("month", "mean")))["mean"].alias("profile"))
        .filter(size("profile") == len(MONTHS))
    )


def cluster_stations(
    readings: DataFrame, measure: str, k: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the stations that have a complete seasonal profile using k-means.

    Returns each station's ``annual_mean``, ``cluster`` and ``distance`` to the cluster centroid.
    There are ``k`` non-empty clusters, or one per distinct profile if there are fewer than ``k``.
    Clusters are numbered from 0 in ascending order of annual mean.
    """
    assignments = _assign_clusters(
        materialize(compute_seasonal_profiles(readings, measure)), k, seed
    )
    centroid = array(*[avg(element_at("profile", month)) for month in MONTHS])
    centroids = assignments.groupBy("cluster").agg(centroid.alias("centre"))
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        "station",
        "aggregate(profile, 0D, (total, mean) -> total + mean) / size(profile) AS annual_mean",
        "cluster",
        """sqrt(aggregate(zip_with(profile, centre, (own, usual) -> own - usual),
                          0D, (total, gap) -> total + gap * gap)) AS distance""",
    )


def _assign_clusters(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    n_clusters = profiles.select("profile").distinct().limit(k).count()
    if n_clusters < 2:
        return profiles.withColumn("cluster", lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    # In rare cases k-means produces an empty cluster, so retry with a different seed.
    for attempt in range(MAX_STARTS):
        kmeans = KMeans(
            k=n_clusters, seed=seed + attempt, initSteps=k, maxIter=MAX_PASSES, tol=1e-9
        )
        model = kmeans.fit(vectors)
        if model.summary.numIter >= MAX_PASSES:
            logger.warning(
                "the clusters have not converged after %d passes", MAX_PASSES
            )
        annual_means = [centroid.mean() for centroid in model.clusterCenters()]
        cluster_ranks = lit(np.argsort(np.argsort(annual_means)).tolist())
        assignments = model.transform(vectors).withColumn(
            "cluster", cluster_ranks[col("prediction")]
        )
        if np.count_nonzero(model.summary.clusterSizes) == n_clusters:
            return assignments.select(*profiles.columns, "cluster")
    raise ArithmeticError(
        f"no {n_clusters} non-empty clusters after {MAX_STARTS} starts"
    )
