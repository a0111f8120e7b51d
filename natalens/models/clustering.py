"""K-means clustering of municipalities by their distribution of main causes of death."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens.domain import CAUSE_KEYS
from natalens.operators.shares import build_cause_matrix

Point = list[float]

# Centroids have converged once none moves further than this distance.
_TOLERANCE = 0.002


def cause_profiles(deaths: DataFrame, min_deaths: int) -> DataFrame:
    """Return each main cause's share of deaths as ``profile``, per municipality code with at least ``min_deaths``."""
    matrix = build_cause_matrix(deaths.dropna(subset="codmunres"), "codmunres")
    profile_sql = (
        f"transform(array({', '.join(CAUSE_KEYS)}), n -> n / obitos_totais) AS profile"
    )
    eligible = matrix.filter(F.col("obitos_totais") >= min_deaths)
    return eligible.selectExpr("codmunres", "obitos_totais AS obitos", profile_sql)


def cluster_profiles(
    profiles: DataFrame, k: int, seed: int = 0
) -> tuple[DataFrame, list[Point]]:
    """Run k-means and return the profiles with ``cluster_no`` and centroid ``distance``, along with the centroids.

    No cluster is empty, so there are fewer than ``k`` only if there are fewer distinct profiles.
    """
    if profiles.isEmpty():
        return profiles.selectExpr("*", "0 AS cluster_no", "0D AS distance"), []
    features = profiles.select(array_to_vector("profile").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=_TOLERANCE).fit(features)
    assigned, centroids = _refine_centroids(
        profiles, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
    return (
        assigned.withColumn(
            "distance", F.get(_centroid_distances(centroids), "cluster_no")
        ),
        centroids,
    )


def _refine_centroids(
    profiles: DataFrame, centroids: list[Point], k: int
) -> tuple[DataFrame, list[Point]]:
    """Run Lloyd's algorithm to convergence, since MLlib may stop early or leave a cluster empty."""
    mean = F.array(*(F.expr(f"avg(profile[{i}])") for i in range(len(centroids[0]))))
    while True:
        distances = _centroid_distances(centroids)
        nearest = F.array_position(distances, F.array_min(distances)).cast("int") - 1
        assigned = profiles.withColumn("cluster_no", nearest)
        cluster_stats = assigned.groupBy("cluster_no").agg(
            mean.alias("mean"),
            F.min("profile").alias("first"),
            F.max("profile").alias("last"),
        )
        clusters = sorted(cluster_stats.collect())
        means = [cluster.mean for cluster in clusters]
        splittable = [cluster for cluster in clusters if cluster.first != cluster.last]
        if len(clusters) < k and splittable:
            means.append(
                max(
                    splittable[0].first,
                    splittable[0].last,
                    key=lambda p: math.dist(p, splittable[0].mean),
                )
            )
        elif (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= _TOLERANCE
        ):
            return assigned, means
        centroids = means


def _centroid_distances(centroids: list[Point]) -> Column:
    arrays_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    squares_sql = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    return F.expr(
        f"transform(array({arrays_sql}), centre -> sqrt(aggregate({squares_sql}, 0D, (sum, x) -> sum + x)))"
    )
