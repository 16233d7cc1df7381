"""K-means clustering of grid squares into bird communities by species composition."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from fieldobs.operators.atlas import SQUARE_KEYS
from fieldobs.operators.communities import count_by_square_and_species
from fieldobs.operators.scaling import run_concurrently
from fieldobs.sources.scratch import materialize

_RUNS = 4
_SQUARES_PER_TASK = 1_000


def cluster_squares(
    gridded: DataFrame, k: int = 8, *, min_observations: int = 10, seed: int = 0
) -> DataFrame:
    """Return the ``cluster`` and centroid ``distance`` for each square with at least ``min_observations``.

    Features are the square roots of the species' relative abundances, so Euclidean distance equals Hellinger
    distance. Cluster IDs start at 0, and ``k`` is capped at the number of distinct profiles.
    """
    counts = count_by_square_and_species(gridded)
    max_species_no = counts.selectExpr("coalesce(max(species_no), 0)").first()[0]
    profile_sql = f"transform(sequence(0, {max_species_no}), no -> sqrt(coalesce(tally[no], 0) / observations))"
    profiles = materialize(
        counts.groupBy(*SQUARE_KEYS)
        .agg(
            F.sum("count").alias("observations"),
            expr("map_from_entries(collect_list(struct(species_no, count))) AS tally"),
        )
        .filter(f"observations >= {min_observations}")
        .selectExpr(*SQUARE_KEYS, "observations", f"{profile_sql} AS profile")
    )
    num_squares, num_distinct_profiles = profiles.selectExpr(
        "count(*)", "count(DISTINCT profile)"
    ).first()
    k = min(k, num_distinct_profiles)
    if k < 2:
        assignments = profiles.withColumn("cluster", lit(0))
    else:
        assignments = _fit_k_means(
            profiles, k, seed, tasks=math.ceil(num_squares / _SQUARES_PER_TASK)
        )
    return _with_distance(assignments).select(
        *SQUARE_KEYS, "observations", "cluster", "distance"
    )


def _fit_k_means(profiles: DataFrame, k: int, seed: int, tasks: int) -> DataFrame:
    """Assign clusters from the lowest-cost run. Fixed partitioning and row order make random starts reproducible."""
    partitioned = profiles.repartition(tasks, *SQUARE_KEYS).sortWithinPartitions(
        *SQUARE_KEYS
    )
    vectors = materialize(
        partitioned.withColumn("features", array_to_vector("profile"))
    )
    estimators = [
        KMeans(k=k, seed=seed + run, maxIter=50, predictionCol="cluster")
        for run in range(_RUNS)
    ]
    models = run_concurrently(
        vectors.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = best_model.transform(vectors).drop("features")
    cluster_sizes = dict(enumerate(best_model.summary.clusterSizes))
    for empty_cluster_id in (
        cluster_id for cluster_id in range(k) if not cluster_sizes.get(cluster_id)
    ):
        assignments = _reseed_empty_cluster(assignments, empty_cluster_id)
    return assignments


def _reseed_empty_cluster(assignments: DataFrame, cluster_id: int) -> DataFrame:
    """Reassign the profile farthest from its centroid to the empty cluster ``cluster_id``."""
    farthest = (
        _with_distance(assignments)
        .agg(max_by("profile", struct("distance", *SQUARE_KEYS)))
        .scalar()
    )
    cluster = when(col("profile") == farthest, cluster_id).otherwise(col("cluster"))
    return materialize(assignments.withColumn("cluster", cluster))


def _with_distance(df: DataFrame) -> DataFrame:
    centroids = df.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("mean")
    )
    distance_sql = "sqrt(aggregate(zip_with(profile, mean, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b))"
    return df.join(centroids, "cluster").withColumn("distance", expr(distance_sql))
