"""Cluster genes by their tolerance to mutation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, sqrt, stddev_pop, struct

from orthoweave.functions.numbers import finite
from orthoweave.runtime.workspace import materialize
from orthoweave.sources import Origin, Sources

PROFILE_FEATURES = ("oe_lof", "oe_mis", "oe_syn", "pli")
NUM_CLUSTERS = 5

# k-means has converged when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01
_FIT_ATTEMPTS = 5


def constraint_clusters(
    spark: SparkSession, origin: Origin, classes: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster the complete constraint profiles using k-means on standardised scores.

    ``distance`` is a row's Euclidean distance to its centroid; a large value indicates an outlier.
    """
    scores_df = (
        Sources(spark, origin).plain("gnomad_plof").withColumnRenamed("id", "gnp_id")
    )
    profiles_df = scores_df.withColumns(
        {name: finite(name) for name in PROFILE_FEATURES}
    ).dropna(subset=PROFILE_FEATURES)
    profiles_df = materialize(
        profiles_df.select("gnp_id", "human_gene_id", *PROFILE_FEATURES), "profiles"
    )
    if profiles_df.isEmpty():
        return profiles_df.selectExpr(
            "gnp_id", "human_gene_id", "0 AS cluster", "0d AS distance"
        )
    features_df = _standardize(profiles_df).withColumn(
        "point", array_to_vector(array(*PROFILE_FEATURES))
    )

    # k-means can leave a cluster empty. Retry if it does, unless there are too few distinct points.
    for attempt in range(_FIT_ATTEMPTS):
        kmeans = KMeans(
            featuresCol="point",
            predictionCol="cluster",
            k=classes,
            initSteps=2 + attempt,
            tol=_TOLERANCE,
            maxIter=50,
            seed=attempt,
        )
        clustered_df = kmeans.fit(features_df).transform(features_df)
        centroids = {
            row[0]: row[1:]
            for row in clustered_df.groupBy("cluster").avg(*PROFILE_FEATURES).collect()
        }
        if (
            len(centroids) == classes
            or len(centroids)
            == features_df.select(*PROFILE_FEATURES).distinct().count()
        ):
            break

    centroid_matrix = [
        list(centroids.get(cluster_id, [0.0] * len(PROFILE_FEATURES)))
        for cluster_id in range(classes)
    ]
    centroid = lit(centroid_matrix)[col("cluster")]
    squared_diffs = [
        (col(name) - centroid[axis]) ** 2 for axis, name in enumerate(PROFILE_FEATURES)
    ]
    distance = sqrt(sum(squared_diffs)).alias("distance")
    return clustered_df.select("gnp_id", "human_gene_id", "cluster", distance)


def _standardize(df: DataFrame) -> DataFrame:
    """Convert each feature to a z-score; a constant feature becomes 0."""
    stats = df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in PROFILE_FEATURES)
    ).first()
    return df.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(PROFILE_FEATURES, stats)
        }
    )
