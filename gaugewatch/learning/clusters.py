"""K-means clustering on an array column."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.sources.folders import materialize


def assign_clusters(
    df: DataFrame,
    vector_col: str,
    size: int,
    clusters: int,
    n_init: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``cluster_no``, the cluster centroid as ``centre``, and the row's Euclidean ``distance`` from it.

    Vectors must have ``size`` finite elements. Uses the lowest-cost model from ``n_init`` random initializations.
    """
    df = materialize(df)
    # Spark's k-means fails on fewer than two distinct points.
    if not df.agg(F.min(vector_col) < F.max(vector_col)).first()[0]:
        assigned = df.withColumn("cluster_no", F.lit(0))
    else:
        kmeans = KMeans(k=clusters, predictionCol="cluster_no", maxIter=40, tol=1e-2)
        points = df.withColumn("features", array_to_vector(vector_col))
        models = [
            kmeans.setSeed(seed + seed_offset).fit(points)
            for seed_offset in range(n_init)
        ]
        assigned = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(points)
            .drop("features")
        )
    mean_vector = F.array(*(F.avg(F.col(vector_col)[index]) for index in range(size)))
    centroids = assigned.groupBy("cluster_no").agg(mean_vector.alias("centre"))
    squared_diffs = (
        (F.col(vector_col)[index] - F.col("centre")[index]) ** 2
        for index in range(size)
    )
    # Safe to broadcast: there is only one centroid per cluster.
    return assigned.join(F.broadcast(centroids), "cluster_no").withColumn(
        "distance", F.sqrt(sum(squared_diffs))
    )
