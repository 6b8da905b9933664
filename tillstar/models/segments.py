"""Behavioural customer segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.rfm import rfm_metrics

_MEASURES = ("recency", "frequency", "monetary")


def rfm_clusters(sales: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Return the k-means ``cluster`` and the ``distance`` to its centroid for each customer with a dated sale.

    Recency, frequency and monetary value are long-tailed, so they are log-transformed and standardised.
    Centroids are initialised randomly, because an initialisation that favours distant points would waste a
    cluster on the walk-in account.
    """
    rfm = rfm_metrics(sales).filter("recency is not null")
    log_exprs = [f"log1p(greatest(double({name}), 0))" for name in _MEASURES]
    moments = rfm.selectExpr(
        *(
            f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in log_exprs
        )
    )
    z_scores = [
        (F.expr(x) - mean) / std if std else F.lit(0.0)
        for x, (mean, std) in zip(log_exprs, moments.first())
    ]
    if rfm.isEmpty():
        return rfm.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    points = rfm.withColumn("point", F.array(*z_scores)).withColumn(
        "features", array_to_vector("point")
    )
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=k,
        seed=seed,
        initMode="random",
        tol=0.01,
        maxIter=100,
        solver="row",
        predictionCol="cluster",
    )
    clustered = k_means.fit(points).transform(points)
    centroids = clustered.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("point")[axis]) for axis in range(len(z_scores)))).alias(
            "mean"
        )
    )
    distance = F.expr(
        "sqrt(aggregate(zip_with(point, mean, (a, b) -> pow(a - b, 2)), 0D, (sum, x) -> sum + x))"
    )
    return clustered.join(F.broadcast(centroids), "cluster").select(
        *rfm.columns, "cluster", distance.alias("distance")
    )
