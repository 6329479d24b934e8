"""Cluster companies into peer groups by valuation, profitability and balance sheet ratios."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import get_latest_financials, get_snapshot_metric
from tickerlake.sources.captures import read_capture
from tickerlake.workspace import checkpoint_dataframe, run_concurrently

RATIOS = (
    "pbAnnual",
    "psTTM",
    "roeTTM",
    "grossMarginTTM",
    "currentRatioAnnual",
    "assetTurnoverTTM",
)


def peer_clusters(
    financials: DataFrame, num_clusters: int = 8, num_restarts: int = 4
) -> DataFrame:
    """Run k-means on the standardized ratios of companies with none missing, keeping the best of `num_restarts` fits.

    Returns each symbol's `cluster`, its `distance` from the centroid, and the `cluster_size`.
    """
    ratios = checkpoint_dataframe(
        get_latest_financials(
            financials, *[get_snapshot_metric(n).alias(n) for n in RATIOS]
        ).dropna()
    )
    num_companies, *moments = ratios.select(
        F.count("*"), *[F.struct(F.avg(n), F.stddev_pop(n)) for n in RATIOS]
    ).first()
    z_scores = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(RATIOS, moments)
    }
    standardized = ratios.withColumns(z_scores).withColumn(
        "features", array_to_vector(F.array(*RATIOS))
    )

    if num_companies:
        # The block solver fails when there are fewer distinct points than clusters.
        k_means = partial(
            KMeans, k=num_clusters, tol=0.01, solver="row", predictionCol="cluster"
        )
        fit_tasks = [
            partial(k_means(seed=seed).fit, standardized)
            for seed in range(num_restarts)
        ]
        models = run_concurrently(financials.sparkSession, fit_tasks)
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(standardized)
    else:
        assignments = standardized.withColumn("cluster", F.lit(0))

    centroids = assignments.groupBy("cluster").agg(
        F.count("*").alias("cluster_size"),
        F.struct(*[F.avg(name).alias(name) for name in RATIOS]).alias("mean"),
    )
    squared_distance = " + ".join(f"pow({name} - mean.{name}, 2)" for name in RATIOS)
    return assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        "symbol", "cluster", f"sqrt({squared_distance}) AS distance", "cluster_size"
    )


def fundamental_peer_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into eight peer groups by financial ratios."""
    return peer_clusters(read_capture(spark, data_dir, "financial_polls"))
