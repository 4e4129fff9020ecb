"""K-means clustering of customers by recency, frequency and spend (RFM)."""

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.analytics.customers import recency_frequency_spend
from cartage.functions.bounds import clip
from cartage.models.evaluation import model_table
from cartage.operators.frames import cached
from cartage.plans.silver import silver_sales_clean
from cartage.sources.lake import Lake

MODEL = "clusters"
_FEATURES = ["recency_days", "n_sales", "revenue"]
_CUSTOMERS_PER_TASK = 500_000
_MIN_TASKS = 8


def fit_clusters(
    customers_df: DataFrame, n_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Fit k-means and return each cluster's ``centre``, with the ``means`` and ``deviations`` for standardization.

    ``customers_df`` must have the columns of ``recency_frequency_spend`` and at least one row.
    """
    num_customers, means, stddevs = customers_df.agg(
        F.count("*"),
        F.array(*map(F.avg, _log_features())),
        F.array(*map(F.stddev_pop, _log_features())),
    ).first()
    # K-means samples its initial centroids per partition, so the partitioning must depend only on the data.
    num_partitions = max(_MIN_TASKS, num_customers // _CUSTOMERS_PER_TASK)
    partitioned_df = customers_df.repartition(
        num_partitions, "id_cliente"
    ).sortWithinPartitions("id_cliente")
    with cached(
        partitioned_df.select(
            array_to_vector(F.array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
    ) as features_df:
        model = KMeans(k=n_clusters, seed=seed, maxIter=50, tol=0.005).fit(features_df)
    centroids = F.array(
        *(
            F.lit(centroid)
            for centroid in sorted(
                centroid.tolist() for centroid in model.clusterCenters()
            )
        )
    )
    return customers_df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(centroids).alias("cluster_no", "centre"),
        F.lit(means).alias("means"),
        F.lit(stddevs).alias("deviations"),
    )


def assign_clusters(customers_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centroid from ``fit_clusters``. Also works for unseen customers."""

    def compute_squared_distance(cluster) -> Column:
        features = _standardize_features(cluster.means, cluster.deviations)
        squared_diffs = [
            (value - coord) ** 2
            for value, coord in zip(features, cluster.centre, strict=True)
        ]
        return F.struct(
            sum(squared_diffs).alias("distance"),
            F.lit(cluster.cluster_no).alias("cluster_no"),
        )

    return customers_df.withColumn(
        "cluster_no",
        F.array_min(F.array(*map(compute_squared_distance, clusters_df.collect())))[
            "cluster_no"
        ],
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fit five clusters on recency, frequency and spend, save the centroids, and assign each customer to a cluster."""
    customers_df = recency_frequency_spend(silver_sales_clean(spark, data_dir))
    if customers_df.isEmpty():
        return customers_df.withColumn("cluster_no", F.lit(0))
    clusters_df = model_table(Lake(spark, lake_dir), MODEL, "centres").replace(
        fit_clusters(customers_df)
    )
    return assign_clusters(customers_df, clusters_df)


def _log_features() -> list[Column]:
    """Log-transform all three features so their long tails do not form separate clusters."""
    return [F.log1p(clip(feature, 0, sys.float_info.max)) for feature in _FEATURES]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(_log_features(), means, stddevs, strict=True)
    ]
