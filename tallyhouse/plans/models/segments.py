"""Customer segmentation by k-means clustering of transaction behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.plans.warehouse.star import Star
from tallyhouse.session import cached, materialize

DEFAULT_SEGMENTS = 5

_SEEDS = (1, 2, 3)
_CUSTOMERS_PER_TASK = 1_000_000
_MIN_TASKS = 8


def behaviour(star: Star, as_of: date) -> DataFrame:
    """Compute transaction frequency, average amount, risky share and recency per known customer."""
    per_account = (
        star.with_type(star.dated_transactions(), "left")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("transactions"),
            F.sum(F.abs("amount")).alias("turnover"),
            F.count_if("is_fraud_risk").alias("risky"),
            F.max("full_date").alias("last_date"),
        )
    )
    transaction_count = F.sum("transactions")
    days_inactive = F.greatest(F.datediff(F.lit(as_of), F.max("last_date")), F.lit(0))
    return (
        per_account.join(star.accounts, "account_id")
        .groupBy("customer_id")
        .agg(
            transaction_count.alias("transaction_count"),
            safe_divide(F.sum("turnover"), transaction_count).alias("avg_abs_amount"),
            safe_divide(F.sum("risky"), transaction_count).alias("risky_share"),
            days_inactive.alias("days_inactive"),
        )
        .join(star.customers.select("customer_id"), "customer_id")
    )


def cluster_customers(
    star: Star, as_of: date, num_clusters: int = DEFAULT_SEGMENTS
) -> DataFrame:
    """Return `behaviour` with a ``cluster_id`` from k-means over its standardized features."""
    profiles = materialize(behaviour(star, as_of), "behaviour")
    features = [
        F.log1p("transaction_count"),
        F.log1p("avg_abs_amount"),
        F.col("risky_share"),
        F.log1p("days_inactive"),
    ]
    customer_count, *moments = profiles.agg(
        F.count("*"),
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in features),
    ).first()
    if not customer_count:
        return profiles.withColumn("cluster_id", F.lit(0))

    scaled = F.array(
        *(_standardize(value, *stats) for value, stats in zip(features, moments))
    )
    features_df = profiles.withColumn("features", array_to_vector(scaled))
    # K-means initialization samples per partition, so reproducibility requires a fixed
    # partitioning and row order.
    num_partitions = max(_MIN_TASKS, customer_count // _CUSTOMERS_PER_TASK)
    partitioned = features_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    with cached(partitioned.select("features")) as training_df:
        model = _fit_kmeans(training_df, num_clusters)
    return model.transform(features_df).drop("features")


def _standardize(value: Column, mean: float, stddev: float) -> Column:
    """Return the z-score, rounding the statistics so float summation order cannot affect reruns."""
    mean, stddev = round(mean, 10), round(stddev, 10)
    return (value - mean) / stddev if stddev else F.lit(0.0)


def _fit_kmeans(training_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with the next seed only if a cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=100,
            tol=0.005,
            predictionCol="cluster_id",
        ).fit(training_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model
