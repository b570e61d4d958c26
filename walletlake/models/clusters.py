"""Behavioural segmentation of users by transaction frequency, app diversity and amount."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.models.fitting import as_vector
from walletlake.records.transactions import counted
from walletlake.schemas import TRANS_TYPES, TRANSACTIONS
from walletlake.sources.frames import materialize
from walletlake.sources.warehouse import Warehouse

FEATURES = ("log_days", "log_apps", "pay_share", "log_amount")


def build_behaviour_features(
    transactions: DataFrame, trans_types: DataFrame
) -> DataFrame:
    """Build the clustering features for every active user.

    Dates and apps have low cardinality, so `collect_set` can compute their distinct counts in a single shuffle.
    """
    amount = F.col("amount")
    return (
        counted(transactions, trans_types)
        .groupBy("user_id")
        .agg(
            F.log1p(F.size(F.collect_set("batch_date"))).alias("log_days"),
            F.log1p(F.size(F.collect_set("app_id"))).alias("log_apps"),
            (F.count_if("is_payment") / F.count("*")).alias("pay_share"),
            F.log1p(F.zeroifnull(F.avg(F.when(amount > 0, amount)))).alias(
                "log_amount"
            ),
        )
    )


def cluster_users(users: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Assign each user a `cluster_no` using k-means, with features standardized to mean 0 and variance 1."""
    stats = users.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats)
        if stddev
    ]
    if not scaled_features:
        return users.withColumn("cluster_no", F.lit(0))
    features_df = users.withColumn("features", as_vector(scaled_features))
    model = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_no"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def behaviour_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return the four behavioural features and the cluster assignment of every active user."""
    warehouse = Warehouse(spark, data_dir)
    return cluster_users(
        materialize(
            build_behaviour_features(
                warehouse.read(TRANSACTIONS), warehouse.lookup(TRANS_TYPES)
            )
        ),
        clusters,
        seed,
    )
