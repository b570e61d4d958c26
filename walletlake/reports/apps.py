"""App affinity and market basket analysis for cross-promotions and bundles."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.functions.sets import union_ids
from walletlake.operators.baskets import count_pairs, find_frequent_itemsets
from walletlake.records.transactions import payments
from walletlake.schemas import ACTIVITY, TRANS_TYPES, TRANSACTIONS
from walletlake.sources.frames import materialize
from walletlake.sources.warehouse import Warehouse


def compute_payer_overlap(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Compute the exact Jaccard index and lift for each pair of apps with a common payer."""
    app_payments = payments(transactions, types).filter(filled("app_id"))
    baskets = materialize(
        app_payments.groupBy("user_id").agg(F.collect_set("app_id").alias("items"))
    )
    pair_counts = materialize(count_pairs(baskets))
    payers_per_app = pair_counts.filter(F.col("item_a") == F.col("item_b")).select(
        "item_a", "baskets"
    )
    total_payers = baskets.agg(F.count("*")).scalar()
    both_payers, payers_a, payers_b = (
        F.col(name).cast("double") for name in ("both_payers", "payers_a", "payers_b")
    )
    return (
        pair_counts.filter(F.col("item_a") < F.col("item_b"))
        .toDF("app_a", "app_b", "both_payers")
        .join(payers_per_app.toDF("app_a", "payers_a"), "app_a")
        .join(payers_per_app.toDF("app_b", "payers_b"), "app_b")
        .select(
            "app_a",
            "app_b",
            "payers_a",
            "payers_b",
            "both_payers",
            (both_payers / (payers_a + payers_b - both_payers)).alias("jaccard"),
            (both_payers * total_payers / (payers_a * payers_b)).alias("lift"),
        )
    )


def find_frequent_app_sets(
    activity: DataFrame, min_users: int, min_support: float
) -> DataFrame:
    """Find sets of two to four apps that meet both `min_users` and `min_support` among users with any app."""
    baskets = activity.select(union_ids(F.col("app_ids")).alias("items")).filter(
        F.size("items") > 0
    )
    user_count = baskets.count()
    min_count = max(min_users, math.ceil(Fraction(str(min_support)) * user_count), 1)
    return find_frequent_itemsets(baskets, min_count).select(
        F.col("items").alias("app_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("users"),
        F.try_divide("baskets", F.lit(user_count)).alias("support"),
    )


def app_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payer overlap per app pair, to identify apps that share more payers than expected by chance."""
    warehouse = Warehouse(spark, data_dir)
    return compute_payer_overlap(
        warehouse.read(TRANSACTIONS), warehouse.lookup(TRANS_TYPES)
    )


def frequent_app_sets(
    spark: SparkSession, data_dir: str, min_users: int = 10, min_support: float = 0.01
) -> DataFrame:
    """Return frequent itemsets of two to four apps as candidates for bundled offers."""
    return find_frequent_app_sets(
        Warehouse(spark, data_dir).records(ACTIVITY), min_users, min_support
    )
