"""App recommendations for each payer, using item-based collaborative filtering on payment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.models.fitting import HORIZON_DAYS, Backtest
from walletlake.operators.baskets import count_pairs, score_targets
from walletlake.records.transactions import payments
from walletlake.schemas import APPS, TRANS_TYPES, TRANSACTIONS
from walletlake.sources.frames import materialize
from walletlake.sources.warehouse import Warehouse

# Pseudo-count for smoothing towards overall popularity, so that apps with few payers recommend popular apps.
PRIOR_PAYERS = 10
_WEIGHT_UNIT = 10**9


def compute_app_weights(baskets: DataFrame, apps: DataFrame) -> DataFrame:
    """For each app with payers (`item`), compute the smoothed share who also use each catalogue app (`target`)."""
    pair_counts = materialize(count_pairs(baskets))
    payer_counts = pair_counts.filter(F.col("item_a") == F.col("item_b")).select(
        "item_a", "baskets"
    )
    popularity = F.zeroifnull("target_payers") / baskets.agg(F.count("*")).scalar()
    smoothed_share = (F.zeroifnull("baskets") + PRIOR_PAYERS * popularity) / (
        F.col("payers") + PRIOR_PAYERS
    )
    return (
        payer_counts.toDF("item", "payers")
        .withColumn("catalogue", apps.agg(F.collect_list("app_id")).scalar())
        .withColumn("target", F.explode("catalogue"))
        .withColumns(
            {
                "item_a": F.least("item", "target"),
                "item_b": F.greatest("item", "target"),
            }
        )
        .join(pair_counts, ["item_a", "item_b"], "left")
        .join(payer_counts.toDF("target", "target_payers"), "target", "left")
        .select(
            "item",
            "target",
            (smoothed_share * _WEIGHT_UNIT).cast("bigint").alias("weight"),
        )
    )


def recommend_apps(payments_df: DataFrame, apps: DataFrame, places: int) -> DataFrame:
    """Return the top `places` catalogue apps each payer hasn't paid in, scored by summing weights over their apps."""
    baskets = materialize(
        payments_df.join(apps, "app_id", "left_semi")
        .groupBy(F.col("user_id").alias("owner"))
        .agg(F.collect_set("app_id").alias("items"))
    )
    payers = baskets.withColumn("barred", F.col("items"))
    return score_targets(payers, compute_app_weights(baskets, apps), places).select(
        F.col("owner").alias("user_id"),
        "place",
        F.col("target").alias("app_id"),
        (F.col("score") / _WEIGHT_UNIT).alias("score"),
    )


def app_recommendations(
    spark: SparkSession,
    data_dir: str,
    places: int = 5,
    held_back_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Recommend up to `places` new apps to every payer.

    The feed's last `held_back_days` are held out for evaluation. Pass 0 to use all the data.
    """
    warehouse = Warehouse(spark, data_dir)
    transactions = warehouse.read(TRANSACTIONS)
    train_df = transactions.filter(
        F.col("batch_date") <= Backtest(transactions, held_back_days).scoring_cutoff
    )
    return recommend_apps(
        payments(train_df, warehouse.lookup(TRANS_TYPES)),
        warehouse.lookup(APPS),
        places,
    )
