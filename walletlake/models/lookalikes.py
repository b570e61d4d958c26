"""Lookalike audiences: expand a campaign to the customers most similar to those who redeemed its vouchers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import START_DATE, DateLike, as_date
from walletlake.functions.sets import union_ids
from walletlake.operators.baskets import score_targets
from walletlake.operators.skew import with_key_range
from walletlake.operators.split_window import split_window, sum_before
from walletlake.records.promotion import is_used
from walletlake.schemas import ACTIVITY, DEMOGRAPHIC, PROMOTIONS
from walletlake.sources.frames import materialize
from walletlake.sources.warehouse import Warehouse

# Pseudo-count for smoothing each group towards its parent group, to avoid overfitting to a few redeemers.
PRIOR_CUSTOMERS = 100
_WEIGHT_UNIT = 10**6
_LOTS = 2**16


def _hash_feature(name: str, value: Column) -> Column:
    return F.xxhash64(F.lit(name), value)


def _constant_feature() -> Column:
    """Return the feature shared by all customers. Its counts give the group sizes."""
    return _hash_feature("customer", F.lit(True))


def build_customer_features(
    profiles: DataFrame, activity: DataFrame, as_of: DateLike
) -> DataFrame:
    """Encode each stored customer (`owner`) as a set of hashed features (`items`). Null is its own category."""

    def encode_recency(name: str) -> Column:
        """Hash the number of days since a date, bucketed on a log2 scale."""
        days = F.datediff(F.lit(as_date(as_of)), name)
        return _hash_feature(name, F.floor(F.log2(F.when(days < 1, 1).otherwise(days))))

    def encode_ids(name: str) -> Column:
        return F.transform(
            union_ids(F.col(name)), lambda value: _hash_feature(name, value)
        )

    scalar_features = F.array(
        _constant_feature(),
        _hash_feature("gender", F.col("gender")),
        _hash_feature("level", F.col("profile_level")),
        _hash_feature("decade", F.floor(F.col("age") / 10)),
        *map(
            encode_recency, ("first_active_date", "last_active_date", "last_pay_date")
        ),
    )
    return profiles.join(activity, "user_id", "full").select(
        F.col("user_id").alias("owner"),
        F.concat(scalar_features, encode_ids("app_ids"), encode_ids("pmc_ids")).alias(
            "items"
        ),
    )


def compute_feature_weights(customers: DataFrame) -> DataFrame:
    """Compute the smoothed log lift of each feature (`item`) among the redeemers of each campaign (`target`)."""
    feature_counts = materialize(
        customers.select(F.explode("items").alias("item"), "redeemed")
        .select("item", F.posexplode_outer("redeemed").alias("position", "target"))
        .groupBy("item", "target")
        .agg(
            F.count("*").alias("holders"),
            F.count_if(F.zeroifnull("position") == 0).alias("customers"),
        )
        .groupBy("item")
        .agg(
            F.sum("customers").alias("customers"),
            F.zeroifnull(
                F.sum(F.when(F.col("target").isNotNull(), F.col("customers")))
            ).alias("redeemers"),
            F.map_from_entries(
                F.collect_list(
                    F.when(F.col("target").isNotNull(), F.struct("target", "holders"))
                )
            ).alias("by_campaign"),
        )
    )
    group_sizes = feature_counts.filter(F.col("item") == _constant_feature()).select(
        F.struct("customers", "redeemers", "by_campaign")
    )

    def smooth_rate(count: Column, group_size: Column, prior_rate: Column) -> Column:
        return (F.zeroifnull(count) + PRIOR_CUSTOMERS * prior_rate) / (
            group_size + PRIOR_CUSTOMERS
        )

    base_rate = F.col("customers") / F.col("sizes.customers")
    redeemer_rate = smooth_rate(F.col("redeemers"), F.col("sizes.redeemers"), base_rate)
    campaign_rate = smooth_rate(
        F.col("by_campaign")[F.col("target")], F.col("seeds"), redeemer_rate
    )
    return (
        feature_counts.withColumn("sizes", group_sizes.scalar())
        .select("*", F.explode("sizes.by_campaign").alias("target", "seeds"))
        .select(
            "item",
            "target",
            (F.log(campaign_rate / base_rate) * _WEIGHT_UNIT)
            .cast("bigint")
            .alias("weight"),
        )
    )


def rank_lookalikes(events: DataFrame, customer_features: DataFrame) -> DataFrame:
    """For each campaign with a stored redeemer, rank all customers with no event in it by descending score.

    The score is a naive Bayes log lift: 0 for an average customer, and higher the more typical their features
    are of the campaign's redeemers. Ties are broken deterministically by hash. Ranking is partitioned by score
    range to avoid sorting a whole campaign in a single task.
    """
    campaign_history = events.groupBy(F.col("customer_id").alias("owner")).agg(
        F.collect_set("campaign_id").alias("barred"),
        F.collect_set(F.when(is_used(), F.col("campaign_id"))).alias("redeemed"),
    )
    customers = materialize(customer_features.join(campaign_history, "owner", "left"))
    tiebreaker = F.pmod(F.xxhash64("owner"), F.lit(_LOTS)) / _LOTS
    scores = materialize(
        score_targets(customers, compute_feature_weights(customers))
    ).withColumn("rank", tiebreaker - F.col("score"))
    bucketed_scores = with_key_range(scores, "rank", like=scores)
    bucket = F.zeroifnull(F.col("key_range").cast("int"))
    return split_window(
        bucketed_scores,
        ["target"],
        bucket,
        ["rank", "owner"],
        ahead=sum_before(F.lit(1)),
    ).select(
        F.col("target").alias("campaign_id"),
        (F.col("ahead") + 1).alias("place"),
        F.col("owner").alias("user_id"),
        (F.col("score") / _WEIGHT_UNIT).alias("score"),
    )


def lookalike_audience(
    spark: SparkSession, data_dir: str, as_of: DateLike = START_DATE
) -> DataFrame:
    """For each campaign, rank all customers without its voucher by similarity to its redeemers."""
    warehouse = Warehouse(spark, data_dir)
    customer_features = build_customer_features(
        warehouse.records(DEMOGRAPHIC), warehouse.records(ACTIVITY), as_of
    )
    return rank_lookalikes(warehouse.read(PROMOTIONS), customer_features)
