"""Payment reports by user, app and channel. Redelivered rows are deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.functions.times import latest_batch_date
from walletlake.functions.totals import total
from walletlake.operators.split_window import key_total, split_window, sum_before
from walletlake.records.transactions import (
    get_distinct_payments,
    deduplicate_deliveries,
    filter_payment_attempts,
    succeeded,
)
from walletlake.schemas import APPS, TRANS_TYPES, TRANSACTIONS
from walletlake.sources.frames import materialize
from walletlake.sources.warehouse import Warehouse

SCORE_STEPS = 5

# Values more than about 1% apart fall into different log-scale buckets; the full 64-bit range needs under 9,000.
_PIECES_PER_E_FOLD = 100


def with_quantile_scores(
    df: DataFrame, measures: dict[str, Column], max_score: int = SCORE_STEPS
) -> DataFrame:
    """Score each integer measure from 1 to `max_score` by the exact fraction of rows with a lower value.

    Equal values get equal scores. Only distinct values are ranked, partitioned into log-scale buckets. This
    yields the minimum value for each score, so rows are compared against a few thresholds without being sorted.
    """
    value = F.col("value")
    values = F.array(*(measure.cast("bigint") for measure in measures.values()))
    histogram = (
        df.select(F.posexplode(values).alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    log_bucket = F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * _PIECES_PER_E_FOLD
    )
    ranked = split_window(
        histogram,
        ["measure"],
        log_bucket,
        ["value"],
        lower=sum_before(F.col("count")),
        rows=key_total(F.col("count")),
    )
    thresholds = (
        ranked.groupBy(
            "measure", F.expr(f"1 + {max_score:d} * lower DIV rows").alias("score")
        )
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def compute_score(index: int, measure: Column) -> Column:
        eligible_scores = [
            F.when(measure >= row.least, row.score)
            for row in thresholds
            if row.measure == index
        ]
        return F.array_max(F.array(F.lit(1), *eligible_scores))

    return df.withColumns(
        {
            name: compute_score(i, measure)
            for i, (name, measure) in enumerate(measures.items())
        }
    )


def score_payers(transactions: DataFrame, trans_types: DataFrame) -> DataFrame:
    """Compute each payer's recency, frequency and monetary (RFM) values and score them against all payers."""
    payers = (
        get_distinct_payments(transactions, trans_types)
        .groupBy("user_id")
        .agg(
            F.max("batch_date").alias("last_paid"),
            F.count("*").alias("payments"),
            total("amount").alias("spend"),
        )
        .withColumn(
            "recency_days", F.datediff(latest_batch_date(transactions), "last_paid")
        )
        .select("user_id", "recency_days", "payments", "spend")
    )
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("payments"),
        "m_score": F.col("spend"),
    }
    return with_quantile_scores(materialize(payers), measures)


def aggregate_monthly_app_payments(
    transactions: DataFrame, trans_types: DataFrame, apps: DataFrame
) -> DataFrame:
    """Aggregate attempts, payments, payers and revenue by app and month. Null and unknown app IDs are kept."""
    app_window = Window.partitionBy("app_id").orderBy("pay_month")
    has_prev_month = F.lag("pay_month").over(app_window) == F.add_months(
        "pay_month", -1
    )
    return (
        deduplicate_deliveries(filter_payment_attempts(transactions, trans_types))
        .groupBy(F.trunc("batch_date", "month").alias("pay_month"), "app_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(succeeded()).alias("payments"),
            F.count_distinct(F.when(succeeded(), F.col("user_id"))).alias("payers"),
            total("amount", succeeded()).alias("amount"),
        )
        .join(apps, "app_id", "left")
        .select(
            "pay_month",
            "app_id",
            "app_name",
            "attempts",
            "payments",
            (F.col("payments") / F.col("attempts")).alias("success_rate"),
            "payers",
            "amount",
            F.when(
                has_prev_month, F.col("amount") - F.lag("amount").over(app_window)
            ).alias("amount_change"),
        )
    )


def rank_payers(
    transactions: DataFrame, trans_types: DataFrame, places: int
) -> DataFrame:
    """Return each app's top `places` spenders and their share of its revenue, breaking ties by lowest user ID.

    Grouping sets compute each app's total in the same aggregation, as an extra row with a null user ID. The rank
    filter lets each task keep only its local top N before the shuffle by app, so no task sees all of an app's payers.
    """
    is_total = F.col("user_id").isNull()
    rank = F.row_number().over(
        Window.partitionBy("app_id", is_total).orderBy(F.desc("spend"), "user_id")
    )
    app_revenue = F.max(F.when(is_total & (F.col("spend") > 0), F.col("spend"))).over(
        Window.partitionBy("app_id")
    )
    return (
        get_distinct_payments(transactions.filter(filled("app_id")), trans_types)
        .groupingSets([["app_id", "user_id"], ["app_id"]], "app_id", "user_id")
        .agg(F.count("*").alias("payments"), total("amount").alias("spend"))
        .withColumn("place", rank)
        .filter(F.col("place") <= places)
        .select(
            "app_id",
            "place",
            "user_id",
            "payments",
            "spend",
            (F.col("spend") / app_revenue).alias("spend_share"),
        )
        .filter(~is_total)
    )


def find_preferred_channels(
    transactions: DataFrame, trans_types: DataFrame
) -> DataFrame:
    """Return each user's most frequently used payment channel, breaking ties by lowest channel ID."""
    top_channel = F.min(F.struct(-F.col("count"), "pmc_id")).pmc_id
    return (
        get_distinct_payments(transactions.filter(filled("pmc_id")), trans_types)
        .groupBy("user_id", "pmc_id")
        .count()
        .groupBy("user_id")
        .agg(
            top_channel.alias("main_pmc_id"),
            (F.max("count") / F.sum("count")).alias("main_share"),
            F.sum("count").alias("payments"),
            F.count("*").cast("int").alias("channels"),
        )
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payer from 1 to 5 on recency, frequency and monetary value, for value-based segmentation."""
    warehouse = Warehouse(spark, data_dir)
    return score_payers(warehouse.read(TRANSACTIONS), warehouse.lookup(TRANS_TYPES))


def app_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's monthly attempts, success rate, payers, revenue and month-over-month revenue change."""
    warehouse = Warehouse(spark, data_dir)
    return aggregate_monthly_app_payments(
        warehouse.read(TRANSACTIONS),
        warehouse.lookup(TRANS_TYPES),
        warehouse.lookup(APPS),
    )


def top_payers_per_app(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the highest-spending users of each app, for merchant loyalty offers."""
    warehouse = Warehouse(spark, data_dir)
    return rank_payers(
        warehouse.read(TRANSACTIONS), warehouse.lookup(TRANS_TYPES), places
    )


def preferred_payment_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's preferred channel and its share of their payments, for channel-specific offers."""
    warehouse = Warehouse(spark, data_dir)
    return find_preferred_channels(
        warehouse.read(TRANSACTIONS), warehouse.lookup(TRANS_TYPES)
    )
