"""Redemption propensity for newly granted vouchers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import DateLike
from walletlake.functions.filters import filled
from walletlake.models.fitting import HORIZON_DAYS, Backtest, fit_logistic_regression
from walletlake.operators.skew import salted_join
from walletlake.records.promotion import deadline, is_grant, is_used
from walletlake.records.transactions import payments
from walletlake.schemas import CAMPAIGNS, PROMOTIONS, TRANS_TYPES, TRANSACTIONS
from walletlake.sources.frames import materialize, union_all
from walletlake.sources.warehouse import Warehouse


def get_first_grants(events: DataFrame) -> DataFrame:
    """Return the first grant of each voucher code, with the batch date of its first redemption as `used_on`."""
    first_grant = F.min(
        F.when(is_grant(), F.struct("batch_date", "customer_id", "campaign_id"))
    )
    return (
        events.filter(filled("voucher_code"))
        .groupBy("voucher_code")
        .agg(
            first_grant.alias("grant"),
            F.min(F.when(is_used(), F.col("batch_date"))).alias("used_on"),
        )
        .filter(F.col("grant").isNotNull())
        .select("voucher_code", "grant.*", "used_on")
    )


def _smoothed_log_odds(used: str, granted: str, prior: float) -> Column:
    """Return the log odds of redemption, smoothed towards a 25% rate with a pseudo-count of `prior` vouchers."""
    return F.log(
        (F.col(used) + prior / 4) / (F.col(granted) - F.col(used) + prior * 3 / 4)
    )


def predict_redemption(
    events: DataFrame,
    campaigns: DataFrame,
    transactions: DataFrame,
    trans_types: DataFrame,
    backtest: Backtest,
) -> DataFrame:
    """Return the redemption probability and observed outcome for vouchers granted after the cutoff.

    Features include the customer's and campaign's redemption rates as of the cutoff, the customer's recent
    payment activity, and the number of days until the voucher expires or the horizon ends.
    """
    horizon = backtest.horizon
    age = F.col("age")
    cutoff = F.col("cutoff")
    used_on = F.col("used_on")
    was_used = (used_on <= cutoff).eqNullSafe(True)
    grants = backtest.views(materialize(get_first_grants(events))).withColumn(
        "was_used", was_used
    )
    past_grants = grants.filter(age >= 0)
    recent_payments = backtest.views(payments(transactions, trans_types)).filter(
        age.between(0, horizon - 1)
    )
    customer_stats = (
        union_all(
            [
                past_grants.select("customer_id", "cutoff", "was_used"),
                recent_payments.select(
                    F.col("user_id").alias("customer_id"),
                    "cutoff",
                    age.alias("paid_age"),
                ),
            ]
        )
        .groupBy("customer_id", "cutoff")
        .agg(
            F.count("was_used").alias("given"),
            F.count_if("was_used").alias("used"),
            F.count("paid_age").alias("payments"),
            (horizon - F.min("paid_age")).alias("freshness"),
        )
    )
    # Materialize so that the planner knows the size and uses a broadcast join instead of shuffling vouchers by campaign.
    campaign_stats = materialize(
        past_grants.groupBy("campaign_id", "cutoff").agg(
            F.count("*").alias("campaign_given"),
            F.count_if("was_used").alias("campaign_used"),
        )
    )
    days_valid = (
        F.datediff(
            deadline(F.col("batch_date").cast("timestamp_ntz")).cast("date"),
            "batch_date",
        )
        + 1
    )
    vouchers = materialize(
        salted_join(
            grants.filter(age < 0),
            customer_stats,
            ["customer_id", "cutoff"],
            spread_by="voucher_code",
        )
        .join(campaigns.withColumn("is_listed", F.lit(1)), "campaign_id", "left")
        .withColumn(
            "days_valid", F.greatest(F.least(days_valid, F.lit(horizon)), F.lit(0))
        )
        .join(campaign_stats, ["campaign_id", "cutoff"], "left")
        .fillna(
            0,
            [
                "is_listed",
                "given",
                "used",
                "payments",
                "freshness",
                "campaign_given",
                "campaign_used",
            ],
        )
        .withColumn(
            "redeemed", (used_on <= F.date_add(cutoff, horizon)).eqNullSafe(True)
        )
    )
    features = [
        _smoothed_log_odds("used", "given", prior=2),
        _smoothed_log_odds("campaign_used", "campaign_given", prior=40),
        F.log1p("payments"),
        F.col("freshness"),
        F.log1p("days_valid"),
        F.log1p(F.least("days_valid", age + horizon + 1)),
        F.col("was_used"),
        F.col("is_listed"),
    ]
    customer_rate = 1 / (1 + F.exp(-features[0]))
    probability = fit_logistic_regression(
        backtest.training(vouchers), features, F.col("redeemed"), customer_rate
    )
    return backtest.scoring(vouchers).select(
        "voucher_code",
        "customer_id",
        "campaign_id",
        backtest.observed("redeemed"),
        probability.alias("use_probability"),
    )


def redemption_propensity(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Predict the redemption probability of each voucher granted after `as_of`, using the data up to that date.

    By default, this scores vouchers granted in the feed's last four weeks. Pass yesterday's date to score today's
    vouchers on all available history; `redeemed` is then null because their horizon hasn't elapsed yet.
    """
    warehouse = Warehouse(spark, data_dir)
    events = warehouse.read(PROMOTIONS)
    transactions = warehouse.read(TRANSACTIONS)
    backtest = Backtest(events, horizon, as_of)
    return predict_redemption(
        events,
        warehouse.lookup(CAMPAIGNS),
        transactions,
        warehouse.lookup(TRANS_TYPES),
        backtest,
    )
