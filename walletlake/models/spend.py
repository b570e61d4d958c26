"""Spend forecasting for recent payers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import DateLike
from walletlake.functions.totals import total
from walletlake.models.fitting import HORIZON_DAYS, Backtest, fit_linear_regression
from walletlake.records.transactions import get_distinct_payments
from walletlake.schemas import TRANS_TYPES, TRANSACTIONS
from walletlake.sources.frames import materialize
from walletlake.sources.warehouse import Warehouse

# Upper bound on the predicted log spend: the log of the largest sum that fits in a 64-bit integer.
_MAX_LOG_SPEND = 43.6


def aggregate_daily_spend(transactions: DataFrame, trans_types: DataFrame) -> DataFrame:
    """Aggregate payment count and spend per user and date. Refunds and null amounts count as zero spend."""
    return (
        get_distinct_payments(transactions, trans_types)
        .groupBy("user_id", "batch_date")
        .agg(
            F.count("*").alias("payments"),
            total("amount", F.col("amount") > 0).alias("spend"),
        )
    )


def predict_spend(
    transactions: DataFrame, trans_types: DataFrame, backtest: Backtest
) -> DataFrame:
    """Return the predicted and actual spend of users who paid in the horizon before the cutoff.

    The model is fitted on log spend, so it estimates a user's typical spend and is robust to a few very large
    accounts. Its forecasts rank users well, but their sum underestimates the expected total.
    """
    age = F.col("age")
    idle_days = F.col("idle_days")
    horizon = backtest.horizon
    is_past = age >= 0
    is_recent = age.between(0, horizon - 1)
    payers = materialize(
        backtest.views(aggregate_daily_spend(transactions, trans_types))
        .groupBy("user_id", "cutoff")
        .agg(
            F.min(F.when(is_past, age)).alias("idle_days"),
            F.max(age).alias("known_days"),
            F.count_if(is_past).alias("pay_days"),
            F.count_if(is_recent).alias("recent_days"),
            F.avg(F.when(is_past, F.log1p("spend"))).alias("log_day_spend"),
            total("spend", is_recent).alias("past_spend"),
            total("spend", ~is_past).alias("actual_spend"),
        )
        .filter(idle_days < horizon)
    )
    pay_rate = F.col("pay_days") / (F.col("known_days") - idle_days + 7)
    features = [
        F.log1p("past_spend"),
        F.col("log_day_spend"),
        F.log("recent_days"),
        F.log(pay_rate),
        idle_days,
        F.log1p(idle_days * pay_rate),
    ]
    log_spend = fit_linear_regression(
        backtest.training(payers),
        features,
        F.log1p("actual_spend"),
        F.log1p("past_spend"),
    )
    forecast = F.expm1(
        F.least(F.greatest(log_spend, F.lit(0.0)), F.lit(_MAX_LOG_SPEND))
    )
    return backtest.scoring(payers).select(
        "user_id",
        "past_spend",
        backtest.observed("actual_spend"),
        forecast.alias("predicted_spend"),
    )


def spend_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Predict each recent payer's spend over the next `horizon` days.

    By default, this backtests on the feed's last four weeks. To forecast future weeks instead, pass the feed's
    latest date as `as_of`. `actual_spend` is then null.
    """
    warehouse = Warehouse(spark, data_dir)
    transactions = warehouse.read(TRANSACTIONS)
    return predict_spend(
        transactions,
        warehouse.lookup(TRANS_TYPES),
        Backtest(transactions, horizon, as_of),
    )
