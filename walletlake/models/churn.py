"""Churn prediction for recently active users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import DateLike
from walletlake.functions.totals import total
from walletlake.models.fitting import HORIZON_DAYS, Backtest, fit_logistic_regression
from walletlake.records.transactions import counted
from walletlake.schemas import TRANS_TYPES, TRANSACTIONS
from walletlake.sources.frames import materialize
from walletlake.sources.warehouse import Warehouse


def predict_churn(
    transactions: DataFrame, trans_types: DataFrame, backtest: Backtest
) -> DataFrame:
    """Return the churn probability and observed outcome for users active in the horizon before the cutoff.

    Inactivity is a stronger signal for a daily user than for a monthly one, so the features include both the raw
    idle days and the number of visits the user would normally have made in that time.
    """
    age = F.col("age")
    idle_days = F.col("idle_days")
    horizon = backtest.horizon
    is_past = age >= 0
    daily_activity = (
        counted(transactions, trans_types)
        .groupBy("user_id", "batch_date")
        .agg(F.count("*").alias("rows"), F.count_if("is_payment").alias("payments"))
    )
    users = materialize(
        backtest.views(daily_activity)
        .groupBy("user_id", "cutoff")
        .agg(
            F.min(F.when(is_past, age)).alias("idle_days"),
            F.max(age).alias("known_days"),
            F.count_if(is_past).alias("active_days"),
            F.count_if(age.between(0, horizon - 1)).alias("recent_days"),
            total("rows", is_past).alias("rows"),
            total("payments", is_past).alias("payments"),
            (F.min(age) >= 0).alias("churned"),
        )
        .filter(idle_days < horizon)
    )
    # Add a week to the observed span so that one or two visits don't produce an inflated rate.
    visit_rate = F.col("active_days") / (F.col("known_days") - idle_days + 7)
    features = [
        idle_days,
        F.log1p(idle_days * visit_rate),
        idle_days * visit_rate,
        F.log(visit_rate),
        F.log("recent_days"),
        F.log(F.col("rows") / F.col("active_days")),
        F.col("payments") / F.col("rows"),
    ]
    probability = fit_logistic_regression(
        backtest.training(users),
        features,
        F.col("churned"),
        (idle_days + 1) / (2 * horizon),
    )
    return backtest.scoring(users).select(
        "user_id",
        "idle_days",
        backtest.observed("churned"),
        probability.alias("churn_probability"),
    )


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Predict each recently active user's probability of being inactive for the next `horizon` days.

    By default, this backtests on the feed's last four weeks. To score future weeks instead, pass the feed's
    latest date as `as_of`. `churned` is then null.
    """
    warehouse = Warehouse(spark, data_dir)
    transactions = warehouse.read(TRANSACTIONS)
    return predict_churn(
        transactions,
        warehouse.lookup(TRANS_TYPES),
        Backtest(transactions, horizon, as_of),
    )
