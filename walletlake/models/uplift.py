"""Estimate the incremental spend caused by a voucher for each customer.

Voucher assignment is confounded: active customers receive more vouchers and would spend more anyway. The
estimator therefore residualises both treatment and outcome on the customer's history, then fits the effect on
the residuals (the R-learner of Nie and Wager, Biometrika 2021). It can't adjust for unobserved confounders,
so validate major decisions with a control group.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import DateLike
from walletlake.functions.filters import filled
from walletlake.functions.totals import total
from walletlake.models.fitting import (
    HORIZON_DAYS,
    Backtest,
    fit_linear_regression,
    fit_logistic_regression,
)
from walletlake.models.spend import aggregate_daily_spend
from walletlake.records.promotion import is_grant, is_used
from walletlake.schemas import (
    CAMPAIGNS,
    DEMOGRAPHIC,
    PROMOTIONS,
    TRANS_TYPES,
    TRANSACTIONS,
)
from walletlake.sources.frames import materialize
from walletlake.sources.warehouse import Warehouse

# Ages outside this range are data entry errors and are imputed with the typical age.
_PLAUSIBLE_AGES, _TYPICAL_AGE = (10, 100), 30


def build_study_population(
    events: DataFrame,
    campaigns: DataFrame,
    transactions: DataFrame,
    transaction_types: DataFrame,
    profiles: DataFrame,
    cutoff: date,
    horizon: int,
) -> DataFrame:
    """Return every customer known at the cutoff, with historical features and spend over the following horizon.

    `got_voucher` flags a grant in the first half of the horizon, which leaves it time to take effect.
    """
    days_before_cutoff = F.datediff(F.lit(cutoff), "batch_date")
    is_past = days_before_cutoff >= 0
    spend_stats = (
        aggregate_daily_spend(transactions, transaction_types)
        .groupBy("user_id")
        .agg(
            total("spend", days_before_cutoff.between(0, horizon - 1)).alias(
                "past_spend"
            ),
            total("spend", days_before_cutoff.between(horizon, 2 * horizon - 1)).alias(
                "older_spend"
            ),
            F.count_if(is_past).alias("pay_days"),
            F.greatest(
                horizon - F.min(F.when(is_past, days_before_cutoff)), F.lit(0)
            ).alias("freshness"),
            total("spend", ~is_past).alias("actual_spend"),
        )
    )
    voucher_stats = (
        events.filter(filled("customer_id"))
        .join(campaigns, "campaign_id", "left_semi")
        .groupBy(F.col("customer_id").alias("user_id"))
        .agg(
            F.count_if(is_past & is_grant()).alias("past_grants"),
            F.count_if(is_past & is_used()).alias("past_uses"),
            F.bool_or(
                is_grant() & days_before_cutoff.between(-(horizon // 2), -1)
            ).alias("got_voucher"),
        )
    )
    known_at_cutoff = F.col("has_profile") | (
        F.col("pay_days") + F.col("past_grants") + F.col("past_uses") > 0
    )
    return (
        profiles.select(
            "user_id", "age", "profile_level", F.lit(True).alias("has_profile")
        )
        .join(spend_stats, "user_id", "full")
        .join(voucher_stats, "user_id", "full")
        .fillna(0, [*spend_stats.columns, *voucher_stats.columns, "profile_level"])
        .fillna(False)
        .filter(known_at_cutoff)
    )


def _cross_fit_effects(residuals: DataFrame, features: list[Column]) -> Column:
    """Predict treatment effects with two-fold cross-fitting, to avoid overfitting to a customer's own outcome."""
    treatment_residual = F.col("surprise")
    in_first_fold = F.xxhash64("user_id") < 0

    def fit_fold(in_fold: Column) -> Column:
        train_df = residuals.filter(in_fold & (treatment_residual != 0))
        return fit_linear_regression(
            train_df,
            features,
            F.col("excess") / treatment_residual,
            F.lit(0.0),
            weight=treatment_residual * treatment_residual,
        )

    return F.when(in_first_fold, fit_fold(~in_first_fold)).otherwise(
        fit_fold(in_first_fold)
    )


def _calibrate_effects(residuals: DataFrame, effect: Column) -> Column:
    """Shrink out-of-fold effects towards the average treatment effect.

    The shrinkage factor is the slope of the observed effects on the predicted ones (the best linear predictor of
    Chernozhukov, Demirer, Duflo and Fernandez-Val, 2018), clipped to [0, 1]. If the predicted heterogeneity is
    noise, the slope is near 0 and every customer gets the average effect.
    """
    weight = F.col("surprise") ** 2
    residual_product = F.col("surprise") * F.col("excess")
    weighted_terms = (
        residual_product,
        residual_product * effect,
        weight * effect,
        weight * effect**2,
    )
    means = residuals.agg(
        *(
            F.zeroifnull(F.try_divide(F.sum(term), F.sum(weight)))
            for term in weighted_terms
        )
    ).first()
    mean_observed, mean_product, mean_predicted, mean_square = means
    covariance = mean_product - mean_observed * mean_predicted
    variance = mean_square - mean_predicted**2
    slope = min(max(covariance / variance, 0.0), 1.0) if variance > 0 else 0.0
    return mean_observed + slope * (effect - mean_predicted)


def estimate_effects(
    customers: DataFrame,
    features: list[Column],
    outcome: Column,
    scoring_df: DataFrame | None = None,
) -> DataFrame:
    """Fit on `customers` and add effect estimates to `scoring_df`, which defaults to `customers`.

    Adds `voucher_probability` (the propensity score), `baseline` (the expected outcome without a voucher) and
    `uplift` (the treatment effect).
    """
    treated = F.col("got_voucher").cast("double")
    treatment_rate, mean_outcome = customers.agg(
        F.zeroifnull(F.avg(treated)), F.zeroifnull(F.avg(outcome))
    ).first()
    propensity = fit_logistic_regression(
        customers, features, F.col("got_voucher"), fallback=F.lit(treatment_rate)
    )
    expected_outcome = fit_linear_regression(
        customers, features, outcome, fallback=F.lit(mean_outcome)
    )
    residuals = customers.withColumns(
        {"surprise": treated - propensity, "excess": outcome - expected_outcome}
    )
    uplift = _calibrate_effects(residuals, _cross_fit_effects(residuals, features))
    estimates = (customers if scoring_df is None else scoring_df).withColumns(
        {"voucher_probability": propensity, "uplift": uplift}
    )
    return estimates.withColumn(
        "baseline", expected_outcome - F.col("voucher_probability") * F.col("uplift")
    )


def predict_uplift(customers: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit on a study population and predict voucher uplift for `scoring_df`, in minor currency units.

    The target is log(1 + spend / scale), where the scale is the customer's own past spend plus the median positive
    spend. This limits the influence of business accounts and outliers without clipping. After the inverse transform,
    the estimates describe a typical four weeks for that customer rather than a mean driven by rare large payments.
    """
    [median_spend] = customers.filter(F.col("actual_spend") > 0).approxQuantile(
        "actual_spend", [0.5], 0.001
    ) or [1.0]
    scale = median_spend + (F.col("past_spend") + F.col("older_spend")) / 2
    features = [
        F.col("past_spend") / scale,
        F.col("older_spend") / scale,
        F.log1p("pay_days"),
        F.col("freshness"),
        F.log1p("past_grants"),
        F.log1p("past_uses"),
        F.when(F.col("age").between(*_PLAUSIBLE_AGES), F.col("age")).otherwise(
            _TYPICAL_AGE
        ),
        F.col("profile_level"),
    ]
    baseline = scale * F.expm1(F.greatest("baseline", F.lit(0.0)))
    return estimate_effects(
        customers, features, F.log1p(F.col("actual_spend") / scale), scoring_df
    ).select(
        "user_id",
        "got_voucher",
        "voucher_probability",
        "actual_spend",
        baseline.alias("baseline_spend"),
        ((scale + baseline) * F.expm1("uplift")).alias("uplift"),
    )


def campaign_uplift(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Estimate each customer's incremental four-week spend from a voucher, for campaign targeting.

    With `as_of`, train on the four weeks up to that date and predict the following four. Otherwise, estimate
    effects retrospectively over the feed's last four weeks.
    """
    warehouse = Warehouse(spark, data_dir)
    transactions = warehouse.read(TRANSACTIONS)
    backtest = Backtest(transactions, horizon, as_of)
    sources = (
        warehouse.read(PROMOTIONS),
        warehouse.lookup(CAMPAIGNS),
        transactions,
        warehouse.lookup(TRANS_TYPES),
    )

    def build_population(cutoff: date) -> DataFrame:
        return materialize(
            build_study_population(
                *sources, warehouse.records(DEMOGRAPHIC), cutoff, horizon
            )
        )

    scoring_df = build_population(backtest.scoring_cutoff)
    estimates = predict_uplift(
        scoring_df if as_of is None else build_population(backtest.training_cutoff),
        scoring_df,
    )
    return estimates.withColumns(
        {name: backtest.observed(name) for name in ("got_voucher", "actual_spend")}
    )
