"""Linear model fitting with MLlib, and a time-based split that prevents data leakage.

Both solvers need only a few scans, each of which aggregates a small matrix. The fitted model is returned as a
column expression, so scoring is part of the regular query plan.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import compress

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.dates import START_DATE, DateLike, as_date
from walletlake.functions.times import date_array

HORIZON_DAYS = 28

# Enough regularization to keep the fit well defined with constant or collinear features, or perfect separation.
_L2_PENALTY = 1e-3


class Backtest:
    """A time-based split with training and scoring cutoffs one horizon apart.

    A model is trained to predict the horizon after the training cutoff from the data available at that cutoff, then
    applied at the scoring cutoff, `as_of`. This defaults to one horizon before the feed's latest date, leaving a
    holdout period for evaluation. Pass the latest date itself to produce a real forecast.
    """

    def __init__(
        self,
        feed: DataFrame,
        horizon: int = HORIZON_DAYS,
        as_of: DateLike | None = None,
    ):
        self.latest: date = feed.agg(F.max("batch_date")).first()[0] or START_DATE
        self.horizon = horizon
        self.scoring_cutoff = (
            self.latest - timedelta(horizon) if as_of is None else as_date(as_of)
        )
        self.training_cutoff = self.scoring_cutoff - timedelta(horizon)
        if self.scoring_cutoff > self.latest:
            raise ValueError(
                f"can't score as of {self.scoring_cutoff}: the feed ends on {self.latest}"
            )

    def observed(self, outcome_col: str) -> Column:
        """Return the outcome column for the scored rows, or null if the feed doesn't cover their full horizon."""
        is_covered = self.scoring_cutoff + timedelta(self.horizon) <= self.latest
        return F.when(F.lit(is_covered), F.col(outcome_col)).alias(outcome_col)

    def views(self, df: DataFrame) -> DataFrame:
        """Replicate each row per `cutoff` and add its `age` in days at that cutoff.

        Rows in the horizon after the cutoff have a negative age; later rows are dropped.
        """
        return (
            df.withColumn(
                "cutoff",
                F.explode(date_array([self.training_cutoff, self.scoring_cutoff])),
            )
            .withColumn("age", F.datediff("cutoff", "batch_date"))
            .filter(F.col("age") >= -self.horizon)
        )

    def training(self, examples: DataFrame) -> DataFrame:
        """Return the examples at the training cutoff."""
        return examples.filter(F.col("cutoff") == self.training_cutoff)

    def scoring(self, examples: DataFrame) -> DataFrame:
        """Return the examples at the scoring cutoff."""
        return examples.filter(F.col("cutoff") == self.scoring_cutoff)


def as_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric or boolean columns into an MLlib vector."""
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """Fit a logistic regression to a boolean label. Return the probability, or `fallback` if a class is missing."""
    logit = _fit(
        examples,
        features,
        label,
        F.lit(1.0),
        family="binomial",
        regParam=_L2_PENALTY,
        tol=1e-5,
    )
    return fallback if logit is None else 1 / (1 + F.exp(-logit))


def fit_linear_regression(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    fallback: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a least squares regression. Return the prediction, or `fallback` given fewer than two distinct labels."""
    weight = F.lit(1.0) if weight is None else weight
    prediction = _fit(
        examples, features, label, weight, family="gaussian", regParam=_L2_PENALTY
    )
    return fallback if prediction is None else prediction


def _fit(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    **glm_params,
) -> Column | None:
    # Drop constant features: they carry no signal, and rounding error could give them arbitrary coefficients that
    # would distort predictions if they vary at scoring time.
    label_varies, *feature_mask = examples.agg(
        *(F.min(col) < F.max(col) for col in (label, *features))
    ).first()
    if not label_varies:
        return None
    features = list(compress(features, feature_mask)) or [F.lit(0)]
    train_df = examples.select(as_vector(features), label.cast("double"), weight).toDF(
        "features", "label", "weight"
    )
    model = GeneralizedLinearRegression(weightCol="weight", **glm_params).fit(train_df)
    terms = (
        feature.cast("double") * float(coef)
        for feature, coef in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
