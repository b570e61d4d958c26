"""Marketing audiences built from the demographic, activity and promotion stores."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.dates import START_DATE, DateLike, as_date
from walletlake.functions.filters import filled
from walletlake.functions.sets import union_ids
from walletlake.functions.times import start_of_day
from walletlake.operators.latest import min_row_per_key
from walletlake.operators.skew import get_split_count
from walletlake.operators.split_window import key_total, split_window, sum_before
from walletlake.records.promotion import is_grant, is_used
from walletlake.schemas import (
    ACTIVITY,
    APPS,
    DEMOGRAPHIC,
    PROFILE_LEVELS,
    PROMOTION,
    TRANS_TYPES,
)
from walletlake.sources.warehouse import Warehouse

ADULT_AGE = 18
MAX_PLAUSIBLE_AGE = 119


def _is_redeemable(as_of: DateLike) -> Column:
    """Return whether a stored voucher is still redeemable at the start of `as_of`."""
    return is_grant() & (F.col("valid_date") >= start_of_day(as_of))


def customer_overview(
    spark: SparkSession, data_dir: str, as_of: DateLike = START_DATE
) -> DataFrame:
    """Build the base table for marketing audiences: one row per customer in any store, enriched from lookups.

    Vouchers are aggregated per customer before the join, so every side has one row per user.
    """
    warehouse = Warehouse(spark, data_dir)
    activity = warehouse.records(ACTIVITY).withColumn(
        "app_count", F.size(union_ids(F.col("app_ids")))
    )
    voucher_counts = (
        warehouse.records(PROMOTION)
        .filter(filled("customer_id"))
        .groupBy(F.col("customer_id").alias("user_id"))
        .agg(
            F.count_if(is_used()).alias("used_vouchers"),
            F.count_if(_is_redeemable(as_of)).alias("live_vouchers"),
        )
    )
    count_cols = ["app_count", "used_vouchers", "live_vouchers"]
    return (
        warehouse.records(DEMOGRAPHIC)
        .join(activity, "user_id", "full")
        .join(voucher_counts, "user_id", "full")
        .join(warehouse.lookup(PROFILE_LEVELS), "profile_level", "left")
        .join(
            warehouse.lookup(TRANS_TYPES).toDF("last_trans_type", "last_type_name"),
            "last_trans_type",
            "left",
        )
        .join(
            warehouse.lookup(APPS).toDF("last_pay_app_id", "last_pay_app_name"),
            "last_pay_app_id",
            "left",
        )
        .fillna(0, count_cols)
        .select(
            "user_id",
            "age",
            "gender",
            "level_name",
            "last_active_date",
            "last_pay_date",
            "last_type_name",
            "last_pay_app_name",
            *count_cols,
        )
    )


def audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and payers for each combination of gender, age band and profile level, with all subtotals.

    `rolled_up` is the grouping id that distinguishes subtotals from real nulls: 4 for gender, plus 2 for age band,
    plus 1 for level. The cube runs on pre-aggregated counts to avoid expanding each user row eight times.
    """
    warehouse = Warehouse(spark, data_dir)
    age = F.col("age")
    dimensions = ["gender", "age_band", "profile_level"]
    return (
        warehouse.records(DEMOGRAPHIC)
        .join(
            warehouse.records(ACTIVITY).filter(filled("last_pay_date")),
            "user_id",
            "left",
        )
        .withColumn(
            "age_band", F.when(age.between(0, MAX_PLAUSIBLE_AGE), age - age % 10)
        )
        .groupBy(*dimensions)
        .agg(F.count("*").alias("users"), F.count("last_pay_date").alias("payers"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("users").alias("users"),
            F.sum("payers").alias("payers"),
        )
        .select(
            "rolled_up",
            *dimensions,
            "users",
            "payers",
            (F.col("payers") / F.col("users")).alias("payer_share"),
        )
    )


def win_back_audience(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = START_DATE,
    min_days: int = 30,
    max_days: int = 180,
) -> DataFrame:
    """Return adults who last paid `min_days` to `max_days` days before `as_of` and have no redeemable voucher."""
    warehouse = Warehouse(spark, data_dir)
    as_of_date = as_date(as_of)
    has_lapsed = F.col("last_pay_date").between(
        as_of_date - timedelta(max_days), as_of_date - timedelta(min_days)
    )
    holders = (
        warehouse.records(PROMOTION)
        .filter(_is_redeemable(as_of_date))
        .select(F.col("customer_id").alias("user_id"))
    )
    return (
        warehouse.records(ACTIVITY)
        .filter(has_lapsed)
        .join(
            warehouse.records(DEMOGRAPHIC).filter(F.col("age") >= ADULT_AGE), "user_id"
        )
        .join(holders.distinct(), "user_id", "left_anti")
        .select(
            "user_id",
            F.datediff(F.lit(as_of_date), "last_pay_date").alias("days_since_pay"),
            "age",
            "gender",
            "last_pay_app_id",
        )
    )


def expiring_vouchers(
    spark: SparkSession, data_dir: str, as_of: DateLike = START_DATE, days: int = 7
) -> DataFrame:
    """Return customers with unused vouchers expiring within `days`, and the next one to expire, for reminders."""
    is_expiring = _is_redeemable(as_of) & (
        F.col("valid_date") < start_of_day(as_date(as_of) + timedelta(days))
    )
    expiring = (
        Warehouse(spark, data_dir)
        .records(PROMOTION)
        .filter(is_expiring & F.col("customer_id").isNotNull())
    )
    expiry_order = [
        F.col("valid_date").alias("next_deadline"),
        F.col("voucher_code").alias("next_voucher_code"),
        F.col("campaign_id").alias("next_campaign_id"),
    ]
    return min_row_per_key(
        expiring, ["customer_id"], expiry_order, F.count("*").alias("vouchers")
    ).select(
        "customer_id",
        "vouchers",
        "next_deadline",
        "next_voucher_code",
        "next_campaign_id",
    )


def assign_control_group(
    users: DataFrame, strata: list[str], percent: int, seed: str
) -> DataFrame:
    """Add `in_control`, true for exactly `percent` percent of each stratum, rounded down to whole users.

    Users are ranked by a hash of seed and id, so the sample is deterministic, independent of row order and mostly
    stable when users are added. The hash's leading bits split even the largest stratum into balanced buckets.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, got {percent}")
    bucket_bits = get_split_count(users).bit_length()
    ranked = split_window(
        users.withColumns(
            {"stratum": F.struct(*strata), "lot": F.xxhash64(F.lit(seed), "user_id")}
        ),
        ["stratum"],
        F.shiftright("lot", 64 - bucket_bits),
        ["lot", "user_id"],
        ahead=sum_before(F.lit(1)),
        members=key_total(F.lit(1)),
    )
    in_control = (F.col("ahead") + 1) * 100 <= F.col("members") * percent
    return ranked.select(*users.columns, in_control.alias("in_control"))


def campaign_holdout_split(
    spark: SparkSession, data_dir: str, percent: int = 10, seed: str = "holdout"
) -> DataFrame:
    """Assign a deterministic control group, stratified by gender and level. Give each campaign its own `seed`."""
    strata = ["gender", "profile_level"]
    users = Warehouse(spark, data_dir).records(DEMOGRAPHIC).select("user_id", *strata)
    return assign_control_group(users, strata, percent, seed)
