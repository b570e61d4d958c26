"""Consistency and referential integrity checks across the three stores and the lookup tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.operators.skew import salted_join
from walletlake.records.promotion import GIVEN, USED
from walletlake.schemas import (
    ACTIVITY,
    CAMPAIGNS,
    DEMOGRAPHIC,
    PROFILE_LEVELS,
    PROMOTION,
)
from walletlake.sources.frames import union_all
from walletlake.sources.warehouse import Warehouse


def _flag_unmatched_keys(
    records: DataFrame, column: str, keys: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true where `column` is null or not in `keys`, which must be one column of unique values."""
    known_keys = keys.toDF(column).withColumn(flag_column, F.lit(False))
    return records.join(known_keys, column, "left").fillna({flag_column: True})


def _run_checks(
    records: DataFrame, store: str, key: str, **checks: Column
) -> DataFrame:
    """Return one row per record and failed check, in a single pass over the store."""
    failures = F.array(*(F.when(check, name) for name, check in checks.items()))
    return records.select(
        F.lit(store).alias("store"),
        F.col(key).cast("string").alias("record_key"),
        F.explode(failures).alias("issue"),
    ).filter(filled("issue"))


def find_demographic_issues(profiles: DataFrame, levels: DataFrame) -> DataFrame:
    """Find profiles whose level is null or unknown."""
    flagged = _flag_unmatched_keys(
        profiles, "profile_level", levels.select("profile_level"), "unknown_level"
    )
    return _run_checks(
        flagged, "demographic", "user_id", unknown_level=F.col("unknown_level")
    )


def find_activity_issues(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find activity records with no matching profile, or with inconsistent dates or apps."""

    def has_unpaired_date(kind: str) -> Column:
        return (
            F.col(f"first_{kind}_date").isNull() != F.col(f"last_{kind}_date").isNull()
        )

    dates = F.array_compact(
        F.array(
            "first_active_date", "first_pay_date", "last_pay_date", "last_active_date"
        )
    )
    pay_app = F.col("last_pay_app_id")
    return _run_checks(
        _flag_unmatched_keys(
            activity, "user_id", profiles.select("user_id"), "no_profile"
        ),
        "activity",
        "user_id",
        no_profile=F.col("no_profile"),
        half_pair=has_unpaired_date("active") | has_unpaired_date("pay"),
        dates_out_of_order=dates != F.sort_array(dates),
        pay_app_not_listed=pay_app.isNotNull()
        & ~F.array_contains("app_ids", pay_app).eqNullSafe(True),
    )


def find_promotion_issues(
    vouchers: DataFrame, profiles: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Find vouchers with an unknown customer or campaign, or with an invalid status that no load can update."""
    flagged = _flag_unmatched_keys(
        vouchers, "campaign_id", campaigns.select("campaign_id"), "unknown_campaign"
    )
    customers = profiles.select(
        F.col("user_id").alias("customer_id"), F.lit(True).alias("has_profile")
    )
    return _run_checks(
        salted_join(flagged, customers, ["customer_id"], spread_by="voucher_code"),
        "promotion",
        "voucher_code",
        no_profile=F.col("has_profile").isNull(),
        unknown_campaign=F.col("unknown_campaign"),
        odd_status=~F.col("status").isin(GIVEN, USED).eqNullSafe(True),
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored records for internal consistency and referential integrity, returning one row per issue."""
    warehouse = Warehouse(spark, data_dir)
    profiles = warehouse.records(DEMOGRAPHIC)
    return union_all(
        [
            find_demographic_issues(profiles, warehouse.lookup(PROFILE_LEVELS)),
            find_activity_issues(warehouse.records(ACTIVITY), profiles),
            find_promotion_issues(
                warehouse.records(PROMOTION), profiles, warehouse.lookup(CAMPAIGNS)
            ),
        ]
    )
