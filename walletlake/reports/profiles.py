"""Profile history reports, built from user updates because the demographic store keeps only the latest profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.functions.totals import total
from walletlake.operators.asof import asof_join
from walletlake.operators.latest import max_row_per_key
from walletlake.operators.skew import build_hot_key_splitter
from walletlake.operators.split_window import (
    next_value,
    previous_non_null,
    split_window,
    sum_before,
)
from walletlake.records.transactions import deduplicate_deliveries, payments
from walletlake.schemas import PROFILE_LEVELS, TRANS_TYPES, TRANSACTIONS, USERS
from walletlake.sources.warehouse import Warehouse

_INSTANT = ["user_id", "updated_time"]


def build_profile_versions(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a user's birthdate, level and gender are unchanged.

    `valid_to` is exclusive and is null for the current version. Reverting to earlier values creates a new version.
    """
    valid_updates = updates.filter(filled(*_INSTANT))
    split_id = build_hot_key_splitter(valid_updates, *_INSTANT)(F.col("updated_time"))
    deduped = max_row_per_key(
        valid_updates, _INSTANT, ["gender", "profile_level", "birthdate"]
    )
    attributes = F.struct("birthdate", "profile_level", "gender")
    with_previous = split_window(
        deduped,
        ["user_id"],
        split_id,
        ["updated_time"],
        before=previous_non_null(attributes),
    )
    changes = with_previous.filter(~attributes.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    versions = split_window(
        changes,
        ["user_id"],
        split_id,
        ["updated_time"],
        earlier=sum_before(F.lit(1)),
        valid_to=next_value(F.col("updated_time")),
    )
    return versions.select(
        "user_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        F.col("updated_time").alias("valid_from"),
        "valid_to",
        "birthdate",
        "profile_level",
        "gender",
    )


def _build_level_history(updates: DataFrame) -> DataFrame:
    """Return the highest profile level for each user and update timestamp."""
    return (
        updates.filter(filled(*_INSTANT))
        .groupBy(*_INSTANT)
        .agg(F.max("profile_level").alias("profile_level"))
    )


def count_level_transitions(updates: DataFrame, levels: DataFrame) -> DataFrame:
    """Count transitions between known levels by month. A user's initial level is not a transition."""
    valid_updates = updates.join(levels, "profile_level", "left_semi")
    split_id = build_hot_key_splitter(updates, *_INSTANT)(F.col("updated_time"))
    with_previous = split_window(
        _build_level_history(valid_updates),
        ["user_id"],
        split_id,
        ["updated_time"],
        from_level=previous_non_null(F.col("profile_level")),
    )
    return (
        with_previous.withColumnRenamed("profile_level", "to_level")
        .filter(F.col("from_level") != F.col("to_level"))
        .groupBy(
            F.trunc(F.col("updated_time").cast("date"), "month").alias("move_month"),
            "from_level",
            "to_level",
        )
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"))
        .join(levels.toDF("from_level", "from_name"), "from_level")
        .join(levels.toDF("to_level", "to_name"), "to_level")
        .select(
            "move_month",
            "from_level",
            "to_level",
            "from_name",
            "to_name",
            "moves",
            "users",
        )
    )


def aggregate_payments_by_level(
    transactions: DataFrame, trans_types: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate daily payments by the payer's level as of the transaction time, or null if no profile existed yet."""
    valid_payments = payments(transactions, trans_types).filter(
        filled("transaction_time")
    )
    splitter = build_hot_key_splitter(
        updates.select(*_INSTANT).union(
            valid_payments.select("user_id", "transaction_time")
        ),
        *_INSTANT
    )
    totals = (
        deduplicate_deliveries(valid_payments)
        .groupBy("user_id", "transaction_time")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    return (
        asof_join(
            totals,
            _build_level_history(updates),
            "user_id",
            "transaction_time",
            "updated_time",
            splitter,
        )
        .groupBy(
            F.col("transaction_time").cast("date").alias("pay_date"),
            F.col("fact.profile_level").alias("profile_level"),
        )
        .agg(
            F.sum("payments").alias("payments"),
            F.count_distinct("user_id").alias("payers"),
            total("amount").alias("amount"),
        )
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user's profile with its validity period."""
    return build_profile_versions(Warehouse(spark, data_dir).read(USERS))


def profile_level_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly upgrades and downgrades between verification levels."""
    warehouse = Warehouse(spark, data_dir)
    return count_level_transitions(
        warehouse.read(USERS), warehouse.lookup(PROFILE_LEVELS)
    )


def payments_by_level_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily payments by each payer's verification level at payment time, rather than their current level."""
    warehouse = Warehouse(spark, data_dir)
    return aggregate_payments_by_level(
        warehouse.read(TRANSACTIONS),
        warehouse.lookup(TRANS_TYPES),
        warehouse.read(USERS),
    )
