"""Demographic records: each user's latest profile, with age and decoded gender."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.functions.times import latest_batch_date
from walletlake.operators.latest import max_row_per_key
from walletlake.operators.merge import Record, MergeAction
from walletlake.schemas import DEMOGRAPHIC, GENDERS, USERS
from walletlake.sources.warehouse import Warehouse

# The latest update is chosen by timestamp. The other columns are deterministic tie-breakers.
NEWEST = ("updated_time", "gender", "profile_level", "birthdate")


def age_on(as_of_date: Column) -> Column:
    """Compute age by calendar year, ignoring month and day, to match marketing's definition."""
    return F.year(as_of_date) - F.year("birthdate")


def day_records(updates: DataFrame, genders: DataFrame) -> DataFrame:
    """Deduplicate updates to one record per user and batch date.

    The latest row is selected before its gender is decoded. If that gender is unknown, the user has no record for
    that date, because falling back to an older row would restore a profile that the user has since replaced.
    """
    latest_updates = max_row_per_key(
        updates.filter(filled("user_id")), ["user_id", "batch_date"], NEWEST
    )
    return latest_updates.join(genders, "gender").select(
        "user_id",
        "batch_date",
        age_on(F.col("batch_date")).alias("age"),
        "profile_level",
        F.col("gender_name").alias("gender"),
        "updated_time",
    )


def summarise(updates: DataFrame, genders: DataFrame) -> DataFrame:
    """Return the daily record that would remain for each user after loading all dates in order.

    The latest `updated_time` wins. Ties keep the earliest batch date, since only a newer timestamp overwrites it.
    If all timestamps are null, the latest batch date wins, since any record overwrites one without a timestamp.
    """
    epoch_day = F.unix_date("batch_date")
    precedence = (
        F.when(F.col("updated_time").isNull(), epoch_day)
        .otherwise(-epoch_day)
        .alias("precedence")
    )
    return max_row_per_key(
        day_records(updates, genders),
        ["user_id"],
        ["updated_time", precedence, "age", "profile_level", "gender"],
        F.min("batch_date").alias("first_date"),
    ).drop("precedence")


def supersedes(incoming_time: Column, stored_time: Column) -> Column:
    """Check whether an incoming profile replaces the stored one, whose timestamp must be null or strictly older."""
    return stored_time.isNull() | (stored_time < incoming_time)


def newer_wins(stored: Record, incoming: Record) -> MergeAction:
    """Apply the demographic merge rule: a newer profile overwrites the whole record, even with null values."""
    is_newer = supersedes(incoming["updated_time"], stored["updated_time"])
    values = {name: incoming[name] for name in DEMOGRAPHIC.values}
    return MergeAction(
        values,
        is_newer,
        notes={"first_date": incoming["first_date"], "advanced": is_newer},
    )


def compute_current_ages(updates: DataFrame) -> DataFrame:
    """Compute each user's age in the feed's latest year, using their latest row with a birthdate."""
    valid_updates = updates.filter(filled("user_id", "birthdate"))
    latest_updates = max_row_per_key(
        valid_updates, ["user_id"], ["updated_time", "birthdate"]
    )
    return latest_updates.select(
        "user_id", age_on(latest_batch_date(updates)).alias("age")
    )


def build_change_log(daily_records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the daily records that loading all dates in order would write, without running the loads.

    The stored timestamp never decreases, so before each date it equals the running maximum. The window
    holds at most one row per calendar date, regardless of how many updates a user sends.
    """
    prior_dates = (
        Window.partitionBy("user_id")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    existing = stored.select(
        "user_id",
        F.lit(True).alias("is_stored"),
        F.col("updated_time").alias("stored_time"),
    )
    return (
        daily_records.join(existing, "user_id", "left")
        .select(
            "user_id",
            "batch_date",
            (F.col("is_stored").isNull() & (F.count("*").over(prior_dates) == 0)).alias(
                "is_new"
            ),
            F.greatest("stored_time", F.max("updated_time").over(prior_dates)).alias(
                "previous_updated_time"
            ),
            *DEMOGRAPHIC.values,
        )
        .filter(supersedes(F.col("updated_time"), F.col("previous_updated_time")))
    )


def demographic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile per user and date, with age and decoded gender."""
    warehouse = Warehouse(spark, data_dir)
    return day_records(warehouse.read(USERS), warehouse.lookup(GENDERS))


def demographic_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record that daily loads write to the demographic store, as a change feed for downstream systems."""
    return build_change_log(
        demographic_day(spark, data_dir),
        Warehouse(spark, data_dir).records(DEMOGRAPHIC),
    )
