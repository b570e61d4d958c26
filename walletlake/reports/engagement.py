"""User engagement and retention reports.

Transactions are first aggregated to one row per user, or per user and date. Downstream work per user is therefore
bounded by the number of dates, even for a hot key such as a business account with a third of all transactions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.functions.times import (
    batch_date_bounds,
    build_date_spine,
    latest_batch_date,
)
from walletlake.functions.totals import total
from walletlake.records.transactions import counted
from walletlake.schemas import ACTIVITY, TRANS_TYPES, TRANSACTIONS
from walletlake.sources.warehouse import Warehouse

# Segment thresholds: days since last activity for dormant and lapsing users, days since first activity for new users.
DORMANT_DAYS, LAPSING_DAYS, NEW_DAYS = 90, 30, 30

TRAILING_DAYS = (1, 7, 30)


def assign_lifecycle(
    transactions: DataFrame, types: DataFrame, stored_activity: DataFrame
) -> DataFrame:
    """Assign each user a lifecycle segment from their first and last active dates across the feed and the store."""
    feed_dates = counted(transactions, types).select(
        "user_id", F.col("batch_date").alias("day")
    )
    stored_dates = stored_activity.select(
        "user_id",
        F.explode(F.array("first_active_date", "last_active_date")).alias("day"),
    )
    as_of_date = latest_batch_date(transactions)
    idle_days = F.col("idle_days")
    segment = (
        F.when(idle_days >= DORMANT_DAYS, "dormant")
        .when(idle_days >= LAPSING_DAYS, "lapsing")
        .when(idle_days + F.datediff("last_seen", "first_seen") < NEW_DAYS, "new")
        .otherwise("active")
    )
    return (
        feed_dates.union(stored_dates.filter(filled("day")))
        .groupBy("user_id")
        .agg(F.min("day").alias("first_seen"), F.max("day").alias("last_seen"))
        .withColumn("idle_days", F.datediff(as_of_date, "last_seen"))
        .withColumn("segment", segment)
    )


def compute_weekly_retention(
    transactions: DataFrame, types: DataFrame, stored_activity: DataFrame
) -> DataFrame:
    """Compute weekly retention for cohorts of new users, grouped by first active week. Weeks start on Monday."""
    new_user_weeks = (
        counted(transactions, types)
        .select("user_id", F.trunc("batch_date", "week").alias("week"))
        .distinct()
        .join(stored_activity, "user_id", "left_anti")
    )
    weekly_counts = (
        new_user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", "week")
        .count()
    )
    last_week = F.trunc(latest_batch_date(transactions), "week")
    active_by_week = F.col("active")
    return (
        weekly_counts.groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "active"
            )
        )
        .withColumn(
            "weeks", F.sequence("cohort_week", last_week, F.expr("INTERVAL 7 DAYS"))
        )
        .select("cohort_week", "active", F.posexplode("weeks").alias("week_no", "week"))
        .select(
            "cohort_week",
            "week_no",
            active_by_week[F.col("cohort_week")].alias("cohort_size"),
            F.zeroifnull(active_by_week[F.col("week")]).alias("active_users"),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def compute_weekly_growth(
    transactions: DataFrame, types: DataFrame, stored_activity: DataFrame
) -> DataFrame:
    """Count each week's active users by growth status, and the users who churned since the previous week.

    Activity combines the feed with all four dates of a stored record. A user is `new` in their first active week,
    `retained` if also active in the previous week, and otherwise `returned`.

    Activity in the week before the feed starts is inferred from the store. It is known for users with a stored date
    in that week, or whose last activity precedes it. If it is unknown for any user, the first week's metrics that
    depend on that user are null.
    """
    week = F.col("week")
    user_window = Window.partitionBy("user_id").orderBy("week")
    prev_active = F.lag(week).over(user_window)
    next_active = F.lead(week).over(user_window)
    next_week = F.date_add(week, 7)
    first_week = F.trunc(F.col("covered.oldest"), "week")
    stored_dates = F.array(
        "first_active_date", "first_pay_date", "last_active_date", "last_pay_date"
    )
    is_ambiguous = F.col("last_active_date").isNull() | (
        F.array_max(stored_dates) >= first_week
    )
    growth_status = (
        F.when(prev_active.isNull(), "new")
        .when(prev_active == F.date_sub(week, 7), "retained")
        .when((week == first_week) & is_ambiguous, "retained or returned")
        .otherwise("returned")
    )
    churn_status = F.when(~next_active.eqNullSafe(next_week), "lost")
    possible_churn = F.when(
        (next_week < first_week)
        & (next_active.isNull() | (next_active > first_week))
        & is_ambiguous,
        "perhaps lost",
    )
    transitions = (
        counted(transactions, types)
        .select("user_id", "batch_date")
        .union(
            stored_activity.select("user_id", F.explode(F.array_compact(stored_dates)))
        )
        .select("user_id", F.trunc("batch_date", "week").alias("week"))
        .distinct()
        .join(stored_activity, "user_id", "left")
        .withColumn("covered", batch_date_bounds(transactions))
        .withColumns(
            {"origin": growth_status, "fate": churn_status, "doubt": possible_churn}
        )
        .select(
            "covered",
            F.stack(F.lit(3), week, "origin", next_week, "fate", first_week, "doubt"),
        )
        .toDF("covered", "week", "move")
        .filter(filled("move") & week.between(first_week, F.col("covered.newest")))
    )

    def count_users(*statuses: str) -> Column:
        return F.count_if(F.col("move").isin(*statuses))

    return transitions.groupBy("week").agg(
        count_users("new").alias("new"),
        *(
            F.when(count_users("retained or returned") == 0, count_users(name)).alias(
                name
            )
            for name in ("retained", "returned")
        ),
        F.when(count_users("perhaps lost") == 0, count_users("lost")).alias("lost"),
        count_users("new", "retained", "returned", "retained or returned").alias(
            "active_users"
        ),
    )


def count_rolling_active_users(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Compute exact distinct user counts for the trailing windows ending on each calendar date.

    Each user is counted through their latest active date, so an active date applies until the user's next one.
    User-days are aggregated by date and by the gap to that next date, and only this small table is exploded
    over the following days. This avoids both a 30x fan-out of user rows and a distinct count.
    """
    max_trailing_days = max(TRAILING_DAYS)
    desc_window = Window.partitionBy("user_id").orderBy(F.desc("batch_date"))
    later_dates_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)

    def capped_days_until(next_date: Column) -> Column:
        return F.least(F.datediff(next_date, "batch_date"), F.lit(max_trailing_days))

    next_payment_date = F.min(F.when(F.col("paid"), F.col("batch_date"))).over(
        later_dates_window
    )
    gap_counts = (
        counted(transactions, types)
        .groupBy("user_id", "batch_date")
        .agg(F.max("is_payment").alias("paid"))
        .select(
            "batch_date",
            capped_days_until(F.lag("batch_date").over(desc_window)).alias(
                "active_gap"
            ),
            F.when(F.col("paid"), capped_days_until(next_payment_date)).alias(
                "pay_gap"
            ),
        )
        .groupBy("batch_date", "active_gap", "pay_gap")
        .count()
    )
    offset = F.col("offset")
    metric_conditions = {
        **{
            f"users_{days}d": (offset < days) & (offset < F.col("active_gap"))
            for days in TRAILING_DAYS
        },
        f"payers_{max_trailing_days}d": offset < F.col("pay_gap"),
    }
    rolling_counts = (
        gap_counts.withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.greatest("active_gap", "pay_gap") - 1)),
        )
        .groupBy(F.date_add("batch_date", offset).alias("as_of"))
        .agg(
            *(
                total("count", condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    return (
        build_date_spine(transactions, "as_of")
        .join(rolling_counts, "as_of", "left")
        .fillna(0)
    )


def compute_payment_conversion(activity: DataFrame) -> DataFrame:
    """Compute payment conversion and days to first payment by month of first activity.

    The exact median is computed from a histogram of whole days, which doesn't grow with the number of users.
    """
    days_to_first_payment = F.datediff("first_pay_date", "first_active_date")
    delay, user_count = F.col("delay"), F.col("count")
    return (
        activity.filter(filled("first_active_date"))
        .groupBy(
            F.trunc("first_active_date", "month").alias("cohort_month"),
            F.when(days_to_first_payment < 0, 0)
            .otherwise(days_to_first_payment)
            .alias("delay"),
        )
        .count()
        .groupBy("cohort_month")
        .agg(
            total(user_count).alias("users"),
            total(user_count, delay.isNotNull()).alias("payers"),
            total(user_count, delay == 0).alias("paid_same_day"),
            total(user_count, delay <= 7).alias("paid_in_week"),
            (total(user_count, delay.isNotNull()) / total(user_count)).alias(
                "conversion"
            ),
            F.percentile(delay, 0.5, user_count).alias("median_delay"),
        )
    )


def find_streaks(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Summarize each user's streaks of consecutive active dates. Ties for the longest go to the earliest streak."""
    user_window = Window.partitionBy("user_id").orderBy("batch_date")
    gap_days = F.datediff("batch_date", F.lag("batch_date").over(user_window)) - 1
    is_streak_start = ~F.col("pause").eqNullSafe(0)
    streak_length = F.col("length")
    return (
        counted(transactions, types)
        .select("user_id", "batch_date")
        .distinct()
        .withColumn("pause", gap_days)
        .withColumn(
            "start",
            F.max(F.when(is_streak_start, F.col("batch_date"))).over(user_window),
        )
        .withColumn("length", F.datediff("batch_date", "start") + 1)
        .withColumn("longest", F.max(streak_length).over(Window.partitionBy("user_id")))
        .withColumn("is_today", F.col("batch_date") == latest_batch_date(transactions))
        .groupBy("user_id")
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.max(streak_length).alias("longest_streak"),
            F.min(F.when(streak_length == F.col("longest"), F.col("start"))).alias(
                "streak_start"
            ),
            F.zeroifnull(F.max(F.when(F.col("is_today"), streak_length))).alias(
                "current_streak"
            ),
            F.zeroifnull(F.max("pause")).alias("longest_break"),
        )
    )


def lifecycle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user as new, active, lapsing or dormant as of the feed's latest batch date."""
    warehouse = Warehouse(spark, data_dir)
    return assign_lifecycle(
        warehouse.read(TRANSACTIONS),
        warehouse.lookup(TRANS_TYPES),
        warehouse.records(ACTIVITY),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cohort retention for new users, defined as those not in the activity store."""
    warehouse = Warehouse(spark, data_dir)
    return compute_weekly_retention(
        warehouse.read(TRANSACTIONS),
        warehouse.lookup(TRANS_TYPES),
        warehouse.records(ACTIVITY),
    )


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's new, retained, returned and lost users to explain the change in active users."""
    warehouse = Warehouse(spark, data_dir)
    return compute_weekly_growth(
        warehouse.read(TRANSACTIONS),
        warehouse.lookup(TRANS_TYPES),
        warehouse.records(ACTIVITY),
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of daily, weekly and monthly active users, and monthly payers, for each date."""
    warehouse = Warehouse(spark, data_dir)
    return count_rolling_active_users(
        warehouse.read(TRANSACTIONS), warehouse.lookup(TRANS_TYPES)
    )


def first_payment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """By month of first activity, how many stored users reach a first payment and how fast."""
    return compute_payment_conversion(Warehouse(spark, data_dir).records(ACTIVITY))


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest and current activity streak and longest inactivity gap, for loyalty rewards."""
    warehouse = Warehouse(spark, data_dir)
    return find_streaks(warehouse.read(TRANSACTIONS), warehouse.lookup(TRANS_TYPES))
