"""Campaign performance reports: voucher funnels, open liability, and payments around grants and redemptions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.functions.times import batch_date_bounds, latest_batch_date
from walletlake.functions.totals import total
from walletlake.operators.asof import asof_join
from walletlake.operators.latest import max_row_per_key
from walletlake.operators.skew import build_hot_key_splitter
from walletlake.records.promotion import (
    deadline,
    is_grant,
    is_used,
    filter_known_events,
)
from walletlake.records.transactions import get_distinct_payments, payments
from walletlake.schemas import CAMPAIGNS, PROMOTIONS, TRANS_TYPES, TRANSACTIONS
from walletlake.sources.frames import union_all
from walletlake.sources.warehouse import Warehouse


def build_voucher_lifecycles(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the first `given` and `used` times and the grant-based `deadline` for each campaign and code."""
    event_time = F.col("event_time")
    return (
        filter_known_events(
            events.filter(event_time.isNotNull() & (is_grant() | is_used())), campaigns
        )
        .groupBy("campaign_id", "voucher_code")
        .agg(
            F.min(F.when(is_grant(), event_time)).alias("given"),
            F.min(F.when(is_used(), event_time)).alias("used"),
        )
        .join(campaigns, "campaign_id")
        .select(
            "campaign_id",
            "voucher_code",
            "given",
            "used",
            deadline(F.col("given")).alias("deadline"),
        )
    )


def compute_funnel(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count each campaign's vouchers by outcome as of the end of the feed's latest batch date."""
    outcome = (
        F.when(F.col("given").isNull(), "used_without_grant")
        .when(F.col("used").isNotNull(), "used")
        .when(F.col("deadline").cast("date") <= latest_batch_date(events), "expired")
        .otherwise("still_open")
    )
    vouchers = build_voucher_lifecycles(events, campaigns).select(
        "campaign_id", "given", outcome.alias("fate")
    )
    outcomes = ("used", "expired", "still_open", "used_without_grant")
    return (
        union_all([vouchers, campaigns.select("campaign_id")])
        .groupBy("campaign_id")
        .agg(
            F.count("given").alias("given"),
            *(F.count_if(F.col("fate") == name).alias(name) for name in outcomes)
        )
        .withColumn("use_rate", F.try_divide("used", "given"))
    )


def compute_open_liability(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count each campaign's redeemable vouchers at the start (midnight) of each date.

    A voucher contributes +1 at the first midnight it is open and -1 at the first midnight it is closed. A running
    sum of these deltas over a date spine avoids generating a row per voucher and day.
    """

    def ceil_to_date(timestamp_col: str) -> Column:
        return F.date_add(
            (F.col(timestamp_col) - F.lit(timedelta(microseconds=1))).cast("date"), 1
        )

    bounds = batch_date_bounds(events)
    open_date = F.greatest(ceil_to_date("given"), bounds.oldest)
    close_date = F.least(
        ceil_to_date("used"), F.date_add(F.col("deadline").cast("date"), 1)
    )
    # If a voucher closes before it opens, clamp to the open date so that its deltas cancel out.
    end_date = F.when(F.col("closes") < F.col("opens"), F.col("opens")).otherwise(
        F.col("closes")
    )
    deltas = (
        build_voucher_lifecycles(events, campaigns)
        .filter(filled("given"))
        .groupBy("campaign_id", open_date.alias("opens"), close_date.alias("closes"))
        .count()
        .select(
            "campaign_id",
            F.stack(F.lit(2), "opens", "count", end_date, -F.col("count")).alias(
                "as_of", "step"
            ),
        )
    )
    date_spine = campaigns.withColumn(
        "dates", F.sequence(bounds.oldest, bounds.newest)
    ).select(
        "campaign_id", F.explode("dates").alias("as_of"), F.lit(True).alias("is_listed")
    )
    return (
        union_all([deltas, date_spine])
        .groupBy("campaign_id", "as_of")
        .agg(total("step").alias("step"), F.max("is_listed").alias("is_listed"))
        .filter("is_listed")
        .select(
            "campaign_id",
            "as_of",
            F.sum("step")
            .over(Window.partitionBy("campaign_id").orderBy("as_of"))
            .alias("open_vouchers"),
        )
    )


def attribute_redemptions(
    events: DataFrame, transactions: DataFrame, types: DataFrame, within: timedelta
) -> DataFrame:
    """As-of join each redemption to the customer's latest payment in the `within` lookback period, if any."""
    keys = ["voucher_code", "customer_id", "event_time"]
    uses = (
        events.filter(is_used())
        .filter(filled(*keys))
        .groupBy(*keys)
        .agg(F.max("campaign_id").alias("campaign_id"))
    )
    customer_payments = payments(transactions, types).withColumnsRenamed(
        {"user_id": "customer_id", "transaction_time": "payment_time"}
    )
    largest_payments = max_row_per_key(
        customer_payments, ["customer_id", "payment_time"], ["amount", "app_id"]
    )
    asof_cols = ["customer_id", "event_time"]
    event_times = (
        events.filter(is_used())
        .select(*asof_cols)
        .union(customer_payments.select("customer_id", "payment_time"))
    )
    return asof_join(
        uses,
        largest_payments,
        *asof_cols,
        "payment_time",
        build_hot_key_splitter(event_times, *asof_cols),
        within
    ).select(*uses.columns, "fact.*")


def compute_spend_around_grants(
    events: DataFrame, transactions: DataFrame, types: DataFrame, days: int
) -> DataFrame:
    """Compute spend per campaign in the `days` before each recipient's first grant and the `days` starting on it.

    Recipients are excluded unless the feed fully covers both periods, as their totals would not be
    comparable. Each recipient is joined to a single row containing an array of the user's daily totals.
    """
    bounds = batch_date_bounds(transactions)
    grant_date = F.col("granted")
    recipients = (
        events.filter(is_grant())
        .filter(filled("campaign_id", "customer_id"))
        .groupBy("campaign_id", F.col("customer_id").alias("user_id"))
        .agg(F.min("batch_date").alias("granted"))
        .filter(
            grant_date.between(
                F.date_add(bounds.oldest, days), F.date_sub(bounds.newest, days - 1)
            )
        )
    )
    spend_history = (
        get_distinct_payments(transactions, types)
        .groupBy("user_id", "batch_date")
        .agg(total("amount").alias("spend"))
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("batch_date", "spend")).alias("diary"))
    )

    def sum_spend(start_day: int, end_day: int) -> Column:
        """Sum spend from `start_day` to `end_day` (inclusive) relative to the grant; null if there are no payments."""
        entries = F.filter(
            "diary",
            lambda entry: F.datediff(entry.batch_date, grant_date).between(
                start_day, end_day
            ),
        )
        initial_value = F.lit(None).cast("bigint")
        return F.aggregate(
            entries, initial_value, lambda acc, entry: F.zeroifnull(acc) + entry.spend
        )

    return (
        recipients.join(spend_history, "user_id", "left")
        .select(
            "campaign_id",
            sum_spend(-days, -1).alias("before"),
            sum_spend(0, days - 1).alias("after"),
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("recipients"),
            F.count("before").alias("payers_before"),
            F.count("after").alias("payers_after"),
            total("before").alias("spend_before"),
            total("after").alias("spend_after"),
        )
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the given, used, expired and still open vouchers for each campaign."""
    warehouse = Warehouse(spark, data_dir)
    return compute_funnel(warehouse.read(PROMOTIONS), warehouse.lookup(CAMPAIGNS))


def open_vouchers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's open liability: the number of redeemable vouchers at the start of each date."""
    warehouse = Warehouse(spark, data_dir)
    return compute_open_liability(
        warehouse.read(PROMOTIONS), warehouse.lookup(CAMPAIGNS)
    )


def voucher_payment_attribution(
    spark: SparkSession, data_dir: str, minutes: int = 10
) -> DataFrame:
    """Match each voucher redemption to its payment, to attribute apps and amounts to campaigns."""
    warehouse = Warehouse(spark, data_dir)
    return attribute_redemptions(
        warehouse.read(PROMOTIONS),
        warehouse.read(TRANSACTIONS),
        warehouse.lookup(TRANS_TYPES),
        timedelta(minutes=minutes),
    )


def campaign_before_after(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Compare recipients' spend per campaign in the `days` before and after their first voucher."""
    warehouse = Warehouse(spark, data_dir)
    return compute_spend_around_grants(
        warehouse.read(PROMOTIONS),
        warehouse.read(TRANSACTIONS),
        warehouse.lookup(TRANS_TYPES),
        days,
    )
